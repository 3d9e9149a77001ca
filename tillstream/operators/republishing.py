"""Prepare messages for republishing by rekeying them or repairing rejected payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import fields, json_text, variants
from tillstream.operators import decoding
from tillstream.operators.ordered import KeyOrder, count_before
from tillstream.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS

# Repair name -> (SQL condition matching rejected messages, SQL for the repaired payload).
_REPAIRS = {
    "latin1": ("reason = 'invalid_utf8'", "decode(msg_value, 'ISO-8859-1')"),
    "unquoted": (
        r"""reason = 'not_object' AND doc RLIKE r'^\s*"'""",
        json_text.unquote_sql(variants.replace_unpaired_surrogates_sql("doc")),
    ),
    "unwrapped": (
        "reason = 'not_object'",
        r"regexp_extract(doc, r'(?s)^\s*\[(.*)\]\s*$')",
    ),
    "trimmed": ("reason = 'invalid_json'", json_text.first_value_sql("doc")),
}


def route_by_transaction(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Add the transaction id as `new_key` (null if missing) and hash it to a `new_partition`."""
    parsed = decoding.with_fields(decoding.parse(messages), "id")
    partition = F.pmod(F.xxhash64("id_transacao"), F.lit(num_partitions))
    return parsed.select(
        *MESSAGE_COLUMNS,
        F.col("id_transacao").alias("new_key"),
        partition.alias("new_partition"),
    )


def assign_offsets(routed: DataFrame) -> DataFrame:
    """Assign offsets in the target topic, recording `source_partition` and `source_offset`.

    Each partition holds a fixed fraction of the topic, so offsets are assigned across range
    partitions instead of in a single task.
    """
    by_arrival = KeyOrder(["new_partition"], POSITION_COLUMNS)
    return by_arrival.scan(
        by_arrival.split_all(routed), new_offset=count_before()
    ).selectExpr(
        "new_offset AS msg_offset",
        "new_partition AS msg_partition",
        "new_key AS msg_key",
        "msg_value",
        "arrived_at",
        "msg_partition AS source_partition",
        "msg_offset AS source_offset",
    )


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Try to repair each rejected message, adding the `repair` name and the repaired `payload`.

    A repair succeeds only if the decoder accepts the result. Otherwise `repair` is 'none'.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN ('{name}' AS repair, {repair_sql} AS text)"
        for name, (condition, repair_sql) in _REPAIRS.items()
    )
    attempts = rejected.withColumn(
        "doc", F.expr("try_validate_utf8(string(msg_value))")
    ).selectExpr(
        f"struct({', '.join(rejected.columns)}) AS original",
        f"CASE {when_clauses} END AS attempt",
    )
    return decoding.parse(
        attempts.selectExpr("*", "binary(attempt.text) AS msg_value")
    ).selectExpr(
        "original.*",
        "IF(reason IS NULL, attempt.repair, 'none') AS repair",
        "IF(reason IS NULL, doc, NULL) AS payload",
    )


def to_messages(repaired: DataFrame) -> DataFrame:
    """Replace `msg_value` with the payload from `repair_messages`, or null if the repair failed."""
    return repaired.drop("reason").withColumn(
        "msg_value", F.col("payload").cast("binary")
    )


def describe_repairs(repaired: DataFrame) -> DataFrame:
    """Return each rejected message's partition, offset, repair and main recovered fields."""
    parsed = decoding.parse(to_messages(repaired))
    return decoding.with_fields(parsed, "id", "amount", "category").select(
        *("msg_partition", "msg_offset", "repair", "id_transacao"),
        fields.as_double("amount").alias("valor_total"),
        fields.text("category").alias("categoria"),
        "payload",
    )
