"""Message-level analysis of how corrections and duplicates affect each transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.functions import categories, fields, money, times
from tillstream.operators import ordered
from tillstream.operators.decoding import get_accepted_messages
from tillstream.operators.ordered import KeyOrder, sample_for_hot_keys
from tillstream.schemas import POSITION_COLUMNS
from tillstream.sources.scratch import checkpoint

_BY_TRANSACTION = KeyOrder(["id_transacao"], POSITION_COLUMNS)
# Identical payloads share an id. Keying on both reuses the shuffle from `_BY_TRANSACTION`.
_BY_PAYLOAD = KeyOrder(["id_transacao", "digest"], POSITION_COLUMNS)


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each transaction's amount and category."""
    is_unchanged = fields.as_double("amount").eqNullSafe(
        fields.as_double("old_amount")
    ) & F.expr("earlier > 0 AND category.text <=> old_category.text")
    versions = _BY_TRANSACTION.scan(
        _compute_transitions(messages).filter(~is_unchanged),
        older_versions=ordered.count_before(),
        valid_to=ordered.next_value("arrived_at"),
    )
    return versions.select(
        "id_transacao",
        F.expr("older_versions + 1 AS version_no"),
        fields.as_double("amount").alias("valor_total"),
        fields.text("category").alias("categoria"),
        F.col("arrived_at").alias("valid_from"),
        "valid_to",
    )


def category_moves(messages: DataFrame) -> DataFrame:
    """Aggregate the count and revenue of category corrections by old and new category."""
    transitions = _compute_transitions(messages).select(
        "id_transacao",
        "earlier",
        categories.fill_unknown(fields.text("old_category")).alias("from_category"),
        categories.fill_unknown(fields.text("category")).alias("to_category"),
        fields.as_decimal("old_amount").alias("amount_out"),
        fields.as_decimal("amount").alias("amount_in"),
    )
    return (
        transitions.filter("earlier > 0 AND from_category != to_category")
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("moves"),
            # Wrap the id in a struct so that a null id is counted too.
            F.count_distinct(F.struct("id_transacao")).alias("documents"),
            money.total_cents("amount_out").alias("amount_out"),
            money.total_cents("amount_in").alias("amount_in"),
        )
    )


def outdated_alerts(
    messages: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Find transactions that triggered an alert but whose final amount would not.

    This is the case whenever the last high-value amount is followed by any other amount.
    """
    writes = _partition_by_transaction(messages, "amount").filter(
        "id_transacao IS NOT NULL AND amount IS NOT NULL"
    )
    writes = _BY_TRANSACTION.scan(writes, corrected_at=ordered.next_value("arrived_at"))
    write = F.struct(*POSITION_COLUMNS, "value", "corrected_at")
    return (
        writes.withColumn("value", fields.coerce_to_double("amount"))
        .groupBy("id_transacao")
        .agg(
            F.max(F.when(money.exceeds("value", threshold), write)).alias("alert"),
            F.max(write).alias("final"),
        )
        .filter("alert.corrected_at IS NOT NULL")
        .selectExpr(
            "id_transacao",
            "alert.value AS alert_amount",
            "alert.arrived_at AS alerted_at",
            "alert.corrected_at",
            "final.value AS current_amount",
        )
    )


def find_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Find exact duplicates, flagging those that follow a different payload for the same id.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """

    def compute_digests(df: DataFrame) -> DataFrame:
        digest_sql = "unhex(sha2(msg_value, 256)) AS digest"
        return get_accepted_messages(df, "id").selectExpr(
            "id_transacao", *POSITION_COLUMNS, digest_sql
        )

    sample = checkpoint(compute_digests(sample_for_hot_keys(messages)))
    digests = _BY_TRANSACTION.split(compute_digests(messages), sample)
    digests = _BY_TRANSACTION.scan(digests, previous=ordered.last_before("digest"))
    digests = _BY_PAYLOAD.scan(
        _BY_PAYLOAD.split(digests, sample),
        earlier=ordered.count_before(),
        original_at=ordered.min_before("arrived_at"),
    )
    return digests.filter("earlier > 0").select(
        "msg_partition",
        "msg_offset",
        "id_transacao",
        F.expr("earlier + 1 AS copy_no"),
        times.elapsed("original_at", "arrived_at", times.SECOND).alias("delay_seconds"),
        F.expr("previous != digest AS after_change"),
    )


def find_partition_conflicts(messages: DataFrame) -> DataFrame:
    """Find transactions whose latest amount or category differs across topic partitions."""
    # Adding 0 normalizes -0.0 to 0.0, so that amounts compare by value.
    compared_fields = {
        "valor_total": ("amount", fields.as_double("amount") + 0.0),
        "categoria": ("category", fields.text("category")),
    }
    latest_writes, summaries = [], []
    for name, (field, value) in compared_fields.items():
        write = F.struct("msg_offset", "arrived_at", F.struct(value).alias("value"))
        latest_writes.append(F.max(F.when(F.isnotnull(field), write)).alias(name))
        summaries.append(
            f"""struct(
                '{name}' AS field_name,
                count({name}) AS partition_count,
                bigint(size(collect_set({name}.value))) AS distinct_values,
                max(struct({name}.arrived_at, msg_partition)).msg_partition AS winning_partition)"""
        )
    return (
        get_accepted_messages(messages, "id", "amount", "category")
        .groupBy("id_transacao", "msg_partition")
        .agg(*latest_writes)
        # At this point there is one row per id and topic partition.
        .groupBy("id_transacao")
        .agg(F.expr(f"array({', '.join(summaries)}) AS fields"))
        .selectExpr("id_transacao", "inline(fields)")
        .filter("distinct_values > 1")
    )


def _partition_by_transaction(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode the given fields of accepted messages and partition them for scans by transaction."""
    field_exprs = [
        f"IF({c} IS NULL, NULL, struct({c}.kind, {c}.text)) AS {c}" for c in columns
    ]
    writes = get_accepted_messages(messages, "id", *columns).selectExpr(
        "id_transacao", *POSITION_COLUMNS, *field_exprs
    )
    return _BY_TRANSACTION.split(
        writes, sample=get_accepted_messages(sample_for_hot_keys(messages), "id")
    )


def _compute_transitions(messages: DataFrame) -> DataFrame:
    """Return the document's amount and category before and after each message."""
    transitions = _BY_TRANSACTION.scan(
        _partition_by_transaction(messages, "amount", "category"),
        earlier=ordered.count_before(),
        old_amount=ordered.last_before("amount"),
        old_category=ordered.last_before("category"),
    )
    return transitions.withColumns(
        {c: F.coalesce(c, f"old_{c}") for c in ("amount", "category")}
    )
