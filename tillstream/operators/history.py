"""Transaction history: one document per transaction, merged with last-write-wins per field.

Each field comes from the latest message that contains it, even as an explicit null. Every field
carries its own position, so a message is a partial document and merging is a `max` per field. The
merge is associative, commutative and idempotent, so Spark partially aggregates hot keys before the
shuffle, and the result does not depend on batch boundaries, late delivery or replays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import fields, money, variants
from tillstream.operators import decoding
from tillstream.operators.decoding import FIELD_TYPE, FIELDS
from tillstream.operators.joins import lookup_join
from tillstream.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS

# The five known fields are separate columns, so a report can prune to the two that it needs.
# `messages` counts the messages loaded into the document, including duplicates and replays.
HISTORY = (
    f"id_transacao STRING, {', '.join(f'{column} {FIELD_TYPE}' for column in FIELDS)}, "
    f"extras MAP<STRING, {FIELD_TYPE}>, messages BIGINT"
)

_BESIDES_ID = [column for column in FIELDS if column != "id"]
_KNOWN_NAMES = ", ".join(
    f"nvl2({column}, '{name}', NULL)" for column, name in FIELDS.items()
)
_FIELD_NAMES = f"concat(array_compact(array({_KNOWN_NAMES})), map_keys(extras))"


def from_messages(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert each parsed message to a document, retaining `passthrough_columns`."""
    decoded = decoding.with_all_fields(parsed)
    return decoded.selectExpr(
        "id_transacao", *FIELDS, "extras", "1L AS messages", *passthrough_columns
    )


def from_dump(documents: DataFrame) -> DataFrame:
    """Decode a history dump into the `HISTORY` schema."""
    decoded = decoding.with_all_fields(decoding.parse_documents(documents))
    return decoded.selectExpr("id_transacao", *FIELDS, "extras", "0L AS messages")


def select_dump_fields(documents: DataFrame, *columns: str) -> DataFrame:
    """Decode only the given fields from a history dump."""
    decoded = decoding.with_fields(decoding.parse_documents(documents), *columns)
    return decoded.select("id_transacao", *columns)


def merge_fields(
    documents: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("id_transacao",),
) -> DataFrame:
    """Return the latest value of each given field per key, in one shuffle."""
    return documents.groupBy(*keys).agg(
        *(F.max(column).alias(column) for column in columns)
    )


def merge_documents(documents: DataFrame) -> DataFrame:
    """Merge stored and new documents by transaction id into the packed storage format.

    Extra fields are first deduplicated by name, so the list collected for an id is never larger
    than its final document.
    """
    extras = (
        documents.selectExpr("id_transacao", "explode(extras)")
        .groupBy("id_transacao", "key")
        .agg(F.max("value").alias("value"))
        .selectExpr("id_transacao", "struct(key, value) AS extra")
    )
    merged = (
        unpack(documents)
        .drop("extras")
        .unionByName(extras, allowMissingColumns=True)
        .groupBy("id_transacao")
        .agg(
            *(F.max(column).alias(column) for column in FIELDS),
            F.map_from_entries(F.collect_list("extra")).alias("extras"),
            F.sum("messages").alias("messages"),
        )
    )
    return pack(merged)


def pack(documents: DataFrame) -> DataFrame:
    """Null out redundant values, which more than halves a document's size on disk.

    Nearly every field has the same position as the id, and the id's text duplicates the key.
    """
    null_position_sql = ", ".join(f"NULL AS {column}" for column in POSITION_COLUMNS)
    packed = {
        "id": F.col("id").withField("text", F.expr("nullif(id.text, id_transacao)"))
    }
    for field in _BESIDES_ID:
        same_position_sql = " AND ".join(
            f"{field}.{column} <=> id.{column}" for column in POSITION_COLUMNS
        )
        packed[field] = _replace_position(field, same_position_sql, null_position_sql)
    return documents.withColumns(packed)


def unpack(documents: DataFrame) -> DataFrame:
    """Restore the values removed by `pack`. This is a no-op for unpacked documents."""
    id_text_sql = "IF(id.kind = 'null', NULL, coalesce(id.text, id_transacao))"
    position_sql = ", ".join(f"id.{column}" for column in POSITION_COLUMNS)
    unpacked = {
        field: _replace_position(field, f"{field}.msg_offset IS NULL", position_sql)
        for field in _BESIDES_ID
    }
    return documents.withColumns(
        {"id": F.col("id").withField("text", F.expr(id_text_sql)), **unpacked}
    )


def flatten(history: DataFrame) -> DataFrame:
    """Flatten documents into scalar columns, with the full document as JSON in `doc`."""
    known_members = [
        f"""'"{name}":' || {variants.json_sql(column)}"""
        for column, name in FIELDS.items()
    ]
    extra_member_sql = f"{variants.quote_sql('extra.key')} || ':' || {variants.json_sql('extra.value')}"
    members_sql = ", ".join(
        [*known_members, f"transform(map_entries(extras), extra -> {extra_member_sql})"]
    )
    return unpack(history).select(
        "id_transacao",
        fields.text("customer").alias("id_cliente"),
        fields.as_double("amount").alias("valor_total"),
        fields.text("category").alias("categoria"),
        fields.text("sale_time").alias("timestamp_text"),
        F.expr(f"array_join(sort_array({_FIELD_NAMES}), ',') AS field_names"),
        F.expr(f"'{{' || concat_ws(',', {members_sql}) || '}}' AS doc"),
    )


def to_dump(history: DataFrame, after: int) -> DataFrame:
    """Convert documents to dump rows with non-consecutive `doc_no` values greater than `after`.

    The numbering is non-deterministic, so write the result immediately.
    """
    doc_no = F.monotonically_increasing_id() + after + 1
    return flatten(history).select(doc_no.alias("doc_no"), "id_transacao", "doc")


def size(history: DataFrame) -> DataFrame:
    """Return one row with the history's counts of `accepted` messages and `documents`."""
    return history.selectExpr(
        "coalesce(sum(messages), 0) AS accepted", "count(*) AS documents"
    )


def classify_load_outcomes(history: DataFrame, previous_ids: DataFrame) -> DataFrame:
    """Classify each document as inserted, updated or untouched, given the ids before the load."""
    outcome_sql = """CASE
        WHEN existed IS NULL THEN 'inserted' WHEN messages > 0 THEN 'updated'
        ELSE 'untouched' END"""
    existing_ids = previous_ids.selectExpr("id_transacao", "true AS existed").distinct()
    return lookup_join(history, existing_ids, ["id_transacao"]).select(
        "id_transacao",
        F.expr(outcome_sql).alias("outcome"),
        F.col("messages").alias("messages_applied"),
        fields.as_double("amount").alias("valor_total"),
        fields.text("category").alias("categoria"),
        F.expr(f"bigint(size({_FIELD_NAMES}))").alias("field_count"),
    )


def trace_field_lineage(messages: DataFrame) -> DataFrame:
    """Identify the source message for the current value of each document field."""
    return _get_latest_writes(messages).filter("field_name IS NOT NULL")


def compact_messages(messages: DataFrame) -> DataFrame:
    """Keep messages that supply a current field value, adding `id_transacao` and `fields_won`.

    A document with no fields keeps its latest message so that compaction does not drop it.
    """
    is_only_row = F.count("*").over(Window.partitionBy("id_transacao")) == 1
    retained_offsets = (
        _get_latest_writes(messages)
        .withColumn("decides", F.isnotnull("field_name") | is_only_row)
        .filter("decides")
        .groupBy("id_transacao", "msg_partition", "msg_offset")
        .agg(F.count("field_name").alias("fields_won"))
    )
    compacted = messages.join(retained_offsets, ["msg_partition", "msg_offset"])
    return compacted.select(*MESSAGE_COLUMNS, "id_transacao", "fields_won")


def build_typed_export(documents: DataFrame) -> DataFrame:
    """Convert a history dump to typed columns, with the original document and its `sale_date`.

    `exact_amount` and `customer_digits` preserve values that a double or 64-bit integer cannot.
    """
    parsed = decoding.parse_documents(documents)
    customer = fields.as_number_text("customer")
    return decoding.with_fields(
        parsed, "customer", "amount", "category", "sale_time"
    ).select(
        "id_transacao",
        fields.integer("customer").alias("id_cliente"),
        fields.as_double("amount").alias("valor_total"),
        fields.text("category").alias("categoria"),
        fields.as_timestamp("sale_time").alias("sold_at"),
        fields.as_decimal("amount").alias("exact_amount"),
        F.when(customer.rlike(r"^-?\d+$"), customer).alias("customer_digits"),
        "doc",
        F.to_date(fields.as_timestamp("sale_time")).alias("sale_date"),
    )


def build_export_manifest(export: DataFrame) -> DataFrame:
    """Summarize a typed export's counts and revenue by sale date."""
    return export.groupBy("sale_date").agg(
        F.count("*").alias("documents"),
        F.count_distinct("customer_digits").alias("customers"),
        F.count("valor_total").alias("priced"),
        money.total_cents("exact_amount").alias("total_faturado"),
    )


def _replace_position(field: str, condition: str, position: str) -> Column:
    """Replace a field's position where the field is non-null and `condition` is true."""
    replacement_sql = f"struct({position}, {field}.kind, {field}.text)"
    return F.expr(
        f"IF({field} IS NOT NULL AND {condition}, {replacement_sql}, {field})"
    )


def _get_latest_writes(messages: DataFrame) -> DataFrame:
    """Return the latest write per document and field. Empty objects get a null `field_name`."""
    entries = decoding.get_accepted_messages(messages, "id").selectExpr(
        "id_transacao",
        *POSITION_COLUMNS,
        "explode_outer(entries) AS (field_name, value)",
    )
    json_type = F.expr(variants.json_type_sql("schema_of_variant(value)")).alias(
        "json_type"
    )
    return (
        entries.select(
            "id_transacao",
            "field_name",
            F.struct(*POSITION_COLUMNS, json_type).alias("write"),
        )
        .groupBy("id_transacao", "field_name")
        .agg(F.max("write").alias("write"), F.count("*").alias("writes"))
        .select(
            "id_transacao",
            "field_name",
            "write.json_type",
            "write.msg_partition",
            "write.msg_offset",
            "write.arrived_at",
            "writes",
        )
    )
