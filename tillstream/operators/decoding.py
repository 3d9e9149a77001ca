"""Validate raw messages and decode them into fields.

A message is *accepted* if it contains exactly one JSON object in valid UTF-8. All transformations
here run in the JVM without a shuffle and support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import fields, json_text, variants
from tillstream.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS

# The five transaction fields, as a mapping from column name to JSON key.
FIELDS = {
    "id": "id_transacao",
    "customer": "id_cliente",
    "amount": "valor_total",
    "category": "categoria",
    "sale_time": "timestamp",
}

# The message position comes first in the struct, so `max` returns the latest value of a field.
FIELD_TYPE = (
    "STRUCT<arrived_at: TIMESTAMP, msg_partition: BIGINT, msg_offset: BIGINT, "
    "kind: STRING, text: STRING>"
)

_FALLBACK_PARSE_SQL = f"""IF(
    _is_awkward,
    IF({json_text.is_valid_sql("_json")}, {json_text.parse_object_sql("_json")}, NULL),
    NULL)"""
_KNOWN_NAMES_SQL = ", ".join(f"'{name}'" for name in FIELDS.values())
_EXTRA_FIELD_COUNT_SQL = " - ".join(
    ["size(entries)", *(f"int(isnotnull({column}))" for column in FIELDS)]
)


def parse(messages: DataFrame) -> DataFrame:
    """Parse each message into `entries`, a map of top-level values, or set a rejection `reason`.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the text is
    parsed as `[text, hash of text]` with the hash as a sentinel, which is the second element only
    if the text is exactly one value. Where an entry is a placeholder (see `json_text`), the
    `written` map holds its original text.
    """
    with_sentinel = _with_variant_safe_json(
        messages.selectExpr(
            "*",
            "try_validate_utf8(string(msg_value)) AS doc",
            "xxhash64(msg_value) AS _seal",
        )
    ).selectExpr(
        "*", "try_parse_json(concat('[', _json, ',', string(_seal), ']')) AS _pair"
    )
    validated = with_sentinel.selectExpr(
        "*",
        "try_variant_get(_pair, '$[1]', 'bigint') <=> _seal AS _is_json",
        "try_variant_get(_pair, '$[0]', 'map<string, variant>') AS _object",
    )
    return _compute_once(
        validated,
        drop="_seal, _json, _entries, _pair, _is_json, _object",
        entries="IF(_is_json, coalesce(_entries, _object), NULL)",
        reason="""CASE
            WHEN msg_value IS NULL THEN 'no_value'
            WHEN doc IS NULL THEN 'invalid_utf8'
            WHEN NOT _is_json THEN 'invalid_json'
            WHEN _object IS NULL THEN 'not_object' END""",
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse the documents in a history dump, as `parse` does for messages.

    Dump fields have a null arrival time, so any message overrides them. If a corrupt dump contains
    duplicate ids, those documents are merged in `doc_no` order.
    """
    return _with_variant_safe_json(documents).selectExpr(
        "id_transacao",
        "doc",
        "coalesce(_entries, CAST(parse_json(_json) AS MAP<STRING, VARIANT>)) AS entries",
        "written",
        "timestamp(NULL) AS arrived_at",
        "bigint(NULL) AS msg_partition",
        "doc_no AS msg_offset",
    )


def with_fields(parsed: DataFrame, *columns: str) -> DataFrame:
    """Add the given `FIELDS`. Requesting `id` also adds the key `id_transacao` if it is missing."""
    decoded = parsed
    for column in columns:
        value_sql = f"entries['{FIELDS[column]}']"
        with_type_and_text = decoded.selectExpr(
            "*",
            f"schema_of_variant({value_sql}) AS _type",
            f"string({value_sql}) AS _text",
        )
        ordered_json_sql = variants.order_preserving_json_sql(
            "doc", FIELDS[column], "_text"
        )
        struct_sql = _field_sql(
            f"'{FIELDS[column]}'", "_type", "_text", ordered_json_sql
        )
        field_sql = f"IF(_type IS NULL, NULL, {struct_sql})"
        decoded = _compute_once(
            with_type_and_text, drop="_type, _text", **{column: field_sql}
        )
    if "id" in columns and "id_transacao" not in parsed.columns:
        return decoded.withColumn("id_transacao", fields.text("id"))
    return decoded


def with_all_fields(parsed: DataFrame) -> DataFrame:
    """Replace `entries` with the five `FIELDS` and an `extras` map of all other fields by name."""
    # Higher-order functions don't support codegen, so pass an empty map unless the row has extras.
    decoded = _compute_once(
        with_fields(parsed, *FIELDS),
        drop="entries",
        _all=f"IF({_EXTRA_FIELD_COUNT_SQL} > 0, entries, map())",
    )
    extra_entries_sql = (
        f"map_filter(_all, (name, value) -> name NOT IN ({_KNOWN_NAMES_SQL}))"
    )
    field_sql = _field_sql(
        "name", "schema_of_variant(value)", "string(value)", "string(value)"
    )
    extras_sql = (
        f"transform_values({extra_entries_sql}, (name, value) -> {field_sql}) AS extras"
    )
    return decoded.selectExpr("* EXCEPT (_all, written)", extras_sql)


def get_accepted_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Return messages that contain exactly one JSON object, with the given `FIELDS` decoded."""
    return with_fields(parse(messages).filter("reason IS NULL"), *columns)


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, each with its rejection `reason`."""
    return (
        parse(messages).filter("reason IS NOT NULL").select(*MESSAGE_COLUMNS, "reason")
    )


def typed_rows(messages: DataFrame) -> DataFrame:
    """Return one flat, typed row per accepted message, including the amount's source type."""
    value = fields.coerce_to_double("amount")
    decoded = get_accepted_messages(messages, *FIELDS).withColumn("value", value)
    amount_kind_sql = """CASE
        WHEN amount IS NULL THEN 'absent'
        WHEN amount.kind IN ('object', 'array') THEN 'container'
        WHEN amount.kind = 'string' THEN IF(value IS NULL, 'other_string', 'numeric_string')
        ELSE amount.kind END"""
    amount_sql = """CASE
        WHEN amount IS NULL THEN 0
        WHEN amount.kind = 'boolean' THEN IF(amount.text = 'true', 1, 0)
        ELSE value END"""
    return decoded.select(
        "msg_partition",
        "msg_offset",
        "id_transacao",
        fields.integer("customer").alias("id_cliente"),
        F.expr(amount_kind_sql).alias("amount_kind"),
        F.expr(amount_sql).alias("amount"),
        fields.text("category").alias("categoria"),
        fields.as_timestamp("sale_time").alias("sold_at"),
        F.expr(f"bigint({_EXTRA_FIELD_COUNT_SQL})").alias("extra_fields"),
    )


def _with_variant_safe_json(rows: DataFrame) -> DataFrame:
    """Add `_json`, a VARIANT-safe `doc`, plus `_entries` and `written` from the fallback parser.

    The rarely used fallback handles documents that may exceed VARIANT limits. It runs in a separate
    projection because higher-order functions exclude a projection from whole-stage codegen.
    """
    flagged = _compute_once(
        rows.selectExpr(
            "*", f"{variants.replace_unpaired_surrogates_sql('doc')} AS _whole"
        ),
        drop="_whole",
        _json="_whole",
        _is_awkward=json_text.may_exceed_variant_limits_sql("doc"),
    )
    return flagged.selectExpr("*", f"{_FALLBACK_PARSE_SQL} AS _apart").selectExpr(
        "* EXCEPT (_json, _is_awkward, _apart)",
        """CASE WHEN NOT _is_awkward THEN _json
            WHEN _apart IS NOT NULL THEN nvl2(_apart.entries, '{}', '0') END AS _json""",
        "_apart.entries AS _entries",
        "_apart.written",
    )


def _field_sql(name: str, type_name: str, cast_text: str, container_text: str) -> str:
    kind_sql = variants.json_type_sql(type_name)
    text_sql = f"coalesce(written[{name}], {variants.text_sql(type_name, cast_text, container_text)})"
    return (
        f"struct({', '.join(POSITION_COLUMNS)}, {kind_sql} AS kind, {text_sql} AS text)"
    )


def _compute_once(rows: DataFrame, drop: str, **columns: str) -> DataFrame:
    """Evaluate expensive columns once via a single-row generator, and remove the `drop` columns.

    With a plain projection, Catalyst would inline the expressions into every downstream filter. A
    generator also gets its own method in the generated code. That keeps each method under the
    JVM's 8,000-byte JIT compilation limit, beyond which decoding takes twice as long.
    """
    columns_sql = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return rows.selectExpr(
        f"* EXCEPT ({drop})", f"inline(array(struct({columns_sql})))"
    )
