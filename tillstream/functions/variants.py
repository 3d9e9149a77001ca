"""SQL fragments that convert between VARIANT values, fields (see `fields`) and JSON text."""

# JSON types keyed by the first two letters of `schema_of_variant`.
_JSON_TYPE_MAP = """map(
    'ST', 'string', 'BI', 'number', 'DE', 'number', 'DO', 'number',
    'BO', 'boolean', 'OB', 'object', 'AR', 'array', 'VO', 'null')"""

# A number format with enough decimal places for the smallest double.
_PLAIN_NUMBER_FORMAT = "concat('0.0', repeat('#', 340))"

# Match JSON text up to and including the next unpaired surrogate escape.
_SURROGATE_PAIR_PATTERN = r"\\ud[89ab]..\\ud[c-f].."
_UNPAIRED_SURROGATE_PATTERN = rf"(?i)\G((?:[^\\]++|{_SURROGATE_PAIR_PATTERN}|\\(?!ud[89a-f]).)*+)\\(?-i:u)d[89a-f][0-9a-f]{{2}}"


def replace_unpaired_surrogates_sql(doc: str) -> str:
    """Return SQL that replaces each unpaired surrogate in JSON text with U+FFFD.

    UTF-8 cannot encode them, and Spark fails on two keys that differ only in unpaired surrogates.
    """
    repaired = rf"regexp_replace({doc}, r'{_UNPAIRED_SURROGATE_PATTERN}', r'$1\\ufffd')"
    return rf"IF(contains({doc}, r'\u'), {repaired}, {doc})"


def json_type_sql(type_name: str) -> str:
    """Return SQL for the JSON type of a value, given its `schema_of_variant`."""
    return f"{_JSON_TYPE_MAP}[left({type_name}, 2)]"


def text_sql(type_name: str, cast_text: str, container_text: str) -> str:
    """Return SQL for the text of a value, given its `schema_of_variant` and its cast to a string.

    The cast gives large doubles an exponent and writes 600.0 as 600; both are undone here. A
    number beyond the range of a double becomes 1e999. `container_text` is evaluated only for
    arrays and objects. Use `json_text` instead for integers beyond 64 bits.
    """
    return f"""CASE
        WHEN {type_name} = 'DOUBLE'
            THEN replace(format_number(double({cast_text}), {_PLAIN_NUMBER_FORMAT}), '∞', '1e999')
        WHEN endswith({type_name}, ',0)') THEN {cast_text} || '.0'
        WHEN endswith({type_name}, '>') THEN {container_text}
        ELSE {cast_text} END"""


def order_preserving_json_sql(doc: str, key: str, cast_text: str) -> str:
    """Return SQL that extracts a top-level array or object as compact JSON, preserving key order.

    A cast sorts the keys. `get_json_object` doesn't, but it returns the first occurrence of a
    duplicate key, so its result is used only if it matches the cast.
    """
    extracted = f"get_json_object({doc}, '$.{key}')"
    return f"IF(string(try_parse_json({extracted})) = {cast_text}, {extracted}, {cast_text})"


def quote_sql(text: str) -> str:
    """Return SQL that quotes text as a JSON string, using the JSON writer only if it needs escaping."""
    return rf"""IF({text} RLIKE r'["\\\x00-\x1f]',
        trim(BOTH '[]' FROM to_json(array({text}))), concat('"', {text}, '"'))"""


def json_sql(field: str) -> str:
    """Return SQL that serialises a field as a JSON value, or SQL null if it is missing."""
    text = f"{field}.text"
    return f"""CASE {field}.kind
        WHEN 'string' THEN {quote_sql(text)} WHEN 'null' THEN 'null' ELSE {text} END"""
