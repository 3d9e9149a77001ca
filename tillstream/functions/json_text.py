"""SQL fragments that parse JSON text token by token, without recursion.

Spark's VARIANT type recurses into nested values and rounds very long numbers. For the few
documents that may exceed its limits, top-level fields of any depth and length are extracted here,
and VARIANT receives only a placeholder of the same type for each.
"""

# Serialising about 700 levels of nesting overflows an executor's stack; this limit stays below that.
_MAX_VARIANT_BRACKETS = 256
# Spark's parser rejects keys of this many characters.
_MAX_VARIANT_BYTES = 50_000

_TOKEN_PATTERN = r""""(?:[^"\\]++|\\.)*+"|[^ \t\r\n"\[\]{}:,]++|["\[\]{}:,]"""
_JSON_PARSER_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '2147483647', 'maxNumLen', '2147483647', 'maxStringLen', '2147483647')"""
_STRING_PATTERN = r""""(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+["]"""


def may_exceed_variant_limits_sql(doc: str) -> str:
    """Return SQL that checks if a document may exceed VARIANT's depth, number or key length limits."""
    size = f"octet_length({doc})"
    too_deep = rf"{size} > {2 * _MAX_VARIANT_BRACKETS} AND regexp_count({doc}, r'[\[{{]') > {_MAX_VARIANT_BRACKETS}"
    return (
        f"({doc} RLIKE '[0-9]{{19}}' OR {size} >= {_MAX_VARIANT_BYTES} OR {too_deep})"
    )


def is_valid_sql(doc: str) -> str:
    """Return SQL that checks if a document is exactly one JSON value.

    The streaming parser validates the values it skips. Only a single value is valid both after a
    key and inside an array, and only then does the parser reach the trailing sentinel, a hash of
    the document. Valid strings are emptied first, so that no key exceeds the length limit.
    """
    stripped = f"""regexp_replace({doc}, r'{_STRING_PATTERN}|(")(?s:.*)', '""$1')"""
    sentinel = f"xxhash64({doc})"
    wrapped = f"""concat('{{"a":', {stripped}, ',"b":[', {stripped}, '],"seal":', string({sentinel}), '}}')"""
    return f"from_json({wrapped}, 'seal BIGINT', {_JSON_PARSER_OPTIONS}).seal <=> {sentinel}"


def parse_object_sql(doc: str) -> str:
    """Return SQL that parses valid JSON into a struct of the maps `entries` and `written`.

    Both are null if the document is not an object. `written` holds the text of each string,
    container and long number without an exponent.
    """
    value = "member.value"
    first_char = "left(member.value, 1)"
    placeholder = f"""CASE
        WHEN {first_char} = '[' THEN '[]' WHEN {first_char} = '{{' THEN '{{}}' WHEN {first_char} = '"' THEN '""'
        WHEN length({value}) < 19 THEN {value}
        ELSE replace(string(double({value})), 'Infinity', '1e999') END"""
    compact_json = f"IF({may_exceed_variant_limits_sql(value)}, {value}, get_json_object({value}, '$'))"
    value_text = rf"""CASE
        WHEN {first_char} IN ('[', '{{') THEN {compact_json}
        WHEN {first_char} = '"' THEN {unquote_sql(value)}
        WHEN {value} RLIKE '^[-.0-9]{{19,}}$' THEN regexp_replace({value}, r'(\.\d+?)0++$', '$1')
        END"""

    def build_map(value_sql: str) -> str:
        return (
            f"map_from_arrays(members.name, transform(members, member -> {value_sql}))"
        )

    maps = f"({build_map(f'parse_json({placeholder})')} AS entries, {build_map(value_text)} AS written)"
    return _let(
        "members",
        rf"IF({doc} RLIKE r'^\s*\{{', {_extract_members_sql(doc)}, NULL)",
        maps,
    )


def unquote_sql(json_string: str) -> str:
    """Return SQL that decodes a JSON string of any length."""
    return f"from_json(concat('[', {json_string}, ']'), 'ARRAY<STRING>', {_JSON_PARSER_OPTIONS})[0]"


def first_value_sql(doc: str) -> str:
    """Return SQL that truncates a document where its first bracket closes.

    The result is null if the bracket never closes, and may be invalid JSON.
    """
    depth = f"seen.depth + {_depth_delta_sql('token')}"
    next_state = f"({depth} AS depth, seen.taken + 1 AS taken)"
    merge = f"IF(seen.taken > 0 AND seen.depth = 0, seen, {next_state})"
    finish = "seen -> IF(seen.depth = 0, array_join(slice(tokens, 1, seen.taken), ' '), NULL)"
    first_value = f"aggregate(tokens, (0 AS depth, 0 AS taken), (seen, token) -> {merge}, {finish})"
    return _let("tokens", _tokenise_sql(doc), first_value)


def _extract_members_sql(doc: str) -> str:
    """Return SQL that splits a valid object into `name`/`value` pairs at its top-level colons."""
    colon_positions = f"""aggregate(
        tokens,
        (0 AS depth, 1 AS place, CAST(array() AS ARRAY<INT>) AS colons),
        (seen, token) -> (
            seen.depth + {_depth_delta_sql("token")} AS depth,
            seen.place + 1 AS place,
            IF(seen.depth = 1 AND token = ':', seen.colons || array(seen.place), seen.colons)
                AS colons)).colons"""
    # A value ends before the comma and the key that precede the next colon.
    value_length = "coalesce(get(colons, n + 1), size(tokens) + 2) - colon - 3"
    members = f"""transform(colons, (colon, n) -> (
        {unquote_sql("tokens[colon - 2]")} AS name,
        array_join(slice(tokens, colon + 1, {value_length}), '') AS value))"""
    return _let("tokens", _tokenise_sql(doc), _let("colons", colon_positions, members))


def _tokenise_sql(doc: str) -> str:
    return f"regexp_extract_all({doc}, r'{_TOKEN_PATTERN}', 0)"


def _depth_delta_sql(token: str) -> str:
    return f"int({token} IN ('[', '{{')) - int({token} IN (']', '}}'))"


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds `name` to `value` within `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
