import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain_python
from tests.support import feed, make_input_df, collect_tuples
from tillstream.operators import decoding

# Synthetic payloads, most of them deliberately malformed.
REJECTION_REASONS = {
    None: "no_value",
    b'{"a":"\xff"}': "invalid_utf8",
    b"": "invalid_json",
    b'{"a":1': "invalid_json",
    b"{'a':1}": "invalid_json",
    b'{"a":NaN}': "invalid_json",
    b'{"a":1} ok': "invalid_json",
    b'{"a":1}]': "invalid_json",
    b'{"a":1}{"a":2}': "invalid_json",
    b'{"a":1},7]': "invalid_json",
    b"\xef\xbb\xbf{}": "invalid_json",
    b'{"a":"\n"}': "invalid_json",
    b"[1,2]": "not_object",
    b"42": "not_object",
    b"null": "not_object",
    b'"{}"': "not_object",
    b"{}": None,
    b'{"a":"' + b'[\\"' * 300 + b'","b":[' + b"{}," * 9_000 + b"[]]}": None,
    b' \t{"a":1,"a":2}\r\n': None,
}


def collect_columns(df, *columns):
    rows = collect_tuples(df.orderBy("msg_offset").select(*columns))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def test_malformed_messages_get_first_matching_rejection_reason(spark):
    parsed_df = decoding.parse(
        make_input_df(spark, "vendas_raw", feed(REJECTION_REASONS))
    )
    assert collect_columns(parsed_df, "reason") == list(REJECTION_REASONS.values())


def test_deeply_nested_json_is_accepted_and_preserved_verbatim(spark):
    values = [
        '{"a":[' * n + r'"]\"",1.50' + "]}" * n for n in (150, 495, 2_500, 50_000)
    ]
    messages_df = make_input_df(
        spark, "vendas_raw", feed(f'{{"x": {value} }}' for value in values)
    )
    decoded_df = decoding.with_all_fields(decoding.parse(messages_df))
    assert collect_columns(decoded_df, "reason", "extras.x.text") == [
        (None, value) for value in values
    ]


def test_detects_syntax_errors_in_deeply_nested_json(spark):
    nested_json = "[" * 2_000 + "{}" + "]" * 2_000
    expected_reasons = {
        nested_json: "not_object",
        f'{{"{"n" * 60_000}":{"9" * 2_000}}}': None,
    }
    # Deliberately malformed JSON.
    malformed = [
        nested_json.replace("{}", inner)
        for inner in ("{]", "1 2", "1,", "NaN", '"\\x"', '"\t"')
    ]
    malformed += [
        nested_json[:-1],
        f'{nested_json}}},{{"b":1',
        f'{nested_json}}} x {{"b":1',
    ]
    expected_reasons |= dict.fromkeys(
        (f'{{"a":{value}}}' for value in malformed), "invalid_json"
    )
    parsed_df = decoding.parse(
        make_input_df(spark, "vendas_raw", feed(expected_reasons))
    )
    assert collect_columns(parsed_df, "reason") == list(expected_reasons.values())


def test_rejected_messages_preserve_raw_bytes(spark):
    rejected_df = decoding.get_rejected_messages(
        make_input_df(spark, "vendas_raw", feed(REJECTION_REASONS))
    )
    assert collect_columns(rejected_df, "msg_value") == [
        value for value, reason in REJECTION_REASONS.items() if reason
    ]


@pytest.mark.parametrize(
    ("field", "columns", "expected"),
    [
        (
            "valor_total",
            ("amount_kind", "amount"),
            {
                "6.1e2": ("number", 610.0),
                '" -7.5E1 "': ("numeric_string", -75.0),
                '"600d"': ("other_string", None),
                '"0x1p10"': ("other_string", None),
                '"Infinity"': ("other_string", None),
                "true": ("boolean", 1.0),
                "[1]": ("container", None),
                "null": ("null", None),
                '900,"valor_total":null': ("null", None),
            },
        ),
        (
            "Valor_total",
            ("amount_kind", "amount", "extra_fields"),
            {"9": ("absent", 0.0, 1)},
        ),
        (
            "id_cliente",
            ("id_cliente",),
            {
                "17": 17,
                '"17"': None,
                "17.0": None,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
            },
        ),
        ("id_cliente", ("id_cliente",), {f"{10**18}.0": None, f"-{10**17}.0": None}),
        (
            "timestamp",
            ("sold_at",),
            {
                '"2024-02-29T23:59:59Z"': datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
                '"2025-02-29T00:00:00Z"': None,
                '"2025-03-04T23:59:60Z"': None,
                '"2025-03-04T05:06:07+00:00"': None,
                '"0000-01-01T00:00:00Z"': None,
            },
        ),
        (
            "id_transacao",
            ("id_transacao",),
            {
                "600": "600",
                "600.00": "600.0",
                "6e2": "600.0",
                "1.5e7": "15000000.0",
                "1e-7": "0.0000001",
                "123456789012345678901234": "123456789012345678901234",
                "1" * 39: "1" * 39,
                "1" * 38 + "2": "1" * 38 + "2",
                "1000000000000000000.00": "1000000000000000000.0",
                "1.50000000000000000000e2": "150.0",
                '" \\u00e9"': " é",
                '[1, 2.0, "a"]': '[1,2.0,"a"]',
                '{"b": 1, "a": null}': '{"b":1,"a":null}',
                '[1],"id_transacao":[2]': "[2]",
            },
        ),
    ],
)
def test_decodes_field_into_typed_columns(spark, field, columns, expected):
    # An oversized number, overwritten by a duplicate key, forces the same values through the fallback parser.
    prefixes = ("{", f'{{"{field}":{10**30},')
    payloads = [
        f'{prefix}"{field}":{value}}}' for prefix in prefixes for value in expected
    ]
    typed_df = decoding.typed_rows(make_input_df(spark, "vendas_raw", feed(payloads)))
    assert collect_columns(typed_df, *columns) == 2 * list(expected.values())


_json_scalars = (
    st.none() | st.booleans() | st.integers(-(10**6), 10**6) | st.text(max_size=4)
)
_json_values = st.recursive(
    _json_scalars,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=4,
)


@st.composite
def _corrupted_json(draw):
    value = draw(
        st.dictionaries(st.text(max_size=3), _json_values, max_size=3) | _json_values
    )
    payload = json.dumps(value, ensure_ascii=draw(st.booleans())).encode()
    index = draw(st.integers(0, len(payload)))
    inserted_bytes = draw(
        st.sampled_from([b"", b"]", b"}", b",", b'"', b" ", b"\\", b",0]", b"\xc3"])
    )
    return payload[:index] + inserted_bytes + payload[index + draw(st.integers(0, 1)) :]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(_corrupted_json(), min_size=40, max_size=60))
def test_validation_matches_strict_json_parser(spark, payloads):
    payloads = payloads + [
        payload.replace(b"{", b'{"n":%d,' % 10**30, 1) for payload in payloads
    ]
    results = map(plain_python.decode, payloads)
    expected = [result if isinstance(result, str) else None for result in results]
    assert (
        collect_columns(
            decoding.parse(make_input_df(spark, "vendas_raw", feed(payloads))), "reason"
        )
        == expected
    )
