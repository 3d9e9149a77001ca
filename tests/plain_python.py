"""Reference implementation that decodes and merges messages one at a time using stdlib json."""

import json

from tests.support import run_sql, collect_tuples


def _reject_json_constant(constant):
    raise ValueError(constant)


def decode(payload: bytes | None) -> dict | str:
    """Return the parsed JSON object, or the rejection reason if the payload is invalid."""
    if payload is None:
        return "no_value"
    try:
        value = json.loads(payload.decode(), parse_constant=_reject_json_constant)
    except UnicodeDecodeError:
        return "invalid_utf8"
    except ValueError:
        return "invalid_json"
    return value if isinstance(value, dict) else "not_object"


def text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def history(data_dir: str) -> dict[str | None, dict]:
    query = "SELECT msg_value FROM vendas_raw ORDER BY arrived_at, msg_partition, msg_offset"
    documents = {}
    for (payload,) in collect_tuples(run_sql(data_dir, query)):
        fields = decode(payload)
        if isinstance(fields, dict):
            documents.setdefault(text(fields.get("id_transacao")), {}).update(fields)
    return documents
