import json
from collections import defaultdict

from tests import plain_python
from tests.support import (
    assert_same_rows,
    append_table_file,
    feed,
    run_sql,
    collect_tuples,
)
from tillstream.operators import decoding
from tillstream.plans import topic as jobs
from tillstream.sources import store
from tillstream.sources.topic import FolderTopic

SALE = (
    '{"id_transacao": "a}", "valor_total": 600, "categoria": "Eletrônicos", "x": [{}]}'
)
# Synthetic, deliberately malformed payloads mapped to the expected repair.
REPAIR_CASES = {
    SALE.encode("latin-1"): "latin1",
    json.dumps(SALE).encode(): "unquoted",
    f" [ {SALE} ]\n".encode(): "unwrapped",
    f'{SALE} "and more'.encode(): "trimmed",
    (SALE * 2).encode(): "trimmed",
    f"[{SALE},{SALE}]".encode(): "none",
    f"[{SALE}] more".encode(): "none",
    f"{SALE} more".encode("latin-1"): "none",
    json.dumps(f"[{SALE}]").encode(): "none",
    f"more {SALE}".encode(): "none",
    b'{"a":1 2} more': "none",
    SALE[:-1].encode(): "none",
    b"": "none",
    None: "none",
}


def extract_message_key(payload):
    fields = plain_python.decode(payload)
    return (
        plain_python.text(fields.get("id_transacao"))
        if isinstance(fields, dict)
        else None
    )


def test_redrive_applies_single_repair_and_republishes_once(spark, tmp_path, out):
    data_dir = append_table_file(tmp_path, "vendas_raw", feed([*REPAIR_CASES, SALE]))
    jobs.quarantine_redrive(spark, data_dir, out)
    rows = jobs.quarantine_redrive(spark, data_dir, out).orderBy("msg_offset").collect()
    assert [row.repair for row in rows] == list(REPAIR_CASES.values())
    assert {row[3:6] for row in rows[:5]} == {("a}", 600.0, "Eletrônicos")}
    assert all(json.loads(row.payload) == json.loads(SALE) for row in rows[:5])
    assert {row[3:] for row in rows[5:]} == {(None,) * 4}

    republished_df = decoding.get_accepted_messages(
        FolderTopic(spark, f"{out}/redriven_topic").read()
    )
    assert sorted(collect_tuples(republished_df.select("msg_offset"))) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    quarantine_df = store.load(spark, f"{out}/mended_quarantine").select(
        "msg_value", "repair"
    )
    assert dict(collect_tuples(quarantine_df)) == REPAIR_CASES


def test_rekey_preserves_messages_and_assigns_sequential_offsets_per_partition(
    spark, messy_shop, tmp_path
):
    rekeyed_df = jobs.topic_rekey(
        spark, messy_shop, destination=f"{tmp_path}/vendas_raw.parquet"
    )
    source_rows = collect_tuples(
        run_sql(
            messy_shop, "SELECT msg_partition, msg_offset, msg_value FROM vendas_raw"
        )
    )
    assert_same_rows(
        rekeyed_df.select("msg_partition", "msg_offset", "value_bytes", "new_key"),
        [
            (
                *position,
                None if value is None else len(value),
                extract_message_key(value),
            )
            for *position, value in source_rows
        ],
    )
    offsets_by_partition = defaultdict(list)
    partition_by_key = {}
    for row in rekeyed_df.orderBy(
        "arrived_at", "msg_partition", "msg_offset"
    ).collect():
        offsets_by_partition[row.new_partition].append(row.new_offset)
        assert (
            partition_by_key.setdefault(row.new_key, row.new_partition)
            == row.new_partition
        )
    assert set(offsets_by_partition) == set(
        range(len({partition for partition, *_ in source_rows}))
    )
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert plain_python.history(str(tmp_path)) == plain_python.history(messy_shop)
