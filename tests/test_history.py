import json
from datetime import date
from decimal import Decimal

import pytest

from tests import plain_python
from tests.edge_feed import EDGE_CASE_MESSAGES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_table_file,
    feed,
    make_input_df,
    make_message,
    make_sale,
    collect_tuples,
)
from tillstream.operators import decoding, history, positions
from tillstream.plans import history as jobs
from tillstream.schemas import MESSAGE_COLUMNS
from tillstream.sources import store
from tillstream.sources.tables import read_table
from tillstream.sources.topic import sales_topic
from tillstream.streaming import history as loader
from tillstream.streaming.runner import await_all_termination
from tillstream.workspace import Workspace


def build_merged_history(messages_df):
    return history.merge_documents(
        history.from_messages(decoding.get_accepted_messages(messages_df))
    )


def collect_documents(history_df):
    return {
        row.id_transacao: json.loads(row.doc)
        for row in history.flatten(history_df).collect()
    }


@pytest.mark.usefixtures("one_file_per_batch")
@pytest.mark.parametrize("data", ["shop", "messy_shop"])
def test_streaming_load_with_restart_matches_sequential_upserts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = plain_python.history(data_dir)
    rows = jobs.history_load_stream(spark, data_dir, restart_after=1).collect()
    assert len(rows) == len(expected)
    for row in rows:
        document = expected[row.id_transacao]
        amount = document.get("valor_total")
        assert json.loads(row.doc) == document
        assert row.field_names == ",".join(sorted(document))
        assert row.valor_total == (amount if type(amount) in (int, float) else None)
        assert row.id_cliente == plain_python.text(document.get("id_cliente"))
        assert row.categoria == plain_python.text(document.get("categoria"))
        assert row.timestamp_text == plain_python.text(document.get("timestamp"))


def test_explicit_null_overwrites_but_missing_field_does_not(spark):
    documents = collect_documents(
        build_merged_history(make_input_df(spark, "vendas_raw", EDGE_CASE_MESSAGES))
    )
    assert len(documents) == 12
    assert documents["t1"]["categoria"] is None
    assert (
        documents["t3"].items()
        >= {"valor_total": 40.0, "categoria": "Moda", "cupom": "X"}.items()
    )
    assert documents[None] == make_sale(None, valor_total=700.0, categoria="Esportes")


def test_loads_messages_with_deep_nesting_and_unpaired_surrogates(spark):
    # Synthetic but valid payloads: very deep nesting and unpaired surrogate escapes.
    nested_json = '{"a":' * 5_000 + "1" + "}" * 5_000
    surrogate_payload = (
        r'{"id_transacao":"b","x":{"\ud800":1,"\uDC01":2},"y":"\\ud800 🎈 [\ud83c"}'
    )
    payloads = [
        f'{{"id_transacao":"a","categoria":{nested_json},"x":{nested_json},"y":"{{"}}',
        surrogate_payload,
    ]
    messages_df = make_input_df(spark, "vendas_raw", feed(payloads))
    documents = dict(
        collect_tuples(
            history.flatten(build_merged_history(messages_df)).select(
                "id_transacao", "doc"
            )
        )
    )
    assert documents["a"] == payloads[0]
    assert json.loads(documents["b"]) == make_sale("b", x={"�": 2}, y="\\ud800 🎈 [�")
    assert (
        history.trace_field_lineage(messages_df).filter("json_type = 'object'").count()
        == 3
    )


def test_topic_replay_is_idempotent_for_history_and_quarantine(spark, messy_shop, out):
    workspace = Workspace(spark, out)
    topic = sales_topic(spark, messy_shop)
    for reader in ("first", "second"):
        await_all_termination(
            loader.start_history_loader(topic.stream(), workspace, reader=reader)
        )
    assert collect_documents(workspace.history.read()) == plain_python.history(
        messy_shop
    )
    assert_same_rows(
        workspace.quarantine.read(), decoding.get_rejected_messages(topic.read())
    )
    workspace.history.compact()
    assert collect_documents(workspace.history.read()) == plain_python.history(
        messy_shop
    )


def test_log_compaction_preserves_merge_result_with_additional_messages(
    spark, messy_shop
):
    messages_df = read_table(spark, messy_shop, "vendas_raw")
    subset_df = messages_df.filter("msg_partition < 2")
    remaining_df = messages_df.filter("msg_partition >= 2")
    compacted_df = history.compact_messages(subset_df)
    log_df = compacted_df.select(*MESSAGE_COLUMNS)
    assert log_df.count() < subset_df.count() / 2
    assert collect_documents(
        build_merged_history(log_df.unionByName(remaining_df))
    ) == plain_python.history(messy_shop)
    assert_same_rows(history.compact_messages(log_df), compacted_df)


def test_compaction_retains_latest_message_for_empty_document(spark):
    compacted_df = history.compact_messages(
        make_input_df(spark, "vendas_raw", feed(["{}", "{}", make_sale("a")]))
    )
    assert_same_rows(compacted_df.select("msg_offset", "fields_won"), [(2, 0), (3, 1)])


def test_repeated_resume_applies_only_new_messages(spark, tmp_path, out):
    append_table_file(
        tmp_path,
        "transacoes",
        [(1, "a", '{"id_transacao":"a","valor_total":1,"x":null}')],
    )
    append_table_file(
        tmp_path,
        "offset_commits",
        [("historico", 0, 9, timestamp_at(0)), ("historico", 0, 2, timestamp_at(1))],
    )
    data_dir = append_table_file(
        tmp_path, "vendas_raw", feed([make_sale("old"), make_sale("a", valor_total=2)])
    )
    updated = ("a", "updated", 1, 2.0, None, 3)
    for _ in range(2):
        assert collect_tuples(jobs.history_resume(spark, data_dir, out)) == [updated]
    append_table_file(
        tmp_path, "vendas_raw", [make_message(1, make_sale("b"), partition=1)]
    )
    inserted = ("b", "inserted", 1, None, None, 1)
    assert_same_rows(jobs.history_resume(spark, data_dir, out), [updated, inserted])


def test_offsets_are_not_committed_when_history_write_fails(spark, out, monkeypatch):
    workspace = Workspace(spark, out)
    messages_df = make_input_df(spark, "vendas_raw", feed([make_sale("a")]))
    snapshot_df = make_input_df(spark, "transacoes", [])
    empty_offsets_df = spark.createDataFrame([], loader.POSITIONS)

    def raise_disk_full(_df):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(history, "merge_documents", raise_disk_full)
        loader.load_incremental(messages_df, snapshot_df, empty_offsets_df, workspace)
    loader.load_incremental(messages_df, snapshot_df, empty_offsets_df, workspace)
    assert collect_documents(workspace.history.read()) == {"a": make_sale("a")}


def test_crash_before_offset_commit_does_not_double_count_messages(
    spark, out, monkeypatch
):
    workspace = Workspace(spark, out)
    messages = feed([make_sale("a"), make_sale("b")])
    snapshot_df = make_input_df(spark, "transacoes", [])
    empty_offsets_df = spark.createDataFrame([], loader.POSITIONS)
    original_write = store.write_complete

    def fail_on_offset_write(df, folder, *args):
        if "/positions/" in folder:
            raise OSError("disk full")
        original_write(df, folder, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(store, "write_complete", fail_on_offset_write)
        loader.load_incremental(
            make_input_df(spark, "vendas_raw", messages[:1]),
            snapshot_df,
            empty_offsets_df,
            workspace,
        )
    loader.load_incremental(
        make_input_df(spark, "vendas_raw", messages),
        snapshot_df,
        empty_offsets_df,
        workspace,
    )
    counts_df = workspace.history.read().select("id_transacao", "messages")
    assert_same_rows(counts_df, [("a", 1), ("b", 1)])


def test_history_repair_is_idempotent(spark, tmp_path, out):
    append_table_file(
        tmp_path,
        "transacoes",
        [(7, "a", '{"valor_total":1}'), (8, "a", '{"valor_total":2}')],
    )
    append_table_file(
        tmp_path, "offset_commits", [("historico", 0, 4, timestamp_at(0))]
    )
    sales = [
        make_sale("a", valor_total=90),
        make_sale("b", x=[1]),
        make_sale("b", valor_total=4),
        make_sale("unread"),
    ]
    data_dir = append_table_file(tmp_path, "vendas_raw", feed(sales))
    for _ in range(2):
        summary = collect_tuples(jobs.history_repair(spark, data_dir, out))
        assert summary == [("Desconhecida", 1, Decimal("4.00"), 3, Decimal("7.00"))]
    [recovered] = (
        spark.read.parquet(f"{out}/repaired_history/*").filter("doc_no > 8").collect()
    )
    assert json.loads(recovered.doc) == make_sale("b", valor_total=4, x=[1])


def test_export_manifest_preserves_numeric_precision(spark, tmp_path):
    nested_json = "[" * 5_000 + "]" * 5_000
    docs = [
        f'{{"valor_total":900719925474099.27,"id_cliente":{10**19},"x":{nested_json}}}'
    ]
    docs += [f'{{"valor_total":1.00499999999999999,"id_cliente":{10**19 + 1}}}']
    docs += ['{"id_cliente":1.0}']
    data_dir = append_table_file(
        tmp_path, "transacoes", [(n, str(n), doc) for n, doc in enumerate(docs)]
    )
    manifest = collect_tuples(jobs.history_export_by_day(spark, data_dir))
    assert manifest == [(None, 3, 2, 2, Decimal("900719925474100.27"))]


@pytest.mark.parametrize("side", [positions.unread, positions.already_read])
def test_offset_join_fallback_matches_offset_filter(
    spark, messy_shop, monkeypatch, side
):
    messages_df = read_table(spark, messy_shop, "vendas_raw")
    offsets_df = positions.get_committed_offsets(
        read_table(spark, messy_shop, "offset_commits"), "historico"
    )
    filtered_rows = collect_tuples(side(messages_df, offsets_df))
    monkeypatch.setattr(positions, "MAX_FILTER_POSITIONS", 1)
    assert 0 < len(filtered_rows) < messages_df.count()
    assert_same_rows(side(messages_df, offsets_df), filtered_rows)


def test_lost_messages_can_be_replayed(spark, messy_shop, out):
    lost_ids = {
        row.id_transacao
        for row in jobs.lost_write_audit(spark, messy_shop, out).collect()
    }
    lost_df = store.load(spark, f"{out}/lost_messages").select(*MESSAGE_COLUMNS)
    assert lost_df.exceptAll(read_table(spark, messy_shop, "vendas_raw")).isEmpty()
    assert set(collect_documents(build_merged_history(lost_df))) == lost_ids


def test_reexport_overwrites_only_affected_date_partition(spark, tmp_path, out):
    def run_export(data_dir, days):
        timestamps = [day and f"2025-03-0{day}T00:00:00Z" for day in days]
        snapshot_rows = [
            (n, f"t{n}", json.dumps({"timestamp": ts}))
            for n, ts in enumerate(timestamps)
        ]
        manifest_df = jobs.history_export_by_day(
            spark, append_table_file(data_dir, "transacoes", snapshot_rows), out
        )
        return dict(collect_tuples(manifest_df.select("sale_date", "documents")))

    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    assert run_export(tmp_path / "all", [1, 1, 1, 2, None]) == {
        first_day: 3,
        second_day: 1,
        None: 1,
    }
    assert run_export(tmp_path / "again", [1, 1]) == {
        first_day: 2,
        second_day: 1,
        None: 1,
    }
