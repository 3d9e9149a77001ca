"""Check the physical plan properties that determine whether a job scales."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, sum_plan_metric, collect_tuples
from tillstream import catalog
from tillstream.operators import (
    alerts,
    decoding,
    graphs,
    history,
    joins,
    positions,
    profiling,
    report,
)
from tillstream.plans import sales
from tillstream.session import overridden
from tillstream.sources.tables import read_table, stream_table
from tillstream.streaming import history as loader
from tillstream.streaming.sales import start_hourly_revenue
from tillstream.workspace import Workspace

READ_ONLY_JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if "out_dir" not in job.__annotations__
}


@pytest.fixture
def messages(spark, small_shop):
    return read_table(spark, small_shop, "vendas_raw")


def get_explain_output(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, small_shop, capsys, name):
    plan = get_explain_output(READ_ONLY_JOBS[name](spark, small_shop), capsys)
    assert not re.search("Python|InPandas|CartesianProduct|NestedLoopJoin", plan)


def test_alerts_parse_each_message_once_and_never_shuffle(messages, capsys):
    plan = get_explain_output(alerts.to_alerts(messages), capsys)
    # The other parseJson calls only handle individual fields: arrays, objects or values VARIANT cannot represent.
    assert re.findall(r"parseJson\((?!get_json_object|CASE)(\w+)", plan) == ["concat"]
    assert "Exchange" not in plan
    assert "msg_key" not in plan


@pytest.mark.parametrize(
    "decode", [decoding.typed_rows, profiling.check_rules, loader.decode]
)
def test_decoder_codegen_stays_below_jit_method_size_limit(messages, capsys, decode):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_explain_output(decode(messages), capsys, "codegen"),
    )
    assert 0 < max(map(int, method_sizes)) < 8_000


def test_report_refresh_prunes_history_columns_to_amount_and_category(
    spark, messages, out, capsys
):
    workspace = Workspace(spark, out)
    loader.load(messages, workspace)
    plan = get_explain_output(
        report.compute_exact_totals(workspace.read_history(*report.REPORT_FIELDS)),
        capsys,
    )
    read_schema = (
        "struct<amount:struct<kind:string,text:string>,category:struct<text:string>>"
    )
    assert f"ReadSchema: {read_schema}" in plan


def test_merge_uses_partial_aggregation_before_single_shuffle(messages, capsys):
    merged_df = history.merge_fields(
        decoding.get_accepted_messages(messages, "id", "amount"), ["amount"]
    )
    plan = get_explain_output(merged_df, capsys, "simple")
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_streaming_deduplication_uses_partial_aggregation_before_shuffle(
    spark, small_shop, out, capsys
):
    revenue_stream = start_hourly_revenue(
        stream_table(spark, small_shop, "compras"), Workspace(spark, out)
    )
    revenue_stream.final()
    revenue_stream.query.explain()
    assert "partial_min" in capsys.readouterr().out.rpartition("Exchange")[2]


def test_offset_and_expiry_filters_are_pushed_down_to_parquet_scan(
    spark, small_shop, messages, capsys
):
    offsets_df = positions.get_committed_offsets(
        read_table(spark, small_shop, "offset_commits"), "historico"
    )
    unread_plan = get_explain_output(positions.unread(messages, offsets_df), capsys)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(msg_offset", unread_plan)
    alerts_plan = get_explain_output(
        alerts.filter_active(read_table(spark, small_shop, "alertas"), "2025-03-03"),
        capsys,
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(expires_at", alerts_plan)


def test_offset_filter_is_pushed_down_with_1000_partitions(spark, messages, capsys):
    offsets_df = spark.range(1_000).selectExpr(
        "id AS msg_partition", "7 * id AS next_offset"
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        unread_plan = get_explain_output(positions.unread(messages, offsets_df), capsys)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(msg_offset", unread_plan)


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Build a store with 200,000 keys in one commit, then two commits that update three of them."""

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    workspace = Workspace(spark, str(tmp_path_factory.mktemp("large_store")))
    counts_store = workspace.store(
        "counts", "key STRING, n BIGINT", sum_by_key, key="key"
    )
    for num_keys in (200_000, 3, 2):
        counts_store.add(
            spark.range(0, num_keys, 1, 2).selectExpr(
                "md5(string(id)) AS key", "1 AS n"
            )
        )
    return counts_store


def test_key_filter_prunes_large_store_scan_for_small_batch(spark, large_store):
    key_filter = joins.build_key_filter(
        spark.range(2, 6).selectExpr("md5(string(id)) AS key")
    )
    filtered_df = key_filter(large_store.scan(large_store.commits()))
    assert len(filtered_df.collect()) == 5
    assert sum_plan_metric(filtered_df, "Scan", "numOutputRows") < 10_000


def test_store_read_shuffles_only_keys_from_recent_commits(large_store):
    totals_df = large_store.read().selectExpr("count(*)", "sum(n)", "max(n)")
    assert [tuple(row) for row in totals_df.collect()] == [(200_000, 200_005, 3)]
    assert 0 < sum_plan_metric(totals_df, "Exchange", "shuffleRecordsWritten") < 30


@pytest.mark.parametrize(
    "name",
    [
        "scheduled_report_stream",
        "fan_out_run",
        "history_load_stream",
        "history_resume",
        "system_takeover",
        "topic_to_revenue_report",
        "checkout_to_report",
    ],
)
def test_decoded_batch_is_staged_to_files_and_cleaned_up(
    spark, small_shop, monkeypatch, name
):
    staged_files, original_store = [], loader.store

    def store_spy(decoded_df, *args):
        assert not decoded_df.is_cached
        staged_files.extend(map(Path.from_uri, decoded_df.inputFiles()))
        original_store(decoded_df, *args)

    monkeypatch.setattr(loader, "store", store_spy)
    catalog.discover_jobs()[name](spark, small_shop)
    assert staged_files and not any(file.exists() for file in staged_files)


def test_nearest_source_search_prunes_edges_along_chain(spark, monkeypatch):
    edge_counts, original_stage = [], graphs.stage

    def stage_spy(df):
        staged_df = original_stage(df)
        edge_counts.extend([staged_df.count()] if "circle" in df.columns else [])
        return staged_df

    monkeypatch.setattr(graphs, "stage", stage_spy)
    chain_df = spark.range(10).selectExpr(
        "id AS circle", "explode(array(id, id + 1)) AS node"
    )
    nearest_df = graphs.find_nearest_sources(chain_df, spark.range(1).toDF("node"))
    assert sorted(collect_tuples(nearest_df)) == [(node, node, 0) for node in range(11)]
    assert edge_counts == [20, 13, 5]


def test_top_customers_uses_partial_window_limit_and_reuses_exchange(spark, small_shop):
    plan = get_executed_plan(sales.top_customers_by_category(spark, small_shop))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_skew_join(spark, how):
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "rand(1) AS payload")
    lookup_df = skewed_df.groupBy("key").agg(F.count("*").alias("n"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb",
    }
    with overridden(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            joins.lookup_join(skewed_df, lookup_df, ["key"], how)
        )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_key_filter_broadcasts_only_within_key_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    input_df = spark.range(20).selectExpr("nullif(id % 10, 0) AS key", "id")
    filtered_df = joins.build_key_filter(
        spark.sql("VALUES (NULL), (7L), (7L) AS t(key)")
    )(input_df)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert ("BroadcastHashJoin" in get_executed_plan(filtered_df)) == is_broadcast
    assert sorted(row.id for row in filtered_df.collect()) == [0, 7, 10, 17]
