import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.edge_feed import EXPECTED_EDGE_COUNTS, EDGE_CASE_MESSAGES
from tests.support import (
    timestamp_at,
    append_table_file,
    feed,
    make_input_df,
    make_message,
    make_sale,
    collect_tuples,
)
from tillstream import catalog
from tillstream.cli import main
from tillstream.sources import store
from tillstream.sources.topic import sales_topic
from tillstream.streaming.history import load
from tillstream.streaming.report import start_periodic_refresh
from tillstream.streaming.runner import await_all_termination, stop_after_batches
from tillstream.streaming.system import System
from tillstream.workspace import Workspace


def wait_for(condition, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    while not (result := condition()):
        assert time.monotonic() < deadline
        time.sleep(0.2)
    return result


@pytest.fixture
def cli(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_consumers_advance_independently(spark, tmp_path, out):
    topic = sales_topic(
        spark, append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES[:6])
    )
    system = System(topic, Workspace(spark, out))
    await_all_termination(system.start("history"))
    assert not system.workspace.alerts.exists()
    append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES[6:])
    await_all_termination(system.start("alerts"))
    assert system.workspace.history.read().count() == 4
    for _ in range(2):
        system.run()
        assert collect_tuples(system.counts()) == [EXPECTED_EDGE_COUNTS]


def test_consumer_stops_and_resumes_while_another_keeps_running(spark, tmp_path, out):
    workspace = Workspace(spark, out)
    topic = sales_topic(
        spark, append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES[:6])
    )
    system = System(topic, workspace, every="200 milliseconds")
    history_query = system.start("history")
    alerts_query = system.start("alerts")
    try:
        stop_after_batches(alerts_query, batches=1)
        append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES[6:])
        wait_for(lambda: workspace.history.read().count() == 12)
        assert workspace.alerts.read().count() == 2
        alerts_query = system.start("alerts")
        wait_for(lambda: workspace.alerts.read().count() == 6)
        wait_for(lambda: workspace.feed.read().count() == 7)
    finally:
        history_query.stop()
        alerts_query.stop()


def test_running_system_consumes_messages_and_updates_report_timestamp_when_idle(
    spark, tmp_path, out
):
    workspace = Workspace(spark, out)
    topic = sales_topic(spark, append_table_file(tmp_path, "vendas_raw", []))
    queries = [
        System(topic, workspace, every="200 milliseconds").start("history"),
        start_periodic_refresh(workspace, workspace.report, refresh_seconds=1),
    ]

    def get_updated_at():
        return workspace.report.read().selectExpr("max(atualizado_em)").first()[0]

    try:
        append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES)
        first_updated_at = wait_for(get_updated_at)
        wait_for(lambda: get_updated_at() > first_updated_at)
    finally:
        for query in queries:
            query.stop()
    assert workspace.report.read().count() == 6


def test_consumer_failure_stops_all_queries(spark, tmp_path, out, monkeypatch):
    def fail(*_args):
        raise OSError("made-up failure")

    monkeypatch.setattr("tillstream.streaming.history.load", fail)
    topic = sales_topic(
        spark, append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES)
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        System(topic, Workspace(spark, out), every="200 milliseconds").run()
    assert spark.streams.active == []


def test_deeply_nested_sales_alert_and_add_revenue(spark, tmp_path, out):
    sales = [
        f'{{"id_transacao":{depth},"x":{"[" * depth}{"]" * depth},"valor_total":900}}'
        for depth in (300, 990, 5_000)
    ]
    topic = sales_topic(spark, append_table_file(tmp_path, "vendas_raw", feed(sales)))
    system = System(topic, Workspace(spark, out))
    system.run()
    assert collect_tuples(system.counts()) == [(3, 0, 3, 3, 3, 1, 3)]
    assert system.target.read().first().total_faturado == 2_700


def test_periodic_refresh_continues_after_failure(spark, out, caplog):
    workspace = Workspace(spark, out)
    load(
        make_input_df(
            spark, "vendas_raw", [make_message(1, make_sale("a", categoria="x" * 101))]
        ),
        workspace,
    )
    refresh_query = start_periodic_refresh(
        workspace, workspace.report, refresh_seconds=1
    )
    try:
        wait_for(lambda: "category_too_long" in caplog.text)
        load(
            make_input_df(
                spark, "vendas_raw", [make_message(2, make_sale("a", categoria="x"))]
            ),
            workspace,
        )
        wait_for(workspace.report.exists)
    finally:
        refresh_query.stop()


def test_cli_runs_services_individually(cli, tmp_path, out, monkeypatch):
    append_table_file(
        tmp_path,
        "compras",
        [
            ("a", 1, 120.5, "Moda", timestamp_at(0)),
            ("b", 2, 20.0, "Moda", timestamp_at(1)),
        ],
    )
    monkeypatch.setenv("TILLSTREAM_TOPIC", f"{tmp_path}/topic")
    monkeypatch.setenv("TILLSTREAM_OUT", out)
    monkeypatch.setenv("TILLSTREAM_THRESHOLD", "100")
    assert "2 messages sent" in cli("publish", "--sales", tmp_path / "compras.parquet")
    for service in ("alerts", "history", "report"):
        cli(service)
    assert "fraude:a" in cli("show-alerts")
    assert "fraude:" not in cli("show-alerts", "--id", "b")
    assert '"valor_total":20.0' in cli("show-history", "--id", "b")
    assert "140.50" in cli("show-report")
    assert "140.50" in cli("sql", "SELECT * FROM faturamento_por_categoria")
    assert "(R$ 120.5)" in cli("sql", "SELECT line FROM feed")
    assert "fraude:a" in cli(
        "sql", "SELECT * FROM alertas JOIN transacoes USING (id_transacao)"
    )
    assert f"{out}/alerts/" in cli("compact", "--as-of", "2999-01-01")
    assert "fraude:" not in cli("show-alerts")


def test_history_loader_starts_from_consumer_group_offsets(spark, cli, tmp_path, out):
    append_table_file(
        tmp_path, "vendas_raw", feed([make_sale("read"), make_sale("unread")])
    )
    append_table_file(
        tmp_path, "offset_commits", [("historico", 0, 2, timestamp_at(0))]
    )
    table_by_flag = {"--topic": "vendas_raw", "--commits": "offset_commits"}
    cli(
        "history",
        "--out",
        out,
        *(
            f"{flag}={tmp_path}/{table}.parquet"
            for flag, table in table_by_flag.items()
        ),
    )
    assert collect_tuples(
        Workspace(spark, out).history.read().select("id_transacao")
    ) == [("unread",)]


def test_processes_generated_traffic_end_to_end(spark, cli, tmp_path, out):
    path_args = ["--topic", tmp_path / "topic", "--out", out]
    for _ in range(2):
        cli("generate", "--rows", 500, "--seed", 1, *path_args)
    cli("system", *path_args)
    report_rows = Workspace(spark, out).report.read().collect()
    assert (len(report_rows), sum(row.qtd_transacoes for row in report_rows)) == (
        8,
        500,
    )


def test_job_accepts_settings_and_saves_result(spark, cli, small_shop, out):
    cli(
        "job",
        "alert_threshold_sweep",
        "step=250",
        "top=1000",
        "--data",
        small_shop,
        "--out",
        out,
    )
    result_df = store.load(spark, f"{out}/results/alert_threshold_sweep")
    assert sorted(row.threshold for row in result_df.collect()) == [
        250,
        500,
        750,
        1_000,
    ]


def test_every_job_is_listed_and_documented(cli):
    listing = cli("jobs")
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name in catalog.discover_jobs():
        assert name in listing
        assert f"`{name}`" in readme
