from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from tests.edge_feed import EXPECTED_EDGE_ALERTS, EDGE_CASE_MESSAGES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_table_file,
    make_input_df,
    make_message,
    make_sale,
    collect_tuples,
)
from tillstream.operators import alerts
from tillstream.plans import alerts as jobs
from tillstream.sources.topic import sales_topic
from tillstream.streaming.alerts import start_alert_feed
from tillstream.streaming.runner import await_all_termination
from tillstream.workspace import Workspace

SECONDS_PER_DAY = 86_400


def high_value_message(offset, transaction_id, seconds, amount=600):
    return make_message(offset, make_sale(transaction_id, valor_total=amount), seconds)


def test_alert_stream_handles_edge_case_messages(spark, tmp_path):
    alerts_df = jobs.alert_stream(
        spark, append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES)
    )
    assert_same_rows(alerts_df.drop("written_at", "expires_at"), EXPECTED_EDGE_ALERTS)


def test_feed_emits_resent_messages_but_does_not_reprocess_on_restart(
    spark, tmp_path, out
):
    jobs.alert_feed_stream(
        spark, append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES[:4]), out
    )
    feed_df = jobs.alert_feed_stream(
        spark, append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES[4:]), out
    )
    lines_by_offset = {offset: line for _, offset, line in collect_tuples(feed_df)}
    assert feed_df.count() == len(lines_by_offset) == 7
    assert lines_by_offset[3] == "ALERTA salvo em fraude:t3 (R$ 500.01)"
    assert (
        lines_by_offset[4]
        == lines_by_offset[5]
        == "ALERTA salvo em fraude:t4 (R$ 8000.0)"
    )


def test_feed_reports_progress_metrics(spark, tmp_path, out):
    messages_df = sales_topic(
        spark, append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES)
    ).stream()
    query = start_alert_feed(messages_df, Workspace(spark, out))
    await_all_termination(query)
    progress = query.recentProgress[0]
    assert (progress.numInputRows, progress.observedMetrics["feed"].lines) == (18, 7)


@pytest.mark.parametrize(
    ("second", "keys"),
    [
        (SECONDS_PER_DAY - 1, "ab"),
        (SECONDS_PER_DAY, "b"),
        (SECONDS_PER_DAY + 3_599, "b"),
        (SECONDS_PER_DAY + 3_600, ""),
    ],
)
def test_only_high_value_messages_refresh_alert_ttl(spark, second, keys):
    messages = [
        high_value_message(1, "a", 0),
        high_value_message(2, "b", 0),
        high_value_message(3, "b", 3_600),
        high_value_message(4, "a", 7_200, amount=5),
    ]
    alerts_df = alerts.latest_alerts(
        alerts.to_alerts(make_input_df(spark, "vendas_raw", messages))
    )
    assert {
        row.id_transacao
        for row in alerts.filter_active(alerts_df, timestamp_at(second)).collect()
    } == set(keys)


def test_threshold_and_ttl_are_configurable(spark, tmp_path):
    data_dir = append_table_file(
        tmp_path,
        "vendas_raw",
        [high_value_message(1, "a", 0, 50), high_value_message(2, "b", 1_800, 50.01)],
    )
    alerts_df = jobs.alert_stream(spark, data_dir, threshold=50, ttl_seconds=7_200)
    assert collect_tuples(alerts_df.select("chave", "expires_at")) == [
        ("fraude:b", timestamp_at(9_000))
    ]
    hourly_df = jobs.live_alerts_hourly(
        spark, data_dir, threshold=50, ttl_seconds=7_200
    )
    assert_same_rows(
        hourly_df,
        [(timestamp_at(second), 1, Decimal("50.01")) for second in (3_600, 7_200)],
    )


def test_old_message_creates_active_alert_in_wall_clock_mode(spark):
    alerts_df = alerts.to_alerts(
        make_input_df(spark, "vendas_raw", [high_value_message(1, "a", 0)]),
        wall_clock=True,
    )
    assert (
        alerts.filter_active(alerts_df, datetime.now(UTC) + timedelta(hours=23)).count()
        == 1
    )


def test_replay_is_idempotent(spark, messy_shop, out):
    first_run = collect_tuples(jobs.alert_store_replay(spark, messy_shop, out))
    assert {row[1] for row in first_run} == {"inserted", "replaced", "kept"}
    assert_same_rows(jobs.alert_store_replay(spark, messy_shop, out), first_run)


def test_expired_alerts_are_purged_and_recreated_only_by_newer_messages(
    spark, tmp_path, out, monkeypatch
):
    def ingest_and_get_stored_ids(*messages):
        jobs.alert_expiry_stream(
            spark, append_table_file(tmp_path, "vendas_raw", messages), out
        )
        [commit] = Workspace(spark, out).alerts.commits()
        return {row.id_transacao for row in spark.read.parquet(commit.path).collect()}

    monkeypatch.setattr("tillstream.streaming.alerts.SPARE_VERSIONS", 0)
    append_table_file(
        tmp_path, "alertas", [("fraude:z", "z", "", "", "", "", timestamp_at(0), None)]
    )
    assert ingest_and_get_stored_ids(
        high_value_message(1, "a", 0),
        high_value_message(2, "b", 1),
        make_message(3, None, SECONDS_PER_DAY),
    ) == {"b", "z"}
    assert spark.read.parquet(f"{out}/alerts/*").filter("id_transacao = 'a'").isEmpty()
    assert ingest_and_get_stored_ids(
        high_value_message(4, "c", 0), high_value_message(5, "a", SECONDS_PER_DAY + 1)
    ) == {"a", "z"}


def test_purge_is_idempotent(spark, messy_shop, out):
    first_run = collect_tuples(jobs.active_alerts(spark, messy_shop, out))
    assert_same_rows(jobs.active_alerts(spark, messy_shop, out), first_run)


def test_late_message_merges_two_stored_episodes(spark, tmp_path, out):
    data_dir = append_table_file(
        tmp_path,
        "vendas_raw",
        [
            high_value_message(1, "a", 0, 700),
            high_value_message(2, "a", SECONDS_PER_DAY),
        ],
    )
    assert jobs.stream_alert_episodes(spark, data_dir, out).count() == 2
    append_table_file(tmp_path, "vendas_raw", [high_value_message(3, "a", 1)])
    episodes_df = jobs.stream_alert_episodes(spark, data_dir, out)
    assert collect_tuples(episodes_df) == [
        ("fraude:a", timestamp_at(0), 700.0, 3, timestamp_at(2 * SECONDS_PER_DAY))
    ]


def test_review_can_arrive_before_alert_and_late_alert_can_retract_match(
    spark, tmp_path, out
):
    def run_review_join():
        return collect_tuples(jobs.stream_alert_reviews(spark, str(tmp_path), out))

    append_table_file(tmp_path, "vendas_raw", [])
    append_table_file(
        tmp_path, "revisoes", [(1, "a", True, timestamp_at(SECONDS_PER_DAY + 10))] * 2
    )
    assert run_review_join() == []
    append_table_file(
        tmp_path, "vendas_raw", [high_value_message(2, "a", SECONDS_PER_DAY)]
    )
    assert run_review_join() == [
        (
            "a",
            timestamp_at(SECONDS_PER_DAY),
            1,
            True,
            timestamp_at(SECONDS_PER_DAY + 10),
        )
    ]
    append_table_file(tmp_path, "vendas_raw", [high_value_message(1, "a", 10)])
    assert run_review_join() == [("a", timestamp_at(10), 0, None, None)]
