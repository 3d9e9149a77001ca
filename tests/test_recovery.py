"""A streaming job that fails around any write produces the correct table after a restart."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, run_sql
from tests.test_jobs_match_sql import JOBS, SQL_QUERIES
from tillstream.sources import store


@pytest.mark.usefixtures("one_file_per_batch")
@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("alert_stream", ["alerts"]),
        ("stream_alert_rate", ["alert_rates"]),
        ("stream_alert_episodes", ["episodes"]),
        ("stream_alert_reviews", ["first_alerts", "alert_reviews"]),
        ("stream_hourly_revenue", ["hourly_revenue"]),
        ("stream_customer_sessions", ["sessions"]),
        ("stream_customer_totals", ["customer_totals_ledger", "customer_totals"]),
        ("incremental_report_stream", ["category_totals_ledger", "category_totals"]),
        ("scheduled_report_stream", ["history", "report_changes", "report"]),
        ("fan_out_run", ["quarantine", "history"]),
        ("alert_expiry_stream", ["alert_progress", "alerts", "feed"]),
        ("system_takeover", ["alert_progress"]),
    ],
)
def test_recovers_from_crash_after_write(
    spark, messy_shop, out, monkeypatch, name, tables
):
    original_write = store.write_complete
    write_counters = {table: count(1) for table in tables}

    def crash_after_second_write(df, folder, *args):
        original_write(df, folder, *args)
        table = folder.split("/")[-2]
        if table in write_counters and next(write_counters[table]) == 2:
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(store, "write_complete", crash_after_second_write)
    for _ in tables:
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            JOBS[name](spark, messy_shop, out)
    assert_same_rows(
        JOBS[name](spark, messy_shop, out), run_sql(messy_shop, SQL_QUERIES[name])
    )
