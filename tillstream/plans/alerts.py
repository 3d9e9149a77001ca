"""Jobs that raise, expire, monitor and audit alerts on high-value messages."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream.defaults import (
    ALERT_TTL_SECONDS,
    CLOSING_TIME,
    DUMP_TIME,
    HIGH_VALUE_THRESHOLD,
)
from tillstream.functions import fields
from tillstream.operators import alerts, corrections, history, reconciliation
from tillstream.schemas import POSITION_COLUMNS
from tillstream.sources.tables import read_documents, read_table, stream_table
from tillstream.sources.topic import sales_topic
from tillstream.streaming import alerts as streams
from tillstream.streaming.runner import await_all_termination
from tillstream.workspace import Workspace


def high_value_messages(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Preview a threshold by listing messages that would trigger an alert, including duplicates."""
    return alerts.filter_high_value(
        sales_topic(spark, data_dir).read(), threshold
    ).select(
        *POSITION_COLUMNS,
        "chave",
        fields.coerce_to_double("amount").alias("amount"),
        "doc",
    )


def alert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Stream the topic and upsert one alert with a TTL per high-value transaction."""
    workspace = Workspace(spark, out_dir)
    messages = sales_topic(spark, data_dir).stream()
    await_all_termination(
        streams.start_alert_upserts(messages, workspace, threshold, ttl_seconds, every)
    )
    return workspace.alerts.read().drop("position")


def alert_feed_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Stream the topic into a text feed with one line per high-value message."""
    workspace = Workspace(spark, out_dir)
    await_all_termination(
        streams.start_alert_feed(
            sales_topic(spark, data_dir).stream(), workspace, threshold, every
        )
    )
    return workspace.feed.read()


def alert_store_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
    as_of: datetime | str = CLOSING_TIME,
) -> DataFrame:
    """Replay the full topic into a copy of the alert dump and return each alert's outcome."""
    workspace = Workspace(spark, out_dir)
    store = workspace.alerts
    dump = read_table(spark, data_dir, "alertas")
    if not store.exists():
        store.replace(alerts.import_alerts(dump))
    messages = sales_topic(spark, data_dir).stream()
    consumer_name = f"replay-{uuid4().hex}"
    await_all_termination(
        streams.start_alert_upserts(
            messages, workspace, threshold, ttl_seconds, reader=consumer_name
        )
    )
    return alerts.classify_replay_outcomes(store.read(), dump, as_of)


def alert_expiry_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Stream the topic into a copy of the alert dump, removing each alert as it expires."""
    workspace = Workspace(spark, out_dir)
    if not workspace.alerts.exists():
        workspace.alerts.replace(
            alerts.import_alerts(read_table(spark, data_dir, "alertas"))
        )
    messages = sales_topic(spark, data_dir).stream()
    settings = (threshold, ttl_seconds, every)
    await_all_termination(
        streams.start_alert_service(messages, workspace, *settings, expire=True)
    )
    return workspace.alerts.read().select(
        "chave", "categoria", "written_at", "expires_at"
    )


def active_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | str = DUMP_TIME,
) -> DataFrame:
    """Write the dump's active alerts and return them with their remaining TTL."""
    active = alerts.filter_active(read_table(spark, data_dir, "alertas"), as_of)
    return alerts.with_remaining_ttl(
        Workspace(spark, out_dir).save("live_alerts", active), as_of
    )


def live_alerts_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
) -> DataFrame:
    """Compute the count and total amount of active alerts at the start of each hour."""
    return alerts.aggregate_active_by_hour(
        sales_topic(spark, data_dir).read(), threshold, ttl_seconds
    )


def outdated_alerts(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """List alerts whose sale was later corrected to an amount that would not trigger an alert."""
    return corrections.outdated_alerts(sales_topic(spark, data_dir).read(), threshold)


def alert_history_reconciliation(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Reconcile the alert and history dumps, flagging missing records and amount mismatches."""
    documents = history.select_dump_fields(read_documents(spark, data_dir), "amount")
    dump = read_table(spark, data_dir, "alertas")
    return reconciliation.reconcile_alerts_with_history(dump, documents, threshold)


def stream_alert_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Monitor alerts and rejections over a one-hour sliding window for fraud spikes and faults."""
    messages = sales_topic(spark, data_dir).stream()
    return streams.start_alert_rates(
        messages, Workspace(spark, out_dir), threshold, every
    ).final()


def stream_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Sessionize alerts from creation to expiry, so TTL renewals don't repeat notifications."""
    messages = sales_topic(spark, data_dir).stream()
    workspace = Workspace(spark, out_dir)
    return streams.start_alert_episodes(
        messages, workspace, threshold, ttl_seconds, every
    ).final()


def stream_alert_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    within_seconds: int = ALERT_TTL_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Join the alert and review streams to show which alerts received a verdict in time."""
    return streams.start_review_matching(
        sales_topic(spark, data_dir).stream(),
        stream_table(spark, data_dir, "revisoes"),
        Workspace(spark, out_dir),
        threshold,
        within_seconds,
        every,
    ).final()
