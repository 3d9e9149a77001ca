"""Streaming queries for the alert store, the alert feed and fraud monitoring."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.defaults import ALERT_TTL_SECONDS, HIGH_VALUE_THRESHOLD
from tillstream.operators import alerts
from tillstream.operators.joins import build_key_filter
from tillstream.sources.scratch import cached, staged
from tillstream.sources.store import Store
from tillstream.streaming import runner
from tillstream.workspace import Workspace

ALERT_RATES_SCHEMA = "window_start TIMESTAMP, messages BIGINT, rejected BIGINT, alerts BIGINT, alert_rate DOUBLE"
FIRST_ALERTS_SCHEMA = "id_transacao STRING, alerted_at TIMESTAMP"
ALERT_REVIEWS_SCHEMA = (
    f"{FIRST_ALERTS_SCHEMA}, reviews BIGINT, fraude BOOLEAN, revisado_em TIMESTAMP"
)

# Number of superseded folders retained for in-flight readers when expired alerts are removed.
SPARE_VERSIONS = 16


def start_alert_upserts(
    messages: DataFrame,
    workspace: Workspace,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
    trigger_interval: str | None = None,
    reader: str = "alerts",
    use_wall_clock: bool = False,
) -> StreamingQuery:
    """Upsert alerts into `workspace.alerts`. A new `reader` name replays the whole topic."""
    new_alerts = alerts.to_alerts(messages, threshold, ttl_seconds, use_wall_clock)
    return runner.start_upserts(
        new_alerts, workspace.alerts, workspace.checkpoint(reader), trigger_interval
    )


def start_alert_feed(
    messages: DataFrame,
    workspace: Workspace,
    threshold: float = HIGH_VALUE_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one feed line per alerting message and report the line count in the query progress."""
    lines = alerts.format_feed_lines(alerts.to_alerts(messages, threshold))
    observed_lines = lines.observe("feed", F.count("*").alias("lines"))
    return runner.start_upserts(
        observed_lines, workspace.feed, workspace.checkpoint("feed"), trigger_interval
    )


def start_alert_service(
    messages: DataFrame,
    workspace: Workspace,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
    trigger_interval: str | None = None,
    use_wall_clock: bool = False,
    expire: bool = False,
) -> StreamingQuery:
    """Write to the alert store and the feed from a single read of the topic.

    With `expire`, each batch also removes alerts expired as of the latest arrival time seen, or
    the current time with `use_wall_clock`. The store then holds at most one TTL period of alerts.
    """
    store = workspace.alerts
    feed = workspace.feed
    progress = workspace.alert_progress

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with staged(
            alerts.to_alerts(batch_df, threshold, ttl_seconds, use_wall_clock)
        ) as new_alerts:
            store.upsert(new_alerts, label)
            feed.add(alerts.format_feed_lines(new_alerts), label)
        if expire:
            progress.upsert(
                batch_df.selectExpr("1 AS messages", "arrived_at AS clock"), label
            )
            (latest_arrival,) = (
                progress.read().select("clock").toArrow()["clock"].to_pylist()
            )
            if as_of := datetime.now(UTC) if use_wall_clock else latest_arrival:
                remove_expired_alerts(store, as_of, label)

    return runner.start_foreach_batch(
        messages, process_batch, workspace.checkpoint("alerts"), trigger_interval
    )


def remove_expired_alerts(
    store: Store, as_of: datetime | str, label: str | None = None
) -> None:
    """Rewrite an alert store without its expired alerts, if there are any."""
    if not store.scan(store.commits()).filter(~alerts.is_active(as_of)).isEmpty():
        store.replace(alerts.filter_active(store.read(), as_of), label)
        store.discard_own(SPARE_VERSIONS)


def start_alert_rates(
    messages: DataFrame,
    workspace: Workspace,
    threshold: float = HIGH_VALUE_THRESHOLD,
    trigger_interval: str | None = None,
) -> runner.LiveTable:
    """Maintain alert rates and rejected message counts over one-hour sliding windows."""
    store = workspace.keyed_store("alert_rates", ALERT_RATES_SCHEMA, ["window_start"])
    rates = alerts.compute_sliding_rates(messages, threshold)
    query = runner.start_upserts(
        rates, store, workspace.checkpoint("alert_rates"), trigger_interval
    )
    return runner.LiveTable(query, store.read)


def start_alert_episodes(
    messages: DataFrame,
    workspace: Workspace,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
    trigger_interval: str | None = None,
) -> runner.LiveTable:
    """Maintain one row per episode (an alert's active period). Late data can merge two episodes."""
    store = workspace.store(
        "episodes",
        alerts.EPISODES_SCHEMA,
        lambda rows: alerts.merge_episodes(rows, ttl_seconds),
    )
    new_episodes = alerts.to_episodes(messages, threshold)
    query = runner.start_upserts(
        new_episodes, store, workspace.checkpoint("episodes"), trigger_interval
    )
    return runner.LiveTable(
        query, lambda: alerts.describe_episodes(store.read(), ttl_seconds)
    )


def start_review_matching(
    messages: DataFrame,
    reviews: DataFrame,
    workspace: Workspace,
    threshold: float = HIGH_VALUE_THRESHOLD,
    within_seconds: int = ALERT_TTL_SECONDS,
    trigger_interval: str | None = None,
) -> runner.LiveTable:
    """Join each alerted transaction to its first verdict within `within_seconds` of the alert.

    Either stream may lag, and a late message can move an alert's timestamp earlier and invalidate
    a match. Stream-stream joins cannot retract rows, so both sides are stored and each batch
    recomputes matches for only the affected transactions.
    """
    first_alerts = workspace.store(
        "first_alerts", FIRST_ALERTS_SCHEMA, _get_earliest_alerts, "id_transacao"
    )
    verdicts = workspace.verdicts
    matches = workspace.keyed_store(
        "alert_reviews", ALERT_REVIEWS_SCHEMA, ["id_transacao"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            first_alerts.upsert(batch_df.filter("alerted_at IS NOT NULL"), label)
            verdicts.upsert(batch_df.filter("fraude IS NOT NULL"), label)
            affected_dfs = _read_affected_rows(batch_df, first_alerts, verdicts)
            matches.upsert(
                alerts.match_alerts_to_reviews(*affected_dfs, within_seconds), label
            )

    events = (
        alerts.filter_high_value(messages, threshold)
        .selectExpr("id_transacao", "arrived_at AS alerted_at")
        .filter("id_transacao IS NOT NULL")
        .unionByName(reviews, allowMissingColumns=True)
    )
    query = runner.start_foreach_batch(
        events, process_batch, workspace.checkpoint("alert_reviews"), trigger_interval
    )
    return runner.LiveTable(query, matches.read)


def _get_earliest_alerts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id_transacao").agg(F.min("alerted_at").alias("alerted_at"))


def _read_affected_rows(batch_df: DataFrame, *stores: Store) -> list[DataFrame]:
    """Read each store's rows for the transactions in a batch already written to all the stores."""
    if len(stores[0].commits()) == 1:
        return [store.read() for store in stores]
    key_filter = build_key_filter(batch_df.select("id_transacao"))
    return [store.merge(key_filter(store.scan(store.commits()))) for store in stores]
