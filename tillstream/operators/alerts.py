"""Alerts on high-value messages.

Alerts are derived from messages, not the merged history: a correction to a low amount neither
updates nor deletes an alert, which stays active until its TTL expires.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.defaults import ALERT_TTL_SECONDS, HIGH_VALUE_THRESHOLD
from tillstream.functions import fields, money, times
from tillstream.operators.decoding import get_accepted_messages, parse, with_fields
from tillstream.operators.joins import lookup_join
from tillstream.operators.spans import merge_spans
from tillstream.schemas import POSITION_COLUMNS

# The fraud team's tools depend on this key prefix, missing-id placeholder and feed line format.
KEY_PREFIX = "fraude:"
MISSING_ID = "desconhecido"
FEED_LINE_FORMAT = "ALERTA salvo em %s (R$ %s)"

_POSITION_TYPES = "arrived_at: TIMESTAMP, msg_partition: BIGINT, msg_offset: BIGINT"

# A stored alert records the position of its source message, which is null for imported alerts.
STORED_ALERTS_SCHEMA = f"position STRUCT<{_POSITION_TYPES}>, {schemas.ALERTS_SCHEMA}"
FEED_SCHEMA = "msg_partition BIGINT, msg_offset BIGINT, line STRING"
EPISODES_SCHEMA = (
    "chave STRING, started_at TIMESTAMP, ended_at TIMESTAMP, writes BIGINT, "
    f"first_write STRUCT<{_POSITION_TYPES}, amount: DOUBLE>"
)


def filter_high_value(
    messages: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD, *columns: str
) -> DataFrame:
    """Return high-value messages with `amount`, `id`, the alert key `chave` and any `columns`.

    Only the amount is decoded before the filter.
    """
    high_value = get_accepted_messages(messages, "amount").filter(
        fields.exceeds_threshold("amount", threshold)
    )
    alert_key = F.concat(F.lit(KEY_PREFIX), fields.label("id", MISSING_ID))
    return with_fields(high_value, "id", *columns).withColumn("chave", alert_key)


def to_alerts(
    messages: DataFrame,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
    wall_clock: bool = False,
) -> DataFrame:
    """Build one alert per high-value message.

    Alerts use the message's arrival time, so replays are idempotent. With `wall_clock` they use
    the current time instead, and a replay resets every alert's TTL.
    """
    written_at = F.current_timestamp() if wall_clock else F.col("arrived_at")
    return filter_high_value(
        messages, threshold, "customer", "category", "sale_time"
    ).select(
        F.struct(*POSITION_COLUMNS).alias("position"),
        "chave",
        fields.label("id", MISSING_ID).alias("id_transacao"),
        fields.label("customer").alias("id_cliente"),
        fields.label("amount").alias("valor_total"),
        fields.label("category").alias("categoria"),
        fields.label("sale_time").alias("timestamp_text"),
        written_at.alias("written_at"),
        times.add_micros(written_at, ttl_seconds * times.SECOND).alias("expires_at"),
    )


def import_alerts(alerts: DataFrame) -> DataFrame:
    """Add a null position to existing alerts, so a high-value message of any age overwrites them."""
    return alerts.selectExpr(
        f"CAST(NULL AS STRUCT<{_POSITION_TYPES}>) AS position", "*"
    )


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest alert per key by message position, breaking ties by write time."""
    latest = F.max_by(
        F.struct(*alerts.columns), F.struct("position", "written_at", "expires_at")
    )
    return alerts.groupBy("chave").agg(latest.alias("alert")).select("alert.*")


def format_feed_lines(alerts: DataFrame) -> DataFrame:
    """Format each row of `to_alerts` as a feed line, without deduplicating."""
    line = F.format_string(FEED_LINE_FORMAT, "chave", "valor_total")
    return alerts.select(
        "position.msg_partition", "position.msg_offset", line.alias("line")
    )


def is_active(as_of: datetime | str) -> Column:
    """Check whether an alert is unexpired at `as_of`. A null `expires_at` never expires."""
    return F.isnull("expires_at") | (F.col("expires_at") > times.literal(as_of))


def filter_active(alerts: DataFrame, as_of: datetime | str) -> DataFrame:
    return alerts.filter(is_active(as_of))


def with_remaining_ttl(alerts: DataFrame, as_of: datetime | str) -> DataFrame:
    """Replace `expires_at` with the remaining TTL in seconds."""
    seconds_left = times.elapsed(times.literal(as_of), "expires_at", times.SECOND)
    return alerts.withColumn("seconds_left", seconds_left).drop("expires_at")


def classify_replay_outcomes(
    store: DataFrame, previous_alerts: DataFrame, as_of: datetime | str
) -> DataFrame:
    """Classify each stored alert as inserted, replaced or kept by a replay."""
    outcome_sql = """CASE
        WHEN position IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'inserted' END"""
    return store.join(
        previous_alerts.selectExpr("chave", "true AS existed"), "chave", "left"
    ).select(
        "chave",
        F.expr(outcome_sql).alias("outcome"),
        "categoria",
        "written_at",
        "expires_at",
        is_active(as_of).alias("is_live"),
    )


def aggregate_active_by_hour(
    messages: DataFrame,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
) -> DataFrame:
    """Compute the count and total amount of active alerts at each hour boundary.

    The latest write per key and hour counts until it expires or a later hour's write supersedes
    it. Identical periods are pre-aggregated before being exploded into hourly rows.
    """
    hourly_writes = (
        filter_high_value(messages, threshold)
        .groupBy(
            "chave", times.ceil_timestamp("arrived_at", times.HOUR).alias("first_hour")
        )
        .agg(F.max("amount").alias("amount"))
    )
    expires_at = times.add_micros("amount.arrived_at", ttl_seconds * times.SECOND)
    replaced_at = F.lead("first_hour").over(
        Window.partitionBy("chave").orderBy("first_hour")
    )
    periods = (
        hourly_writes.withColumn(
            "end_hour",
            F.least(times.ceil_timestamp(expires_at, times.HOUR), replaced_at),
        )
        .filter("end_hour > first_hour")
        .groupBy("first_hour", "end_hour")
        .agg(
            F.count("*").alias("alerts"),
            F.sum(fields.coerce_to_decimal("amount")).alias("total"),
        )
    )
    hours_sql = (
        "explode(sequence(first_hour, end_hour - INTERVAL 1 HOUR, INTERVAL 1 HOUR))"
    )
    return (
        periods.withColumn("as_of", F.expr(hours_sql))
        .groupBy("as_of")
        .agg(
            F.sum("alerts").alias("live_alerts"),
            money.total_cents("total").alias("live_amount"),
        )
    )


def to_episodes(
    messages: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Convert each high-value message to a single-write episode for `merge_episodes`."""
    first_write = F.struct(
        *POSITION_COLUMNS, fields.coerce_to_double("amount").alias("amount")
    )
    return filter_high_value(messages, threshold).select(
        "chave",
        F.col("arrived_at").alias("started_at"),
        F.col("arrived_at").alias("ended_at"),
        F.lit(1).alias("writes"),
        first_write.alias("first_write"),
    )


def merge_episodes(
    episodes: DataFrame, ttl_seconds: int = ALERT_TTL_SECONDS
) -> DataFrame:
    """Merge episodes with the same key when one starts before the other expires."""
    max_gap = ttl_seconds * times.SECOND - 1
    return merge_spans(
        episodes, ["chave"], max_gap, {"writes": F.sum, "first_write": F.min}
    )


def describe_episodes(
    episodes: DataFrame, ttl_seconds: int = ALERT_TTL_SECONDS
) -> DataFrame:
    """Format episodes as notifications for the fraud team."""
    return episodes.select(
        "chave",
        F.col("started_at").alias("opened_at"),
        F.col("first_write.amount").alias("first_amount"),
        "writes",
        times.add_micros("ended_at", ttl_seconds * times.SECOND).alias("expires_at"),
    )


def compute_sliding_rates(
    messages: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute message counts and the alert rate over one-hour windows sliding every ten minutes."""
    classified = with_fields(parse(messages), "amount").select(
        "arrived_at",
        F.isnotnull("reason").alias("is_rejected"),
        fields.exceeds_threshold("amount", threshold).alias("is_alert"),
    )
    counts = classified.groupBy(F.window("arrived_at", "60 minutes", "10 minutes")).agg(
        F.count("*").alias("messages"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_alert").alias("alerts"),
    )
    return counts.selectExpr(
        "window.start AS window_start",
        "messages",
        "rejected",
        "alerts",
        "try_divide(alerts, messages - rejected) AS alert_rate",
    )


def match_alerts_to_reviews(
    alerts: DataFrame, reviews: DataFrame, within_seconds: int = ALERT_TTL_SECONDS
) -> DataFrame:
    """Match each alert to the reviews that reached a verdict within `within_seconds` after it.

    `alerts` has one row per transaction and `reviews` one per review.
    """
    delay = times.elapsed("alerted_at", "revisado_em")
    has_timely_verdict = delay.between(
        0, within_seconds * times.SECOND - 1
    ) & F.isnotnull("fraude")
    review = F.when(has_timely_verdict, F.struct("revisado_em", "id_revisao", "fraude"))
    matches = (
        lookup_join(reviews, alerts, ["id_transacao"], "inner")
        .groupBy("id_transacao")
        .agg(F.count(review).alias("reviews"), F.min(review).alias("earliest"))
    )
    return alerts.join(matches, "id_transacao", "left").selectExpr(
        "id_transacao",
        "alerted_at",
        "coalesce(reviews, 0) AS reviews",
        "earliest.fraude",
        "earliest.revisado_em",
    )
