"""Profile the topic's partitions, growth, latency, schema drift and data quality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import fields, times, variants
from tillstream.operators import ordered
from tillstream.operators.decoding import (
    FIELDS,
    get_accepted_messages,
    parse,
    with_fields,
)
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import KeyOrder
from tillstream.operators.positions import offset_block_sql
from tillstream.operators.report import MAX_CATEGORY_LENGTH
from tillstream.sources.scratch import checkpoint

UUID_PATTERN = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
RULE_NAMES = ("id", "customer", "amount", "category", "time", "key")


def profile_partitions(messages: DataFrame) -> DataFrame:
    """Compute each partition's size, offset gaps and most frequent key."""
    by_key = messages.groupBy("msg_partition", "msg_key").agg(
        F.count("*").alias("messages"),
        F.sum(F.length("msg_value")).alias("value_bytes"),
    )
    non_null_filter = "FILTER (WHERE msg_key IS NOT NULL)"
    key_stats = by_key.groupBy("msg_partition").agg(
        F.expr("sum(messages) AS messages"),
        F.expr("coalesce(sum(value_bytes), 0) AS value_bytes"),
        F.expr("sum(IF(msg_key IS NULL, messages, 0)) AS null_keys"),
        F.expr("count(msg_key) AS distinct_keys"),
        F.expr(
            f"min_by(msg_key, struct(-messages, msg_key)) {non_null_filter} AS top_key"
        ),
        F.expr(f"coalesce(max(messages) {non_null_filter}, 0) AS top_key_messages"),
    )
    return key_stats.join(_find_offset_gaps(messages), "msg_partition").select(
        "msg_partition",
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        "largest_gap",
        "value_bytes",
        "null_keys",
        "distinct_keys",
        "top_key",
        "top_key_messages",
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages by field name and JSON type, marking missing expected fields as 'absent'."""
    expected_fields = ", ".join(f"'{name}'" for name in FIELDS.values())
    json_type = variants.json_type_sql("schema_of_variant(entry.value)")
    field_types_sql = f"""concat(
        transform(map_entries(entries), entry -> struct(entry.key AS name, {json_type} AS type)),
        transform(
            filter(array({expected_fields}), name -> entries[name] IS NULL),
            name -> struct(name AS name, 'absent' AS type)))"""
    field_stats = checkpoint(
        get_accepted_messages(messages)
        .selectExpr(
            "arrived_at", f"inline({field_types_sql}) AS (field_name, json_type)"
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    # Each message is counted exactly once per expected field, so any one of them gives the total.
    total = (
        field_stats.filter("field_name = 'id_transacao'")
        .agg(F.sum("messages"))
        .scalar()
    )
    share = (F.col("messages") / total).alias("share")
    return field_stats.select(
        "field_name", "json_type", "messages", share, "first_seen", "last_seen"
    )


def check_rules(messages: DataFrame) -> DataFrame:
    """Validate each accepted message and list any failed rules in `violations`."""
    violations = [
        F.when(~is_valid.eqNullSafe(True), name)
        for name, is_valid in _build_validation_rules().items()
    ]
    return get_accepted_messages(messages, *FIELDS).select(
        "msg_partition", "msg_offset", F.concat_ws(",", *violations).alias("violations")
    )


def summarize_rule_results(rule_results: DataFrame) -> DataFrame:
    """Count the checked and failed messages for each validation rule."""
    failures = [
        F.count_if(F.find_in_set(F.lit(n), "violations") > 0).alias(n)
        for n in RULE_NAMES
    ]
    counts = rule_results.agg(F.count("*").alias("checked"), *failures)
    return counts.unpivot("checked", list(RULE_NAMES), "rule", "failures")


def arrival_lateness(messages: DataFrame) -> DataFrame:
    """Summarize sale-to-arrival latency by arrival date, with exact percentiles.

    Percentiles are derived from cumulative counts over each day's latency histogram.
    """
    delay = times.elapsed("sold_at", "arrived_at", times.SECOND)
    histogram = checkpoint(
        get_accepted_messages(messages, "sale_time")
        .withColumn("sold_at", fields.as_timestamp("sale_time"))
        .groupBy(F.to_date("arrived_at").alias("arrival_date"), delay.alias("delay"))
        .agg(F.count("*").alias("n"))
    )
    conditions = {
        "timed": "delay IS NOT NULL",
        "untimed": "delay IS NULL",
        "ahead": "delay < 0",
        "over_2_minutes": "delay > 120",
        "over_1_day": "delay > 86400",
    }
    daily_counts = histogram.groupBy("arrival_date").agg(
        *(
            F.expr(f"sum(IF({condition}, n, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
    by_delay = KeyOrder(["arrival_date"], ["delay"])
    known_delays = by_delay.split(histogram.filter("delay IS NOT NULL"))
    cumulative = by_delay.scan(known_delays, quicker=ordered.sum_before("n"))
    percentiles = (
        lookup_join(
            cumulative, daily_counts.select("arrival_date", "timed"), ["arrival_date"]
        )
        .groupBy("arrival_date")
        .agg(
            F.expr(
                "min(IF(100 * (quicker + n) >= 50 * timed, delay, NULL)) AS p50_seconds"
            ),
            F.expr(
                "min(IF(100 * (quicker + n) >= 99 * timed, delay, NULL)) AS p99_seconds"
            ),
            F.max("delay").alias("max_seconds"),
        )
    )
    return daily_counts.join(percentiles, "arrival_date", "left")


def profile_history_growth(messages: DataFrame) -> DataFrame:
    """Count received messages, stored messages and new documents per hour, with running totals.

    The first aggregation yields one row per id and hour, and the second one row per hour.
    """
    hour = F.date_trunc("hour", "arrived_at").alias("hour_start")
    by_id = (
        with_fields(parse(messages), "id")
        .groupBy("id_transacao", hour)
        .agg(
            F.count("*").alias("messages"), F.expr("count_if(reason IS NULL) AS stored")
        )
    )
    first_hour = (
        "min(IF(stored > 0, hour_start, NULL)) OVER (PARTITION BY id_transacao)"
    )
    hourly_counts = (
        by_id.withColumn("first_hour", F.expr(first_hour))
        .groupBy("hour_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("stored").alias("stored"),
            F.expr("count_if(hour_start = first_hour) AS new_documents"),
        )
    )
    by_hour = KeyOrder([], ["hour_start"])
    return by_hour.scan(
        by_hour.split_all(hourly_counts),
        stored_before=ordered.sum_before("stored"),
        size_before=ordered.sum_before("new_documents"),
    ).selectExpr(
        *hourly_counts.columns,
        "stored_before + stored AS stored_total",
        "size_before + new_documents AS history_size",
    )


def _build_validation_rules() -> dict[str, Column]:
    """Map rule names to predicates. A null result, e.g. from a missing field, is a failure."""
    predicates = (
        fields.string("id").rlike(UUID_PATTERN),
        fields.as_number_text("customer").rlike(r"^[1-9]\d*$"),
        fields.as_number_text("amount").rlike(r"^\d+(\.\d\d?)?$")
        & (fields.as_double("amount") > 0),
        F.length(fields.string("category")).between(1, MAX_CATEGORY_LENGTH),
        fields.as_timestamp("sale_time").isNotNull(),
        F.col("msg_key") == fields.text("customer"),
    )
    return dict(zip(RULE_NAMES, predicates, strict=True))


def _find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps within and then between offset blocks, so no task sorts a whole partition."""
    block_window = Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
    block_stats = (
        messages.selectExpr(
            "msg_partition", "msg_offset", f"{offset_block_sql('msg_offset')} AS block"
        )
        .withColumn(
            "missing", F.col("msg_offset") - F.lag("msg_offset").over(block_window) - 1
        )
        .groupBy("msg_partition", "block")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.expr("count_if(missing > 0) AS gaps"),
            F.max("missing").alias("largest_gap"),
        )
    )
    partition_window = Window.partitionBy("msg_partition").orderBy("block")
    gap_size = F.col("first_offset") - F.lag("last_offset").over(partition_window) - 1
    return (
        block_stats.withColumn("missing", gap_size)
        .groupBy("msg_partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.expr("sum(gaps) + count_if(missing > 0) AS gaps"),
            F.expr("max(greatest(largest_gap, missing, 0)) AS largest_gap"),
        )
    )
