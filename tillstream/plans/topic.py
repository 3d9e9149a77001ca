"""Jobs that publish to, consume and monitor the sales topic."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.defaults import SEED, HIGH_VALUE_THRESHOLD, TOPIC_PARTITIONS
from tillstream.operators import (
    corrections,
    decoding,
    positions,
    profiling,
    publishing,
    reconciliation,
    republishing,
    sketches,
)
from tillstream.schemas import MESSAGE_COLUMNS
from tillstream.sources import files
from tillstream.sources.scratch import checkpoint, stage
from tillstream.sources.tables import read_table, spread
from tillstream.sources.topic import FolderTopic, open_topic, sales_topic
from tillstream.streaming.publisher import publish
from tillstream.workspace import Workspace


def publish_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    destination: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish checkout sales as JSON messages keyed by customer and return the decoded topic.

    `destination` is a topic address and defaults to a directory in the workspace.
    """
    topic = open_topic(
        spark, destination or Workspace(spark, out_dir).path("topic"), partitions
    )
    purchases = spread(read_table(spark, data_dir, "compras"), "id_transacao")
    publish(publishing.to_transactions(purchases), topic)
    return publishing.decode_published_messages(topic.read())


def synthetic_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Write deterministic synthetic transactions for load tests, one per checkout row."""
    row_numbers = spark.range(read_table(spark, data_dir, "compras").count()).toDF(
        "row_no"
    )
    transactions = publishing.generate_transactions(
        publishing.add_sale_timestamps(row_numbers), seed
    )
    return Workspace(spark, out_dir).save("test_transactions", transactions)


def high_value_flag(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Add a high-value flag to every checkout row."""
    return publishing.flag_high_value(read_table(spark, data_dir, "compras"), threshold)


def publish_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile sales with the topic and save the unpublished ones as a backlog."""
    sales = read_table(spark, data_dir, "compras").distinct()
    messages = sales_topic(spark, data_dir).read()
    reconciled = checkpoint(reconciliation.reconcile_sales_with_topic(sales, messages))
    backlog = reconciled.filter("status = 'unpublished'").select(sales.columns)
    Workspace(spark, out_dir).save("backlog", backlog)
    return reconciled.select(
        "id_transacao", "messages", "first_arrived_at", "topic_amount", "status"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode accepted messages to typed rows, distinguishing absent, null and mistyped amounts."""
    return decoding.typed_rows(sales_topic(spark, data_dir).read())


def rejected_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed messages with their raw payloads and return the rejection reasons."""
    quarantine = Workspace(spark, out_dir).quarantine
    quarantine.upsert(
        decoding.get_rejected_messages(sales_topic(spark, data_dir).read())
    )
    return quarantine.read().selectExpr(
        "msg_partition",
        "msg_offset",
        "arrived_at",
        "reason",
        "bigint(length(msg_value)) AS value_bytes",
    )


def message_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return accepted messages that violate the five-field schema, and save a summary by rule."""
    validation_results = checkpoint(
        profiling.check_rules(sales_topic(spark, data_dir).read())
    )
    Workspace(spark, out_dir).save(
        "validation_summary", profiling.summarize_rule_results(validation_results)
    )
    return validation_results.filter("violations != ''")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed message fields and types, with first-seen and last-seen timestamps."""
    return profiling.profile_schema_drift(sales_topic(spark, data_dir).read())


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latency between sale time and message arrival, by day."""
    return profiling.arrival_lateness(sales_topic(spark, data_dir).read())


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages and flag those that may have overwritten a correction."""
    return corrections.find_duplicate_messages(sales_topic(spark, data_dir).read())


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each partition's size, offset gaps and most frequent key."""
    return profiling.profile_partitions(read_table(spark, data_dir, "vendas_raw"))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Estimate the heavy hitters among customer keys without keeping a count for every key."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "vendas_raw"), share)


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag and number of offset rewinds for each consumer group and partition."""
    messages = read_table(spark, data_dir, "vendas_raw")
    return positions.reader_lag(messages, read_table(spark, data_dir, "offset_commits"))


def topic_rekey(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    destination: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Copy the topic, rekeyed by transaction so a sale and its corrections share a partition.

    `destination` is a directory that must not already exist. `partitions` defaults to the source
    topic's partition count.
    """
    destination = destination or Workspace(spark, out_dir).path("rekeyed_topic")
    if partitions is None:
        source_partitions = read_table(spark, data_dir, "vendas_raw").select(
            "msg_partition"
        )
        partitions = max(source_partitions.distinct().count(), 1)
    rekeyed = republishing.route_by_transaction(
        sales_topic(spark, data_dir).read(), partitions
    )
    republishing.assign_offsets(stage(rekeyed)).write.parquet(destination)
    return spark.read.parquet(destination).selectExpr(
        "source_partition AS msg_partition",
        "source_offset AS msg_offset",
        "arrived_at",
        "bigint(length(msg_value)) AS value_bytes",
        "msg_key AS new_key",
        "msg_partition AS new_partition",
        "msg_offset AS new_offset",
    )


def quarantine_redrive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    destination: str | None = None,
) -> DataFrame:
    """Repair and republish messages rejected only for incorrect encoding or wrapping.

    Repaired messages are appended to the folder topic `destination` with their original keys,
    partitions and offsets. Messages already in that topic are skipped.
    """
    workspace = Workspace(spark, out_dir)
    rejected = stage(
        decoding.get_rejected_messages(sales_topic(spark, data_dir).read())
    )
    repair_results = workspace.save(
        "mended_quarantine", republishing.repair_messages(rejected)
    )
    topic = FolderTopic(spark, destination or workspace.path("redriven_topic"))
    pending = republishing.to_messages(repair_results).filter("repair != 'none'")
    if files.exists(spark, topic.path):
        pending = pending.join(
            topic.read(), ["msg_partition", "msg_offset"], "left_anti"
        )
    pending.select(*MESSAGE_COLUMNS).write.mode("append").parquet(topic.path)
    return republishing.describe_repairs(repair_results)
