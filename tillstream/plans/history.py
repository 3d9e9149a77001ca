"""Jobs that load, trace, compact, export and audit the transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.defaults import HISTORY_CONSUMER
from tillstream.operators import (
    corrections,
    decoding,
    history,
    positions,
    profiling,
    reconciliation,
    report,
)
from tillstream.sources.exports import export_daily_partitions, read_daily_partitions
from tillstream.sources.scratch import stage
from tillstream.sources.tables import read_documents, read_table, spread
from tillstream.sources.topic import sales_topic
from tillstream.streaming import history as loader
from tillstream.streaming.runner import await_all_termination, stop_after_batches
from tillstream.workspace import Workspace


def history_load_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    restart_after: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Stream the topic into the history store, with one merged document per transaction.

    Rerunning with the same `out_dir` resumes from the checkpoint. To test recovery, set
    `restart_after` to stop and restart the loader after that many micro-batches.
    """
    workspace = Workspace(spark, out_dir)
    topic = sales_topic(spark, data_dir)
    if restart_after:
        stop_after_batches(
            loader.start_history_loader(topic.stream(), workspace), restart_after
        )
    await_all_termination(loader.start_history_loader(topic.stream(), workspace, every))
    loader.log_history_size(workspace)
    return history.flatten(workspace.history.read())


def history_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reader_group: str = HISTORY_CONSUMER,
) -> DataFrame:
    """Resume from a consumer group's committed offsets, merging into a copy of the history dump."""
    workspace = Workspace(spark, out_dir)
    messages = sales_topic(spark, data_dir).read()
    dump = read_documents(spark, data_dir)
    committed_offsets = positions.get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), reader_group
    )
    loader.load_incremental(messages, dump, committed_offsets, workspace)
    original_history = read_table(spark, data_dir, "transacoes")
    return history.classify_load_outcomes(workspace.history.read(), original_history)


def history_field_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the current value of each document field to its source message."""
    return history.trace_field_lineage(sales_topic(spark, data_dir).read())


def history_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compacted log that produces the same history, without modifying the topic."""
    compacted = history.compact_messages(sales_topic(spark, data_dir).read())
    saved_log = Workspace(spark, out_dir).save("compacted_log", compacted)
    return saved_log.select(
        "msg_partition", "msg_offset", "arrived_at", "id_transacao", "fields_won"
    )


def history_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages received, messages stored and history growth per hour."""
    return profiling.profile_history_growth(sales_topic(spark, data_dir).read())


def history_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each sale's amount and category, for audits and time travel."""
    versions = corrections.build_version_history(sales_topic(spark, data_dir).read())
    return Workspace(spark, out_dir).save("versions", versions)


def history_export_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the history dump as a typed table partitioned by sale date and return its manifest."""
    path = Workspace(spark, out_dir).path("export")
    typed_history = history.build_typed_export(read_documents(spark, data_dir))
    export_daily_partitions(typed_history, path, "sale_date")
    return history.build_export_manifest(
        read_daily_partitions(spark, path, "sale_date", typed_history.schema)
    )


def cross_partition_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose amount or category depends on the order in which partitions are read."""
    return corrections.find_partition_conflicts(sales_topic(spark, data_dir).read())


def lost_write_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reader_group: str = HISTORY_CONSUMER,
) -> DataFrame:
    """Find sales that were consumed but never persisted, and write their messages for replay."""
    committed_offsets = positions.get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), reader_group
    )
    lost_messages = reconciliation.find_lost_messages(
        sales_topic(spark, data_dir).read(),
        committed_offsets,
        read_table(spark, data_dir, "transacoes"),
    )
    saved_messages = Workspace(spark, out_dir).save("lost_messages", lost_messages)
    return reconciliation.count_messages_by_transaction(saved_messages)


def history_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reader_group: str = HISTORY_CONSUMER,
) -> DataFrame:
    """Backfill sales consumed but never persisted into a copy of the dump; report their revenue.

    Rerunning with the same `out_dir` is idempotent because it starts from the repaired copy.
    """
    dump = read_table(spark, data_dir, "transacoes")
    repaired_store = Workspace(spark, out_dir).store(
        "repaired_history", schemas.DOCUMENTS_SCHEMA
    )
    if not repaired_store.exists():
        repaired_store.replace(dump)
    committed_offsets = positions.get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), reader_group
    )
    lost_messages = reconciliation.find_lost_messages(
        sales_topic(spark, data_dir).read(), committed_offsets, repaired_store.read()
    )
    recovered = history.merge_documents(
        history.from_messages(decoding.parse(stage(lost_messages)))
    )
    repaired_store.add(
        history.to_dump(recovered, after=_get_max_doc_no(repaired_store.read()))
    )

    parsed = decoding.parse_documents(spread(repaired_store.read(), "doc_no"))
    documents = decoding.with_fields(parsed, *report.REPORT_FIELDS)
    # Parsed documents use `doc_no` as their `msg_offset`.
    return report.summarize_recovered_revenue(
        documents, F.col("msg_offset") > _get_max_doc_no(dump)
    )


def _get_max_doc_no(dump: DataFrame) -> int:
    return dump.selectExpr("coalesce(max(doc_no), 0)").first()[0]
