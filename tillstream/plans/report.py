"""Jobs that build, analyse and audit the revenue report."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.defaults import (
    ALERT_TTL_SECONDS,
    ALERTS_CONSUMER,
    CLOSING_TIME,
    HISTORY_CONSUMER,
    REFRESH_SECONDS,
    HIGH_VALUE_THRESHOLD,
)
from tillstream.operators import (
    alerts,
    corrections,
    history,
    positions,
    publishing,
    reconciliation,
    report,
    revenue,
    spellings,
    timeline,
)
from tillstream.sources.scratch import stage, staged
from tillstream.sources.store import Store
from tillstream.sources.tables import (
    has_table,
    read_documents,
    read_table,
    stream_table,
)
from tillstream.sources.topic import FolderTopic, open_topic, sales_topic
from tillstream.streaming import history as loader
from tillstream.streaming.publisher import publish
from tillstream.streaming.report import (
    ScheduledReport,
    refresh_report,
    refresh_report_from_workspace,
)
from tillstream.streaming.runner import await_all_termination
from tillstream.streaming.system import System
from tillstream.streaming.totals import start_category_totals
from tillstream.workspace import Workspace


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and count by category from the history dump, highest first (read-only)."""
    return report.sort_by_revenue(
        report.aggregate_revenue_by_category(_read_report_fields(spark, data_dir))
    )


def revenue_report_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | str = CLOSING_TIME,
) -> DataFrame:
    """Refresh a copy of the stored report from the history dump and return it ranked by revenue.

    An input table missing from `data_dir` is treated as empty.
    """
    target = Workspace(spark, out_dir).report
    if not target.exists() and has_table(spark, data_dir, "faturamento_por_categoria"):
        target.replace(read_table(spark, data_dir, "faturamento_por_categoria"))
    if has_table(spark, data_dir, "transacoes"):
        refresh_report(_read_report_fields(spark, data_dir), target, as_of)
    return report.rank_by_revenue(target.read())


def topic_to_revenue_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Rebuild the history and the report from the raw topic in one batch, highest revenue first."""
    workspace = Workspace(spark, out_dir)
    loader.load(sales_topic(spark, data_dir).read(), workspace)
    refresh_report_from_workspace(workspace, workspace.report, as_of)
    return report.rank_by_revenue(workspace.report.read().drop("atualizado_em"))


def scheduled_report_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    refresh_seconds: int = REFRESH_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Stream the topic and refresh the report every `refresh_seconds` of message arrival time."""
    scheduled_report = ScheduledReport(Workspace(spark, out_dir), refresh_seconds)
    await_all_termination(
        scheduled_report.follow(sales_topic(spark, data_dir).stream(), every)
    )
    return scheduled_report.close()


def fan_out_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    ttl_seconds: int = ALERT_TTL_SECONDS,
    as_of: datetime | str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the alerts and history consumers concurrently, refresh the report and return counts."""
    topic = sales_topic(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    system = System(
        topic, workspace, threshold=threshold, ttl_seconds=ttl_seconds, every=every
    )
    system.run(as_of)
    return system.counts()


def system_takeover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str | None = None,
    history_group: str = HISTORY_CONSUMER,
    alerts_group: str = ALERTS_CONSUMER,
    refresh_seconds: int = REFRESH_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Migrate a deployment: copy its three stores and resume from its committed consumer offsets.

    The offsets are also copied, so a rerun on the same `out_dir` resumes from its own offsets.
    Categories too long for the report table are quarantined in `held_back_categories`.
    """
    workspace = Workspace(spark, out_dir)
    read_input = partial(read_table, spark, data_dir)

    def seed_and_read(store: Store, df: DataFrame) -> DataFrame:
        if not store.exists():
            store.upsert(df)
        return store.read()

    def seed_with_staging(store: Store, df: DataFrame) -> None:
        if not store.exists():
            with staged(df) as staged_df:
                store.upsert(staged_df)

    seed_with_staging(
        workspace.history, history.from_dump(read_documents(spark, data_dir))
    )
    seed_with_staging(workspace.alerts, alerts.import_alerts(read_input("alertas")))
    seed_and_read(workspace.report, read_input("faturamento_por_categoria"))
    starting_offsets = {
        consumer: seed_and_read(
            workspace.store(f"{consumer}_start", loader.POSITIONS),
            positions.get_committed_offsets(read_input("offset_commits"), group_id),
        )
        for consumer, group_id in {
            "history": history_group,
            "alerts": alerts_group,
        }.items()
    }
    system = System(
        open_topic(spark, topic) if topic else sales_topic(spark, data_dir),
        workspace,
        refresh_seconds=refresh_seconds,
        every=every,
        expire=True,
        hold_back=True,
        starts=starting_offsets,
    )
    system.run()
    return system.standing()


def checkout_to_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish checkout sales, run both consumers and rank the report.

    Every sale is published, stored and eligible for alerts. Categories too long for the report
    table are excluded from the report only; their totals are saved in `held_back_categories`.
    """
    workspace = Workspace(spark, out_dir)
    topic = FolderTopic(spark, workspace.path("topic"))
    transactions = publishing.to_transactions(stream_table(spark, data_dir, "compras"))
    publish(transactions, topic, workspace.checkpoint("publisher"))
    System(topic, workspace, hold_back=True).run()
    return report.rank_by_revenue(workspace.report.read().drop("atualizado_em"))


def incremental_report_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the history dump's totals from the topic, retracting replaced values."""
    messages = sales_topic(spark, data_dir).stream()
    documents = read_documents(spark, data_dir)
    return start_category_totals(
        messages, documents, Workspace(spark, out_dir), every
    ).final()


def report_daily_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill end-of-day report snapshots into a table partitioned by date."""
    snapshots = timeline.build_daily_snapshots(sales_topic(spark, data_dir).read())
    return Workspace(spark, out_dir).save("snapshots", snapshots, ["snapshot_date"])


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare end-of-day revenue with the restated total after late sales and corrections."""
    return timeline.compute_restatement(sales_topic(spark, data_dir).read())


def category_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the revenue that corrections reclassified between categories."""
    return corrections.category_moves(sales_topic(spark, data_dir).read())


def report_conformance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate categories against the report table's limits and quarantine nonconforming sales."""
    purchases = read_table(spark, data_dir, "compras")
    validation_results = stage(revenue.check_report_limits(purchases))
    nonconforming_sales = revenue.find_nonconforming_sales(
        purchases, validation_results
    )
    Workspace(spark, out_dir).save("nonconforming_sales", nonconforming_sales)
    return validation_results


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored report against the history dump for missing, stale and mismatched rows."""
    stored_report = read_table(spark, data_dir, "faturamento_por_categoria")
    totals = report.aggregate_revenue_by_category(_read_report_fields(spark, data_dir))
    return reconciliation.reconcile_report_with_totals(stored_report, totals)


def uncounted_revenue(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Summarise revenue excluded from the report due to non-numeric amounts, by category."""
    return report.summarize_uncounted_revenue(
        _read_report_fields(spark, data_dir), threshold
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical spelling for categories differing only in case, accents or whitespace."""
    documents = history.select_dump_fields(read_documents(spark, data_dir), "category")
    return spellings.find_canonical_spellings(documents)


def _read_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.select_dump_fields(
        read_documents(spark, data_dir), *report.REPORT_FIELDS
    )
