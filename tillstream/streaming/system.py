"""Orchestrate the pipeline: independent alert and history consumers, and the downstream report."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.defaults import ALERT_TTL_SECONDS, REFRESH_SECONDS, HIGH_VALUE_THRESHOLD
from tillstream.functions import fields, money
from tillstream.operators import positions
from tillstream.sources.report_tables import ReportTable
from tillstream.sources.topic import Topic
from tillstream.streaming import alerts, history, report, runner
from tillstream.workspace import Workspace

CONSUMERS = ("alerts", "history")


@dataclass
class System:
    """A pipeline deployment. Each consumer has its own checkpoint and can restart independently.

    The report is written to `target`, which defaults to the workspace's Parquet report. `starts`
    maps consumer names to starting offsets. For `wall_clock` and `expire`, see
    `alerts.start_alert_service`; for `hold_back`, see `report.refresh_report`.
    """

    topic: Topic
    workspace: Workspace
    target: ReportTable | None = None
    threshold: float = HIGH_VALUE_THRESHOLD
    ttl_seconds: int = ALERT_TTL_SECONDS
    refresh_seconds: int = REFRESH_SECONDS
    every: str | None = None
    wall_clock: bool = False
    expire: bool = False
    hold_back: bool = False
    starts: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.target = self.target or self.workspace.report

    def start(self, consumer: str) -> StreamingQuery:
        """Start one of the `CONSUMERS` from its checkpoint."""
        messages = self.topic.stream()
        if consumer in self.starts:
            messages = positions.unread(messages, self.starts[consumer])
        if consumer == "alerts":
            settings = (
                self.threshold,
                self.ttl_seconds,
                self.every,
                self.wall_clock,
                self.expire,
            )
            return alerts.start_alert_service(messages, self.workspace, *settings)
        if consumer == "history":
            return history.start_history_loader(messages, self.workspace, self.every)
        raise ValueError(
            f"Unknown reader {consumer!r}; choose from {', '.join(CONSUMERS)}"
        )

    def run(self, as_of: datetime | str | None = None) -> None:
        """Process all available messages, or run until stopped if `every` is set.

        The report is refreshed every `refresh_seconds` and on completion. A consumer failure aborts
        the run.
        """
        workspace = self.workspace
        target = self.target
        refresh_seconds = self.refresh_seconds
        queries = []
        try:
            queries.extend(self.start(consumer) for consumer in CONSUMERS)
            if self.every:
                queries.append(
                    report.start_periodic_refresh(
                        workspace, target, refresh_seconds, self.hold_back
                    )
                )
                runner.await_all_termination(*queries)
            while not runner.await_all_termination(*queries, seconds=refresh_seconds):
                with report.awaiting_corrections():
                    report.refresh_report_from_workspace(
                        workspace, target, as_of, self.hold_back
                    )
        finally:
            for query in queries:
                query.stop()
        report.refresh_report_from_workspace(workspace, target, as_of, self.hold_back)

    def counts(self) -> DataFrame:
        """Return a single row of counts computed from the persisted outputs."""
        workspace = self.workspace
        stored_report = self.target.read()
        return workspace.history_size().select(
            "accepted",
            _scalar_aggregate(workspace.quarantine.read()).alias("rejected"),
            "documents",
            _scalar_aggregate(workspace.feed.read()).alias("alert_lines"),
            _scalar_aggregate(workspace.alerts.read()).alias("alert_keys"),
            _scalar_aggregate(stored_report).alias("report_rows"),
            _scalar_aggregate(stored_report, "zeroifnull(sum(qtd_transacoes))").alias(
                "report_transactions"
            ),
        )

    def standing(self) -> DataFrame:
        """Return one row of consumer progress and store metrics for a system with `expire` set.

        An alert is live if it has not expired as of the topic's latest arrival time.
        """
        workspace = self.workspace
        latest_arrival = _scalar_aggregate(self.topic.read(), "max(arrived_at)")
        revenue = workspace.read_history("amount").agg(
            *money.aggregate_partial_sums(fields.as_number_text("amount"))
        )
        live_alerts = workspace.alerts.read().filter(
            F.isnull("expires_at") | (F.col("expires_at") > latest_arrival)
        )
        return workspace.history_size().select(
            (F.col("accepted") + _scalar_aggregate(workspace.quarantine.read())).alias(
                "history_read"
            ),
            _scalar_aggregate(
                workspace.alert_progress.read(), "zeroifnull(sum(messages))"
            ).alias("alerts_read"),
            "documents",
            revenue.select(money.combine_partial_sums_to_cents())
            .scalar()
            .alias("total_faturado"),
            _scalar_aggregate(live_alerts).alias("live_alerts"),
        )


def _scalar_aggregate(df: DataFrame, agg_expr: str = "count(*)") -> Column:
    return df.selectExpr(agg_expr).scalar()
