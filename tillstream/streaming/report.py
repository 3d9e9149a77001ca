"""Refresh the revenue report on demand, on a processing-time trigger, or by topic arrival time."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.defaults import REFRESH_SECONDS
from tillstream.functions import times
from tillstream.operators import report, timeline
from tillstream.sources.report_tables import ReportTable
from tillstream.sources.scratch import cached, staged
from tillstream.streaming import history as loader
from tillstream.streaming import runner
from tillstream.streaming.totals import RunningTotals
from tillstream.workspace import Workspace

log = logging.getLogger(__name__)

# Changes older than this many refresh periods are compacted each time as many more accumulate.
RECENT_PERIODS = 720


def refresh_report(
    history: DataFrame,
    target: ReportTable,
    as_of: datetime | str | None = None,
    hold_back: Callable[[DataFrame], object] | None = None,
) -> int:
    """Recompute the report from the full history, upsert it and return the category count.

    The target is neither created nor modified if the history is empty or a row violates a table
    constraint; a violation raises `ReportLimitError`. If a `hold_back` callback is given, it
    receives the totals of categories whose names are too long, and only the rest are reported.
    """
    updated_at = times.literal(as_of or datetime.now(UTC))
    with cached(report.compute_exact_totals(history)) as totals:
        if hold_back:
            is_name_too_long = F.length("categoria") > report.MAX_CATEGORY_LENGTH
            hold_back(totals.filter(is_name_too_long))
            totals = totals.filter(~is_name_too_long)
        category_count = report.validate(totals)
        if category_count:
            target.upsert(
                report.to_report_rows(totals.withColumn("atualizado_em", updated_at))
            )
    log.info("%d categories refreshed", category_count)
    return category_count


def refresh_report_from_workspace(
    workspace: Workspace,
    target: ReportTable,
    as_of: datetime | str | None = None,
    hold_back: bool = False,
) -> int:
    """Run `refresh_report` on a workspace's history store, which may not exist yet."""
    save_held_back = (
        partial(workspace.save, "held_back_categories") if hold_back else None
    )
    return refresh_report(
        workspace.read_history(*report.REPORT_FIELDS), target, as_of, save_held_back
    )


@contextmanager
def awaiting_corrections() -> Iterator[None]:
    """Log and suppress `ReportLimitError`, since a later correction may resolve the violation."""
    try:
        yield
    except report.ReportLimitError as error:
        log.error("Report not refreshed: %s", error)


def start_periodic_refresh(
    workspace: Workspace,
    target: ReportTable,
    refresh_seconds: int = REFRESH_SECONDS,
    hold_back: bool = False,
) -> StreamingQuery:
    """Refresh the report from `workspace.history` at a fixed interval, even without new messages.

    Refreshes never overlap, and missed refreshes are not backfilled.
    """

    def on_tick(_tick: DataFrame, _label: str) -> None:
        with awaiting_corrections():
            refresh_report_from_workspace(workspace, target, hold_back=hold_back)

    ticks = (
        workspace.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    trigger_interval = f"{refresh_seconds} seconds"
    return runner.start_foreach_batch(
        ticks, on_tick, workspace.checkpoint("refreshes"), trigger_interval
    )


class ScheduledReport:
    """Loads the history and maintains the report as if refreshed at fixed arrival-time intervals.

    A batch can span thousands of refreshes, so they aren't run individually. The job stores
    per-category deltas for each period and, after each batch, writes the result of all refreshes
    that are due. The latest is not due until a later arrival or the end of input closes its period.

    An out-of-order message revises the refreshes that should have included it. A table constraint
    violation therefore only skips the report update while the stream is running, and fails the run
    if it remains at the end.
    """

    def __init__(self, workspace: Workspace, refresh_seconds: int = REFRESH_SECONDS):
        self.workspace = workspace
        self.refresh_seconds = refresh_seconds
        self.period = refresh_seconds * times.SECOND
        self.changes = RunningTotals(
            workspace,
            "report_changes",
            report.REPORT_FIELDS,
            timeline.movements,
            ["categoria", "period"],
            by_period=True,
        )
        self.clock = workspace.store(
            "last_refresh",
            "micros BIGINT",
            lambda df: df.selectExpr("max(micros) AS micros"),
        )
        # Snapshot of all changes before `until`, compacted by `timeline.compact_changes`.
        self.past = workspace.store(
            "report_past", f"{self.changes.totals.schema.toDDL()}, until BIGINT"
        )

    def follow(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        checkpoint = self.workspace.checkpoint("scheduled_report")
        return runner.start_foreach_batch(messages, self._advance, checkpoint, every)

    def close(self) -> DataFrame:
        """Run the final refresh at the end of input and return the report."""
        if (latest_period_end := self._newest()) is not None:
            self._refresh_until(latest_period_end)
        return self.workspace.report.read()

    def _advance(self, batch: DataFrame, label: str) -> None:
        period_end = times.ceil_timestamp("arrived_at", self.period)
        with staged(loader.decode(batch).withColumn("period", period_end)) as decoded:
            loader.store(decoded, self.workspace, label)
            self.changes.apply(decoded.filter("reason IS NULL"), label)
            self.clock.upsert(
                decoded.selectExpr("unix_micros(period) AS micros"), label
            )
        if (latest_period_end := self._newest()) is not None:
            if len(self.clock.commits()) > 1:
                self._condense(latest_period_end)
            with awaiting_corrections():
                self._refresh_until(latest_period_end - self.period)

    def _newest(self) -> int | None:
        return self.clock.merge(self.clock.scan(self.clock.commits())).first().micros

    def _condensed_until(self) -> int | None:
        return (
            self.past.read().selectExpr("max(until)").first()[0]
            if self.past.exists()
            else None
        )

    def _relevant_changes(self) -> DataFrame:
        """Return the input to a refresh: the compacted snapshot plus all subsequent changes."""
        changes = self.changes.totals.read()
        compacted_until = self._condensed_until()
        if compacted_until is None:
            return changes
        recent_changes = changes.filter(
            F.col("period") >= F.timestamp_micros(F.lit(compacted_until))
        )
        return recent_changes.unionByName(self.past.read().drop("until"))

    def _condense(self, latest_period_end: int) -> None:
        """Extend the compacted snapshot, or rebuild it if the latest batch invalidated it."""
        compacted_until = self._condensed_until()
        cutoff = latest_period_end - RECENT_PERIODS * self.period
        latest_changes = self.changes.totals.latest_write()
        if (
            compacted_until is None
            or not latest_changes.filter(
                F.unix_micros("period") < compacted_until
            ).isEmpty()
        ):
            changes = self.changes.totals.read()
        elif cutoff - compacted_until >= RECENT_PERIODS * self.period:
            changes = self._relevant_changes()
        else:
            return
        old_changes = changes.filter(
            F.col("period") < F.timestamp_micros(F.lit(cutoff))
        )
        self.past.replace(
            timeline.compact_changes(old_changes).withColumn("until", F.lit(cutoff))
        )

    def _refresh_until(self, as_of_micros: int) -> None:
        """Write the last reported row of every category reported up to `as_of_micros`."""
        changes = self._relevant_changes()
        last_refresh = F.timestamp_micros(F.lit(as_of_micros))
        with cached(
            timeline.get_last_reported_rows(changes, last_refresh, self.refresh_seconds)
        ) as totals:
            if report.validate(totals):
                self.workspace.report.replace(
                    report.to_report_rows(totals).hint("rebalance")
                )
