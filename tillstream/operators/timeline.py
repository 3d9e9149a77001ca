"""Compute point-in-time revenue for all periods at once.

Messages are first merged per transaction and `period` (a date or refresh timestamp). Windows
therefore process at most one row per transaction and period, regardless of message count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import fields, money, times
from tillstream.operators import report
from tillstream.operators.decoding import get_accepted_messages
from tillstream.operators.history import merge_fields
from tillstream.operators.report import REPORT_FIELDS
from tillstream.sources.scratch import checkpoint

# Additive measure columns returned by `movements`.
MEASURES = (*money.PARTIAL_SUM_COLUMNS, "qtd_transacoes")


def merge_by_period(
    writes: DataFrame, columns: Sequence[str] = REPORT_FIELDS
) -> DataFrame:
    """Return the latest write to each field, per transaction and `period`."""
    return merge_fields(writes, columns, ["id_transacao", "period"])


def movements(period_writes: DataFrame) -> DataFrame:
    """Compute revenue and transaction count deltas per category and period.

    Each document update retracts the old values and adds the new ones.
    """
    states = _build_document_states(period_writes, REPORT_FIELDS).select(
        report.to_report_category(),
        *money.split_sum_parts(fields.as_number_text("amount")),
        F.lit(1).alias("qtd_transacoes"),
        "period",
        "next_period",
    )
    measures_sql = ", ".join(MEASURES)
    negated_sql = ", ".join(f"-{name}" for name in MEASURES)
    deltas = states.selectExpr(
        "categoria",
        f"stack(2, period, {measures_sql}, next_period, {negated_sql}) AS (period, {measures_sql})",
    )
    by_period = deltas.filter("period IS NOT NULL").groupBy("categoria", "period")
    return by_period.agg(*(money.total(name).alias(name) for name in MEASURES))


def compute_running_totals(deltas: DataFrame) -> DataFrame:
    """Accumulate `movements` into running totals per category, valid for [`period`, `next_period`).

    Periods in which a category has no documents are omitted.
    """
    category_window = Window.partitionBy("categoria").orderBy("period")
    running_totals = deltas.select(
        "categoria",
        "period",
        F.lead("period").over(category_window).alias("next_period"),
        *(F.sum(name).over(category_window).alias(name) for name in MEASURES),
    )
    return running_totals.filter("qtd_transacoes > 0").withColumn(
        "total_faturado", money.combine_partial_sums()
    )


def get_last_reported_rows(
    deltas: DataFrame, last_refresh: Column, refresh_seconds: int
) -> DataFrame:
    """Return each category's final report row, assuming one refresh per period.

    A category that becomes empty retains the totals and timestamp of the last refresh that
    included it. If any refresh would have violated a report table constraint, the violating row
    is returned instead so that validation can detect it.
    """
    last_nonempty_refresh = times.add_micros(
        "next_period", -refresh_seconds * times.SECOND
    )
    updated_at = F.coalesce(last_nonempty_refresh, last_refresh).alias("atualizado_em")
    effective_totals = _select_effective_totals(
        deltas.filter(F.col("period") <= last_refresh)
    )
    return effective_totals.select(
        "categoria", "total_faturado", "qtd_transacoes", updated_at
    )


def compact_changes(deltas: DataFrame) -> DataFrame:
    """Compact deltas to at most two per category, preserving the `get_last_reported_rows` result.

    The first holds the totals chosen by `_select_effective_totals`; the second holds the
    difference between those and the latest totals.
    """
    effective_totals = _select_effective_totals(deltas)
    retractions = effective_totals.selectExpr(
        "categoria", "next_period", *(f"-{m} AS {m}" for m in MEASURES)
    )
    residual_deltas = (
        deltas.unionByName(retractions, allowMissingColumns=True)
        .groupBy("categoria")
        .agg(
            F.max("next_period").alias("period"), *(F.sum(m).alias(m) for m in MEASURES)
        )
    )
    return residual_deltas.filter("period IS NOT NULL").unionByName(
        effective_totals.select(residual_deltas.columns)
    )


def build_daily_snapshots(messages: DataFrame) -> DataFrame:
    """Build an end-of-day snapshot of the cumulative report for each day with messages."""
    dates = checkpoint(
        messages.select(F.to_date("arrived_at").alias("snapshot_date")).distinct()
    )
    last_date = dates.agg(F.max("snapshot_date")).scalar()
    return (
        compute_running_totals(movements(_merge_daily_writes(messages, REPORT_FIELDS)))
        .withColumn("last_day", F.coalesce(F.date_sub("next_period", 1), last_date))
        .withColumn("snapshot_date", F.explode(F.sequence("period", "last_day")))
        .join(dates, "snapshot_date", "left_semi")
        .select(
            "snapshot_date",
            "categoria",
            money.combine_partial_sums_to_cents().alias("total_faturado"),
            "qtd_transacoes",
        )
    )


def compute_restatement(messages: DataFrame) -> DataFrame:
    """Compare each sale date's revenue as of the end of that day with its final revenue."""
    columns = ("amount", "sale_time")
    states = _build_document_states(
        _merge_daily_writes(messages, columns), columns
    ).select(
        F.to_date(fields.as_timestamp("sale_time")).alias("sale_date"),
        "amount",
        "period",
        "next_period",
    )
    is_current_at_close = F.expr(
        "period <= sale_date AND coalesce(sale_date < next_period, true)"
    )
    is_final = F.expr("sale_date IS NOT NULL AND next_period IS NULL")
    return (
        states.groupBy("sale_date")
        .agg(
            F.count_if(is_current_at_close).alias("close_count"),
            money.total_cents(
                F.when(is_current_at_close, fields.as_decimal("amount"))
            ).alias("close_total"),
            F.count_if(is_final).alias("final_count"),
            money.total_cents(F.when(is_final, fields.as_decimal("amount"))).alias(
                "final_total"
            ),
        )
        .filter("close_count > 0 OR final_count > 0")
    )


def _select_effective_totals(deltas: DataFrame) -> DataFrame:
    """Select each category's latest totals, preferring rows that violate a report constraint."""
    priority_window = Window.partitionBy("categoria").orderBy(
        F.isnull(report.problem()), F.desc("period")
    )
    return (
        compute_running_totals(deltas)
        .withColumn("place", F.row_number().over(priority_window))
        .filter("place = 1")
    )


def _merge_daily_writes(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    writes = get_accepted_messages(messages, "id", *columns).withColumn(
        "period", F.to_date("arrived_at")
    )
    return merge_by_period(writes, columns)


def _build_document_states(
    period_writes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill each document's state, valid from the end of `period` until `next_period`."""
    transaction_window = Window.partitionBy("id_transacao").orderBy("period")
    return period_writes.select(
        "period",
        F.lead("period").over(transaction_window).alias("next_period"),
        *(
            F.last(column, ignorenulls=True).over(transaction_window).alias(column)
            for column in columns
        ),
    )
