"""Aggregate checkout revenue by time and category. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.functions import categories, money, times
from tillstream.operators import report
from tillstream.operators.joins import lookup_join
from tillstream.operators.sales import (
    deduplicate_sales,
    fill_missing_category,
    count_high_value,
    sum_revenue,
    sale_count,
)

HOURLY_REVENUE_SCHEMA = (
    "hour_start TIMESTAMP, categoria STRING, total_faturado DECIMAL(18,2), "
    "qtd_transacoes BIGINT, high_count BIGINT"
)


def check_report_limits(purchases: DataFrame) -> DataFrame:
    """Compute totals by category and flag any report table limit they would violate."""
    wide_decimal = "decimal(24,2)"
    total = money.total(F.col("valor_total").cast(wide_decimal)).cast(wide_decimal)
    return (
        deduplicate_sales(fill_missing_category(purchases), "categoria", "valor_total")
        .groupBy("categoria")
        .agg(total.alias("total_faturado"), sale_count())
        .withColumn("name_length", F.length("categoria").cast("bigint"))
        .withColumn("problem", report.problem())
    )


def find_nonconforming_sales(purchases: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the distinct sales in categories flagged by `check_report_limits`."""
    violations = checks.filter("problem IS NOT NULL").selectExpr(
        "categoria AS filed_as", "problem"
    )
    categorized = purchases.withColumn("filed_as", categories.fill_unknown("categoria"))
    return (
        lookup_join(categorized, violations, ["filed_as"], "inner")
        .drop("filed_as")
        .distinct()
    )


def to_hourly_increments(
    sales: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Convert deduplicated sales to increments by hour and category, for `merge_hours`."""
    return fill_missing_category(sales.filter("vendido_em IS NOT NULL")).select(
        F.date_trunc("hour", "vendido_em").alias("hour_start"),
        "categoria",
        money.round_to_cents("valor_total").alias("total_faturado"),
        F.lit(1).alias("qtd_transacoes"),
        money.exceeds("valor_total", threshold).cast("int").alias("high_count"),
    )


def merge_hours(hours: DataFrame) -> DataFrame:
    """Sum revenue and counts by hour and category."""
    return hours.groupBy("hour_start", "categoria").agg(
        money.total_cents("total_faturado").alias("total_faturado"),
        F.sum("qtd_transacoes").alias("qtd_transacoes"),
        F.sum("high_count").alias("high_count"),
    )


def compute_daily_revenue(purchases: DataFrame) -> DataFrame:
    """Compute daily revenue by category.

    Includes a rolling 7-day total, a running total and the revenue from seven days earlier.
    """
    dated_sales = fill_missing_category(purchases).filter("vendido_em IS NOT NULL")
    dated_sales = dated_sales.withColumn("sale_date", F.to_date("vendido_em"))
    daily_totals = (
        deduplicate_sales(dated_sales, "categoria", "sale_date", "valor_total")
        .groupBy("categoria", "sale_date")
        .agg(sum_revenue(), sale_count())
    )
    date_window = Window.partitionBy("categoria").orderBy(F.unix_date("sale_date"))
    frames = {
        "total_7d": date_window.rangeBetween(-6, 0),
        "running_total": date_window,
        "week_before": date_window.rangeBetween(-7, -7),
    }
    return daily_totals.withColumns(
        {
            name: money.round_to_cents(F.sum("total_faturado").over(frame))
            for name, frame in frames.items()
        }
    )


def rollup(purchases: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Aggregate revenue, high-value sales and customers by week and category, with all subtotals.

    Sales are pre-aggregated by customer to reduce the input to the cube's four grouping sets.
    """
    weekly = fill_missing_category(purchases).withColumn(
        "week_start", times.week_start("vendido_em")
    )
    high_amount = F.when(
        money.exceeds("valor_total", threshold), money.round_to_cents("valor_total")
    )
    by_customer = (
        deduplicate_sales(
            weekly, "week_start", "categoria", "id_cliente", "valor_total"
        )
        .groupBy("week_start", "categoria", "id_cliente")
        .agg(
            sum_revenue(),
            sale_count(),
            F.sum(high_amount).alias("high_total"),
            count_high_value(threshold),
        )
    )
    cube_totals = by_customer.cube("week_start", "categoria").agg(
        money.total_cents("total_faturado").alias("total_faturado"),
        F.sum("qtd_transacoes").alias("qtd_transacoes"),
        money.total_cents("high_total").alias("high_total"),
        F.sum("high_count").alias("high_count"),
        F.count_distinct("id_cliente").alias("customers"),
        F.grouping_id().alias("level"),
    )
    grain = "array('week_category', 'week', 'category', 'total')[int(level)] AS grain"
    return cube_totals.selectExpr(grain, "* EXCEPT (level)")
