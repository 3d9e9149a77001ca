"""Forecast each category's daily revenue for a week.

Weekly seasonality and trend are estimated from shop-wide sale counts, which are far less noisy
than any one category's revenue. A category contributes only its *level*, its revenue per
shop-wide sale. Medians and a trimmed mean make the forecast robust to outliers such as a promotion
day or a mistyped amount. Days are offsets from the cutoff, so past days are negative.
"""

from datetime import datetime
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money, times
from tillstream.operators.sales import (
    deduplicate_sales,
    fill_missing_category,
    sum_revenue,
    sale_count,
)
from tillstream.sources.scratch import checkpoint

DAYS_PER_WEEK = 7
LOOKBACK_DAYS = 4 * DAYS_PER_WEEK
# Fraction of days trimmed from each tail when estimating a category's level.
TRIM_FRACTION = 0.125
# The weekly growth factor is clamped to this range.
MIN_GROWTH, MAX_GROWTH = 0.8, 1.25


def forecast_week(purchases: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Return actual revenue, a flat baseline and the forecast for the week from a midnight cutoff."""
    cutoff_date = F.to_date(times.literal(cutoff))
    daily_sales = checkpoint(_aggregate_daily_sales(purchases, cutoff_date))
    # Safe to collect: one row per day, 36 at most.
    counts = dict(daily_sales.groupBy("day").sum("qtd_transacoes").collect())
    expected_counts = F.lit(
        forecast_sale_counts([counts.get(day, 0) for day in range(-LOOKBACK_DAYS, 0)])
    )

    date_spine = (
        daily_sales.filter("day < 0")
        .select("categoria")
        .distinct()
        .withColumn(
            "day", F.expr(f"explode(sequence(-{LOOKBACK_DAYS}, {DAYS_PER_WEEK - 1}))")
        )
        .join(daily_sales, ["categoria", "day"], "left")
        .withColumn("actual", money.round_to_cents(F.zeroifnull("total_faturado")))
        .withColumn("traffic", expected_counts[F.col("day") + LOOKBACK_DAYS])
    )
    horizon = date_spine.filter("day >= 0").join(
        _estimate_category_levels(date_spine.filter("day < 0")), "categoria"
    )
    return horizon.select(
        "categoria",
        F.date_add(cutoff_date, "day").alias("sale_date"),
        "actual",
        "baseline",
        F.expr("greatest(level * traffic, 0) AS forecast"),
    )


def forecast_sale_counts(counts: list[int]) -> list[float]:
    """Fit seasonality times trend to whole weeks of daily counts; return the fit plus one more week."""
    weekly_ratios = [
        new / old
        for old, new in zip(counts, counts[DAYS_PER_WEEK:], strict=False)
        if old and new
    ]
    growth = min(max(median(weekly_ratios or [1.0]), MIN_GROWTH), MAX_GROWTH)
    # Days before the shop's first sale carry no information about seasonality.
    first_sale_day = next((day for day, count in enumerate(counts) if count), 0)
    by_weekday: list[list[float]] = [[] for _ in range(DAYS_PER_WEEK)]
    for day in range(min(first_sale_day, len(counts) - DAYS_PER_WEEK), len(counts)):
        by_weekday[day % DAYS_PER_WEEK].append(
            counts[day] / growth ** (day // DAYS_PER_WEEK)
        )
    seasonal = [median(values) for values in by_weekday]
    return [
        seasonal[day % DAYS_PER_WEEK] * growth ** (day // DAYS_PER_WEEK)
        for day in range(len(counts) + DAYS_PER_WEEK)
    ]


def _aggregate_daily_sales(purchases: DataFrame, cutoff_date: Column) -> DataFrame:
    """Aggregate revenue and sale counts by category and day.

    Sales before the lookback window only show that their category exists, so they are all
    assigned to the day before the window.
    """
    day_offset = F.datediff(F.to_date("vendido_em"), cutoff_date)
    dated_purchases = fill_missing_category(purchases).filter(
        day_offset < DAYS_PER_WEEK
    )
    dated_purchases = dated_purchases.withColumn(
        "day", F.greatest(day_offset, F.lit(-LOOKBACK_DAYS - 1))
    )
    sales = deduplicate_sales(dated_purchases, "categoria", "day", "valor_total")
    return sales.groupBy("categoria", "day").agg(sum_revenue(), sale_count())


def _estimate_category_levels(daily_history: DataFrame) -> DataFrame:
    """Estimate each category's level and mean daily revenue, given one row per category and past day."""
    category_window = Window.partitionBy("categoria")
    rank = F.row_number().over(category_window.orderBy(F.asc_nulls_last("per_sale")))
    quantile = F.try_divide(rank - 0.5, F.count("per_sale").over(category_window))
    return (
        daily_history.withColumn("per_sale", F.try_divide("actual", "traffic"))
        .withColumn("is_usual", quantile.between(TRIM_FRACTION, 1 - TRIM_FRACTION))
        .groupBy("categoria")
        .agg(
            F.expr("avg(per_sale) FILTER (WHERE is_usual) AS level"),
            (F.sum("actual").cast("double") / LOOKBACK_DAYS).alias("baseline"),
        )
    )
