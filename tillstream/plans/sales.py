"""Jobs that analyse revenue by time, category and customer."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.operators import customers, revenue, sketches
from tillstream.sources.tables import read_table, stream_table
from tillstream.sources.topic import sales_topic
from tillstream.streaming.sales import start_hourly_revenue, start_sessions
from tillstream.streaming.totals import start_customer_totals
from tillstream.workspace import Workspace


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by category and sale date, with rolling seven-day and running totals."""
    return revenue.compute_daily_revenue(read_table(spark, data_dir, "compras"))


def revenue_rollup(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Aggregate revenue, high-value sales and customers by week and category, with subtotals."""
    return revenue.rollup(read_table(spark, data_dir, "compras"), threshold)


def top_customers_by_category(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the top customers by revenue in each category."""
    return customers.get_top_by_category(read_table(spark, data_dir, "compras"), top)


def customer_value_ranking(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Rank all customers by revenue, with cumulative revenue share and high-value sale counts."""
    return customers.rank_by_revenue(read_table(spark, data_dir, "compras"), threshold)


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for customer cohorts grouped by week of first purchase."""
    return customers.build_weekly_cohorts(read_table(spark, data_dir, "compras"))


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily customer sketches per category and estimate weekly active customers from them."""
    daily_sketches = sketches.build_daily_customer_sketches(
        read_table(spark, data_dir, "compras")
    )
    return sketches.estimate_active_customers(
        Workspace(spark, out_dir).save("customer_sketches", daily_sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 85th and 99th percentiles of sale amounts, by category and overall."""
    return sketches.estimate_amount_quantiles(read_table(spark, data_dir, "compras"))


def stream_hourly_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Aggregate hourly revenue by category from the sales stream, without dropping late data."""
    purchases = stream_table(spark, data_dir, "compras")
    return start_hourly_revenue(
        purchases, Workspace(spark, out_dir), threshold, every
    ).final()


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_seconds: int = customers.SESSION_GAP_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Group the sales stream into customer sessions, each with its revenue and largest amount."""
    purchases = stream_table(spark, data_dir, "compras")
    return start_sessions(
        purchases, Workspace(spark, out_dir), gap_seconds, every
    ).final()


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Maintain customer totals from the topic, handling sales reassigned to another customer."""
    messages = sales_topic(spark, data_dir).stream()
    return start_customer_totals(
        messages, Workspace(spark, out_dir), threshold, every
    ).final()
