"""Customer-level revenue metrics from checkout sales. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.functions import money, times
from tillstream.operators import ordered
from tillstream.operators.ordered import KeyOrder
from tillstream.operators.sales import (
    HAS_CUSTOMER_AND_TIME,
    deduplicate_sales,
    fill_missing_category,
    count_high_value,
    sum_revenue,
    sale_count,
)
from tillstream.operators.spans import merge_spans

SESSION_GAP_SECONDS = 1_800
SESSIONS_SCHEMA = (
    "id_cliente BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, qtd_transacoes BIGINT, "
    "total_faturado DECIMAL(18,2), largest_amount DOUBLE"
)


def get_top_by_category(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by revenue per category, with their share of the category total.

    Spark keeps only the first `top_n` rows per category in each task before the window shuffle.
    """
    customer_totals = (
        deduplicate_sales(
            fill_missing_category(purchases), "categoria", "id_cliente", "valor_total"
        )
        .groupBy("categoria", "id_cliente")
        .agg(sum_revenue(), sale_count())
    )
    category_totals = customer_totals.groupBy("categoria").agg(
        F.sum("total_faturado").alias("whole")
    )
    # Rank anonymous sales last and filter them afterwards, so that both branches share one scan.
    rank_window = Window.partitionBy("categoria").orderBy(
        F.isnull("id_cliente"), F.desc("total_faturado"), "id_cliente"
    )
    top_customers = customer_totals.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(f"rank <= {top_n:d} AND id_cliente IS NOT NULL")
    return top_customers.join(category_totals, "categoria").select(
        "categoria",
        F.expr("bigint(rank) AS customer_rank"),
        "id_cliente",
        "total_faturado",
        "qtd_transacoes",
        money.safe_ratio(F.col("total_faturado"), F.col("whole")).alias(
            "revenue_share"
        ),
    )


def rank_by_revenue(
    purchases: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Rank all customers by revenue, with a running total and cumulative revenue share."""
    customer_purchases = purchases.filter("id_cliente IS NOT NULL")
    customers = (
        deduplicate_sales(customer_purchases, "id_cliente", "valor_total", "vendido_em")
        .groupBy("id_cliente")
        .agg(
            sum_revenue(),
            sale_count(),
            count_high_value(threshold),
            F.max("vendido_em").alias("last_sale_at"),
        )
    )
    by_revenue = KeyOrder([], ["shortfall", "id_cliente"])
    partitioned = by_revenue.split_all(
        customers.withColumn("shortfall", F.negative("total_faturado"))
    )
    ranking = by_revenue.scan(
        partitioned,
        ahead=ordered.count_before(),
        total_ahead=ordered.sum_before("total_faturado"),
    )
    running_total = money.round_to_cents("total_ahead + total_faturado")
    return ranking.withColumn(
        "whole", partitioned.agg(F.sum("total_faturado")).scalar()
    ).select(
        *customers.columns,
        F.expr("ahead + 1 AS customer_rank"),
        running_total.alias("running_total"),
        money.safe_ratio(running_total, F.col("whole")).alias("running_share"),
    )


def build_weekly_cohorts(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by the week of first purchase.

    Window inputs are pre-aggregated to one row per week for each customer or cohort.
    """
    purchases_with_week = purchases.filter(HAS_CUSTOMER_AND_TIME).withColumn(
        "week", times.week_start("vendido_em")
    )
    cohort_activity = (
        deduplicate_sales(purchases_with_week, "id_cliente", "week", "valor_total")
        .groupBy("id_cliente", "week")
        .agg(sum_revenue())
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("id_cliente")))
        .groupBy("cohort_week", "week")
        .agg(
            F.count("*").alias("active_customers"),
            money.total_cents("total_faturado").alias("total_faturado"),
        )
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.first("active_customers").over(cohort_window)
    )
    return with_cohort_size.selectExpr(
        "cohort_week",
        "int(datediff(week, cohort_week) DIV 7) AS weeks_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "total_faturado",
    )


def to_sessions(sales: DataFrame) -> DataFrame:
    """Convert deduplicated sales to single-sale sessions for `merge_sessions`."""
    return sales.filter(HAS_CUSTOMER_AND_TIME).selectExpr(
        "id_cliente",
        "vendido_em AS started_at",
        "vendido_em AS ended_at",
        "1L AS qtd_transacoes",
        f"coalesce(CAST(valor_total AS {money.CENTS_DECIMAL_TYPE}), 0) AS total_faturado",
        "valor_total AS largest_amount",
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each customer's sessions that are at most `gap_seconds` apart."""
    aggregations = {
        "qtd_transacoes": F.sum,
        "total_faturado": money.total_cents,
        "largest_amount": F.max,
    }
    return merge_spans(
        sessions, ["id_cliente"], gap_seconds * times.SECOND, aggregations
    )
