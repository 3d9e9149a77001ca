"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.sales import (
    HAS_CUSTOMER_AND_TIME,
    deduplicate_sales,
    fill_missing_category,
)

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
MERGE_BUCKETS = 512


def build_daily_customer_sketches(purchases: DataFrame) -> DataFrame:
    """Build an HLL sketch of customers per category and day. Duplicate rows don't affect it."""
    return (
        fill_missing_category(purchases)
        .filter(HAS_CUSTOMER_AND_TIME)
        .groupBy("categoria", F.to_date("vendido_em").alias("sale_date"))
        .agg(F.hll_sketch_agg("id_cliente", SKETCH_PRECISION).alias("customers"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct customers per category from the sketches alone."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("categoria", F.date_add("sale_date", "age").alias("sale_date"))
        .agg(
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(customers), NULL)) AS customers_1d"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers_7d"),
        )
        .filter("customers_1d IS NOT NULL")
    )


def estimate_amount_quantiles(purchases: DataFrame) -> DataFrame:
    """Estimate the p50, p85 and p99 sale amounts, by category and overall."""
    sales_with_amount = fill_missing_category(purchases).filter(
        "valor_total IS NOT NULL"
    )
    return (
        deduplicate_sales(sales_with_amount, "categoria", "valor_total")
        .rollup("categoria")
        .agg(
            F.count("*").alias("sale_count"),
            F.percentile_approx(
                "valor_total", [0.5, 0.85, 0.99], QUANTILE_ACCURACY
            ).alias("q"),
        )
        .selectExpr(
            "IF(categoria IS NULL, 'total', 'category') AS grain",
            "categoria",
            "sale_count",
            "q[0] AS p50",
            "q[1] AS p85",
            "q[2] AS p99",
        )
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all keys with at least `min_share` of the keyed messages, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total. With
    16/min_share counters, the error is under a quarter of `min_share`, so a cutoff of
    0.75 * `min_share` satisfies both guarantees.
    """
    sketch = F.expr(
        f"approx_top_k_accumulate(msg_key, {math.ceil(16 / min_share)}) AS sketch"
    )
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch), {math.ceil(2 / min_share)}) AS top"
    return (
        messages.filter("msg_key IS NOT NULL")
        # Merge the per-task sketches in two stages so that no single task receives them all.
        .withColumn("lane", F.pmod(F.spark_partition_id(), F.lit(MERGE_BUCKETS)))
        .groupBy("lane")
        .agg(sketch, F.count("*").alias("messages"))
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k), F.sum("messages").alias("total_messages"))
        .selectExpr("inline(top) AS (msg_key, messages)", "total_messages")
        .filter(F.col("messages") >= 0.75 * min_share * F.col("total_messages"))
    )
