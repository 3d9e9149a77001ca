"""Tune alert thresholds and sample alerts for review."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.defaults import SEED, HIGH_VALUE_THRESHOLD
from tillstream.functions import money
from tillstream.functions.draws import RandomDraws
from tillstream.operators import ordered
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import KeyOrder
from tillstream.operators.sales import (
    deduplicate_sales,
    fill_missing_category,
    verdicts,
)
from tillstream.sources.scratch import checkpoint

# Retain amounts exactly on a clipping bound despite floating-point error in the logarithm.
_LOG_TOLERANCE = 1e-12


def sweep_thresholds(
    purchases: DataFrame,
    reviews: DataFrame,
    step: int = 100,
    max_threshold: int = 8_000,
) -> DataFrame:
    """Compute alert volume and fraud metrics for each threshold from `step` to `max_threshold`.

    Sales are bucketed by the highest threshold they exceed, so only a few pre-aggregated rows
    are evaluated against every threshold.
    """
    highest_exceeded = (F.ceil(F.zeroifnull("valor_total") / step) - 1) * step
    amount_bucket = F.greatest(
        F.least(highest_exceeded, F.lit(max_threshold)), F.lit(0)
    )
    bucket_totals = (
        deduplicate_sales(purchases, "valor_total")
        .join(verdicts(reviews), "id_transacao", "left")
        .groupBy(amount_bucket.alias("passes"), "fraude")
        .agg(
            F.count("*").alias("sales"),
            F.sum(money.round_to_cents("valor_total")).alias("amount"),
        )
    )
    # Add an empty bucket so that every threshold gets a row even when there are no sales.
    empty_bucket = purchases.sparkSession.range(1).selectExpr(
        "0L AS passes", "0L AS sales"
    )
    exploded = bucket_totals.unionByName(
        empty_bucket, allowMissingColumns=True
    ).selectExpr(
        "*", f"explode(sequence({step:d}, {max_threshold:d}, {step:d})) AS threshold"
    )
    counts = exploded.groupBy("threshold").agg(
        F.expr("sum(IF(passes >= threshold, sales, 0)) AS alerts"),
        money.total_cents(F.expr("IF(passes >= threshold, amount, 0)")).alias(
            "alert_amount"
        ),
        F.expr("sum(IF(passes >= threshold AND fraude, sales, 0)) AS frauds_caught"),
        F.expr("sum(IF(passes >= threshold AND NOT fraude, sales, 0)) AS false_alerts"),
        F.expr("sum(IF(passes < threshold AND fraude, sales, 0)) AS frauds_missed"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(frauds_caught, frauds_caught + false_alerts) AS hit_rate",
        "try_divide(frauds_caught, frauds_caught + frauds_missed) AS recall",
    )


def estimate_by_sigma_clipping(
    purchases: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Estimate each category's upper threshold by sigma-clipping log amounts until convergence.

    Iterations run on a histogram of amounts rather than individual sales. The retained amounts
    always form an interval, so each iteration only narrows two bounds per category. Converged
    categories are excluded from later iterations.
    """
    positive_purchases = fill_missing_category(purchases).filter("valor_total > 0")
    histogram = checkpoint(
        deduplicate_sales(positive_purchases, "categoria", "valor_total")
        .groupBy("categoria", "valor_total")
        .agg(F.count("*").alias("n"))
        .withColumn("x", F.log("valor_total"))
    )
    unconverged = histogram.groupBy("categoria").agg(
        F.lit(0).alias("passes"),
        F.expr("sum(n * x) / sum(n) AS mean"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )
    converged = []
    while not converged or not unconverged.isEmpty():
        clipped = checkpoint(_run_clipping_pass(histogram, unconverged, num_stddevs))
        converged.append(clipped.filter("is_settled"))
        unconverged = clipped.filter("NOT is_settled")

    category_thresholds = reduce(DataFrame.unionByName, converged).selectExpr(
        "categoria", "kept", "passes - 1 AS rounds", "threshold"
    )
    return (
        lookup_join(histogram, category_thresholds, ["categoria"], "inner")
        .groupBy(*category_thresholds.columns)
        .agg(
            F.sum("n").alias("sale_count"),
            F.expr(f"sum(IF(x > ln(threshold) + {_LOG_TOLERANCE}, n, 0)) AS alerts"),
        )
        .select("categoria", "sale_count", "kept", "rounds", "threshold", "alerts")
    )


def stratified_sample(
    purchases: DataFrame,
    threshold: float = HIGH_VALUE_THRESHOLD,
    one_in: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Sample `1 / one_in` of each category's high-value sales, rounded up, with sampling weights."""
    high_value = fill_missing_category(purchases).filter(
        F.col("valor_total") > threshold
    )
    eligible = deduplicate_sales(high_value, "categoria", "valor_total")
    strata = eligible.groupBy("categoria").agg(
        F.count("*").alias("stratum_size"),
        F.expr(f"(count(*) + {one_in - 1:d}) DIV {one_in:d} AS drawn"),
    )
    random_order = KeyOrder(["categoria"], ["ticket", "id_transacao"])
    with_sort_key = eligible.withColumn(
        "ticket", RandomDraws(seed, "id_transacao").bits("review")
    )
    ranked = random_order.scan(
        random_order.split(with_sort_key, ordered.sample_for_hot_keys(high_value)),
        ahead=ordered.count_before(),
    )
    return (
        lookup_join(ranked, strata, ["categoria"])
        .filter("ahead < drawn")
        .selectExpr(*eligible.columns, "stratum_size", "stratum_size / drawn AS weight")
    )


def _run_clipping_pass(
    histogram: DataFrame, bounds: DataFrame, num_stddevs: float
) -> DataFrame:
    """Narrow each category's bounds using the mean and standard deviation of values within them."""
    bounds = bounds.select("categoria", "passes", "mean", "low", "high")
    inliers = lookup_join(histogram, bounds, ["categoria"], "inner").filter(
        "x BETWEEN low AND high"
    )
    # Compute moments about the previous mean for numerical stability when the variance is small.
    moments = inliers.groupBy(*bounds.columns).agg(
        F.sum("n").alias("kept"),
        F.expr("sum(n * (x - mean)) / sum(n) AS drift"),
        F.expr("sum(n * (x - mean) * (x - mean)) / sum(n) AS square"),
        F.min("valor_total").alias("least"),
        F.max("valor_total").alias("most"),
    )
    margin = f"{num_stddevs:f} * sqrt(greatest(square - drift * drift, 0))"
    lower_bound = f"mean + drift - {margin} - {_LOG_TOLERANCE}"
    upper_bound = f"mean + drift + {margin} + {_LOG_TOLERANCE}"
    return moments.selectExpr(
        "categoria",
        "kept",
        "passes + 1 AS passes",
        "mean + drift AS mean",
        f"greatest(low, {lower_bound}) AS low",
        f"least(high, {upper_bound}) AS high",
        f"IF(least = most, most, exp(mean + drift + {margin})) AS threshold",
        f"least = most OR (ln(least) >= {lower_bound} AND ln(most) <= {upper_bound}) AS is_settled",
    )
