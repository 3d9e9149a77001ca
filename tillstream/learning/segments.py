"""K-means customer segmentation on purchase frequency, mean amount and high-value share."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.defaults import SEED, HIGH_VALUE_THRESHOLD
from tillstream.functions import money
from tillstream.operators.sales import deduplicate_sales
from tillstream.sources.scratch import checkpoint

SEGMENT_FEATURES = {
    "log_sale_count": "ln(sale_count)",
    "log_mean_amount": "ln(mean_amount)",
    "high_share": "high_share",
}
CUSTOMERS_PER_TASK = 200_000
MIN_TASKS = 8


def build_customer_profiles(
    purchases: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the sale count, mean amount and share of high-value sales per paying customer."""
    paid_sales = purchases.filter("id_cliente IS NOT NULL AND valor_total > 0")
    return (
        deduplicate_sales(paid_sales, "id_cliente", "valor_total")
        .groupBy("id_cliente")
        .agg(
            F.count("*").alias("sale_count"),
            (
                F.sum(money.round_to_cents("valor_total")).cast("double") / F.count("*")
            ).alias("mean_amount"),
            F.avg(money.exceeds("valor_total", threshold).cast("int")).alias(
                "high_share"
            ),
        )
    )


def assign(profiles: DataFrame, num_segments: int = 5, seed: int = SEED) -> DataFrame:
    """Cluster customer profiles with k-means and add a zero-based `segment` column."""
    profiles = checkpoint(profiles)
    # Round away floating-point differences caused by the order of partial aggregation.
    stat_exprs = [
        f"(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
        for expr in SEGMENT_FEATURES.values()
    ]
    count, *feature_stats = profiles.selectExpr("count(*)", *stat_exprs).first()
    if not count:
        return profiles.withColumn("segment", F.lit(0))
    standardised = [
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(
            SEGMENT_FEATURES.values(), feature_stats, strict=True
        )
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(standardised))
    )
    # Initial centroids depend on partitioning and row order, so derive both from the data.
    num_partitions = max(math.ceil(count / CUSTOMERS_PER_TASK), MIN_TASKS)
    partitioned_df = features_df.repartition(num_partitions, "id_cliente")
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-2, predictionCol="segment"
    )
    model = k_means.fit(partitioned_df.sortWithinPartitions("id_cliente"))
    return model.transform(features_df).drop("features")


def compute_centroids(segmented_profiles: DataFrame) -> DataFrame:
    """Return each segment's size and unstandardised feature means."""
    means = (
        F.expr(f"avg({expr}) AS {name}") for name, expr in SEGMENT_FEATURES.items()
    )
    return segmented_profiles.groupBy("segment").agg(
        F.count("*").alias("customers"), *means
    )
