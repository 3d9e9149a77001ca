"""Jobs that detect fraud patterns missed by a single amount threshold."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.defaults import SEED, HIGH_VALUE_THRESHOLD
from tillstream.operators import activity, graphs, thresholds
from tillstream.sources.tables import read_table
from tillstream.sources.topic import sales_topic
from tillstream.workspace import Workspace


def purchase_velocity(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute rolling 10-minute and 24-hour customer activity metrics for each sale."""
    return activity.compute_velocity(read_table(spark, data_dir, "compras"), threshold)


def split_purchases(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    gap_seconds: int = 600,
) -> DataFrame:
    """Find sequences of purchases that exceed the alert threshold in total but not individually."""
    return activity.split_purchases(
        read_table(spark, data_dir, "compras"), threshold, gap_seconds
    )


def double_charges(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = 60
) -> DataFrame:
    """Find likely duplicate charges with different IDs, which deduplication by ID misses."""
    return activity.double_charges(read_table(spark, data_dir, "compras"), gap_seconds)


def customer_amount_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Flag sales far above the customer's historical average, whether or not they are high-value."""
    return activity.find_amount_outliers(
        read_table(spark, data_dir, "compras"), threshold
    )


def alert_threshold_sweep(
    spark: SparkSession, data_dir: str, *, step: int = 100, top: int = 8_000
) -> DataFrame:
    """Backtest thresholds against review verdicts, reporting alert volume and fraud detected."""
    purchases = read_table(spark, data_dir, "compras")
    return thresholds.sweep_thresholds(
        purchases, read_table(spark, data_dir, "revisoes"), step, top
    )


def adaptive_thresholds(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Estimate an alert threshold for each category by sigma-clipping its log amounts."""
    return thresholds.estimate_by_sigma_clipping(
        read_table(spark, data_dir, "compras"), deviations
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = HIGH_VALUE_THRESHOLD,
    one_in: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Write a seeded sample of high-value sales, stratified by category, as the review queue."""
    purchases = read_table(spark, data_dir, "compras")
    sample = thresholds.stratified_sample(purchases, threshold, one_in, seed)
    return Workspace(spark, out_dir).save("review_queue", sample)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components based on shared transactions."""
    return graphs.linked_accounts(sales_topic(spark, data_dir).read())


def fraud_ring_distance(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute hop distances from confirmed fraud via identical same-minute high-value purchases."""
    purchases = read_table(spark, data_dir, "compras")
    return graphs.compute_fraud_distances(
        purchases, read_table(spark, data_dir, "revisoes"), threshold
    )
