"""Unsupervised anomaly scoring for sales.

Uses the histogram-based outlier score (Goldstein and Dengel, 2012): a sale's score is the sum,
over a few features, of the log inverse relative frequency of its bin.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.learning.signals import log_ratio_band_sql
from tillstream.operators.joins import lookup_join

ANOMALY_FEATURES = {
    "time_of_day": "hour DIV 2",
    "amount_for_category": log_ratio_band_sql("ln(valor_total) - usual_log"),
    "amount_for_customer": "against_habit",
    # Subtract the account's expected sales count, so a shared guest account isn't always flagged.
    "burst_of_sales": "int(greatest(burst - coalesce(round(pow(2, pace) / 24), 0), 0))",
}


def score_anomalies(sales: DataFrame) -> DataFrame:
    """Return a non-negative `anomaly_score` and the top contributing feature per featurised sale.

    A null feature, such as a first-time customer's spending baseline, contributes 0.
    """
    category_means = sales.groupBy("categoria").agg(
        F.expr("round(avg(ln(valor_total)), 6) AS usual_log")
    )
    binned = lookup_join(sales, category_means, ["categoria"]).selectExpr(
        "id_transacao",
        *(f"'{name}/' || {sql} AS {name}" for name, sql in ANOMALY_FEATURES.items()),
    )
    histograms = (
        binned.unpivot([], list(ANOMALY_FEATURES), "aspect", "bin")
        .filter("bin IS NOT NULL")
        .groupBy("aspect", "bin")
        .count()
        .withColumn("commonest", F.max("count").over(Window.partitionBy("aspect")))
    )
    # There are fewer than 50 bins in total, so they fit in a single map.
    bin_scores = histograms.selectExpr(
        "map_from_entries(collect_list((bin, ln(commonest / count))))"
    )
    feature_scores = {
        name: f"coalesce(surprise[{name}], 0)" for name in ANOMALY_FEATURES
    }
    score_structs = ", ".join(
        f"({score} AS part, '{name}' AS aspect)"
        for name, score in feature_scores.items()
    )
    return binned.withColumn("surprise", bin_scores.scalar()).selectExpr(
        "id_transacao",
        f"round({' + '.join(feature_scores.values())}, 6) AS anomaly_score",
        f"IF(anomaly_score > 0, greatest({score_structs}).aspect, NULL) AS main_reason",
    )
