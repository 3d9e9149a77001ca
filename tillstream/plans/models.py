"""Machine learning jobs: fraud scoring, category imputation, forecasting and segmentation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import SEED, HIGH_VALUE_THRESHOLD, TRAINING_CUTOFF
from tillstream.functions import times
from tillstream.learning import (
    anomalies,
    forecast,
    fraud,
    imputation,
    segments,
    signals,
)
from tillstream.sources.scratch import checkpoint, stage
from tillstream.sources.tables import read_table, stream_table
from tillstream.streaming.scoring import RETRAIN_SECONDS, FraudScorer
from tillstream.workspace import Workspace


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime | str = TRAINING_CUTOFF,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Train a fraud model on review labels before `cutoff` and score sales at or after it.

    Saves the model and its holdout ROC AUC, with the fixed threshold as a baseline.
    """
    workspace = Workspace(spark, out_dir)
    reviews = read_table(spark, data_dir, "revisoes")
    features = stage(signals.compute_features(read_table(spark, data_dir, "compras")))
    model = workspace.save("fraud_model", fraud.train(features, reviews, [cutoff]))
    holdout = features.filter(F.col("vendido_em") >= times.literal(cutoff))
    scored = fraud.score(holdout, model, threshold)
    workspace.save("model_quality", fraud.evaluate_roc_auc(scored, reviews, threshold))
    return scored.select("id_transacao", "score")


def stream_fraud_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain_seconds: int = RETRAIN_SECONDS,
    threshold: float = HIGH_VALUE_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Score the sales stream, training a new model version on each week's review labels."""
    scorer = FraudScorer(Workspace(spark, out_dir), retrain_seconds, threshold)
    purchases = stream_table(spark, data_dir, "compras")
    reviews = stream_table(spark, data_dir, "revisoes")
    return scorer.follow(purchases, reviews, every).final()


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each sale to detect unknown fraud patterns."""
    return anomalies.score_anomalies(
        stage(signals.compute_features(read_table(spark, data_dir, "compras")))
    )


def category_imputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime | str = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict categories for uncategorised sales and for the holdout set starting at `cutoff`.

    Saves the model and its holdout accuracy, with the most frequent category as a baseline.
    """
    workspace = Workspace(spark, out_dir)
    purchases = read_table(spark, data_dir, "compras")
    before_cutoff = F.col("vendido_em") < times.literal(cutoff)
    subset = F.when(F.isnull("categoria"), "unknown").when(before_cutoff, "training")
    sales = stage(
        purchases.distinct().withColumn(
            "subset", subset.when(~before_cutoff, "holdout")
        )
    )
    trained_model = imputation.train(sales.filter("subset = 'training'"))
    model = imputation.CategoryModel(
        workspace.save("category_model/habits", trained_model.habits),
        workspace.save("category_model/prices", trained_model.prices),
    )
    predictions = checkpoint(
        imputation.predict(model, sales.filter("subset != 'training'"))
    )
    workspace.save(
        "category_accuracy", imputation.evaluate_accuracy(model, predictions)
    )
    return predictions.select("id_transacao", "subset", "predicted")


def revenue_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: datetime | str = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast daily revenue per category for the week starting at `cutoff`."""
    return forecast.forecast_week(read_table(spark, data_dir, "compras"), cutoff)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = 5,
    threshold: float = HIGH_VALUE_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers by frequency, spend and alerts, and save segment centroids and sizes."""
    profiles = segments.build_customer_profiles(
        read_table(spark, data_dir, "compras"), threshold
    )
    assignments = segments.assign(profiles, count, seed)
    Workspace(spark, out_dir).save(
        "segment_centres", segments.compute_centroids(assignments)
    )
    return assignments
