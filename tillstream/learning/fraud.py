"""A fraud scoring model trained on fraud review labels.

The model is a scorecard. Each value of each term has a weight of evidence, the log-likelihood
ratio of fraudulent to cleared sales, and a sale's weights are summed as in naive Bayes. Training
is a single count aggregation over the reviewed sales, so it needs neither iterations nor a seed,
and the same data gives the same model on any cluster.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.functions import money, times
from tillstream.learning.signals import SALE_FEATURES
from tillstream.operators import ordered
from tillstream.operators.ordered import KeyOrder
from tillstream.operators.sales import verdicts
from tillstream.sources.scratch import checkpoint

# A term is a single feature or a feature cross.
FEATURE_TERMS = (
    *SALE_FEATURES,
    "categoria",
    "burst, pace",
    "burst, amount_band",
    "hour DIV 3, amount_band DIV 3",
)
# Feature hashing keeps the model size fixed regardless of the number of categories.
NUM_HASH_BUCKETS = 2**12
# Pseudocount of reviews that shrinks each value's fraud rate towards the overall rate.
SMOOTHING = 8
# The terms are correlated, so their sum overstates the evidence. Halving it preserves the ranking.
DAMPING = 0.5

MODEL_SCHEMA = (
    "valid_from TIMESTAMP, frauds BIGINT, cleared BIGINT, weights ARRAY<DOUBLE>"
)

_FEATURE_BUCKET_EXPRS = [
    f"pmod(hash({index}, {term}), {NUM_HASH_BUCKETS})"
    for index, term in enumerate(FEATURE_TERMS)
]


def train(
    sales: DataFrame, reviews: DataFrame, cutoffs: Sequence[datetime | str]
) -> DataFrame:
    """Train one model per cutoff on the featurised sales and the reviews that precede it.

    Sales without a verdict are excluded as unlabelled, not treated as cleared. A cutoff without
    examples of both classes gets no model.
    """
    cutoff = F.explode(F.array(*map(times.literal, cutoffs)))
    prior_reviews = reviews.withColumn("valid_from", cutoff).filter(
        "revisado_em < valid_from"
    )
    # Bucket -1 counts every sale once. Rows with a null label pad the empty buckets.
    buckets_sql = f"explode(array(-1, {', '.join(_FEATURE_BUCKET_EXPRS)})) AS slot"
    all_buckets = sales.sparkSession.range(-1, NUM_HASH_BUCKETS, numPartitions=1).toDF(
        "slot"
    )
    counts = (
        sales.join(verdicts(prior_reviews, "valid_from"), "id_transacao")
        .filter("vendido_em < valid_from")
        .selectExpr("valid_from", "fraude", buckets_sql)
        .unionByName(
            all_buckets.withColumn("valid_from", cutoff), allowMissingColumns=True
        )
        .groupBy("valid_from", "slot")
        .agg(
            F.expr("count_if(fraude) AS frauds"),
            F.expr("count_if(NOT fraude) AS cleared"),
        )
        .groupBy("valid_from")
        .agg(F.expr("sort_array(collect_list((slot, frauds, cleared))) AS slots"))
        .selectExpr("*", "slots[0].frauds AS frauds", "slots[0].cleared AS cleared")
        .filter("frauds > 0 AND cleared > 0")
    )

    def log_likelihood_sql(label: str) -> str:
        return f"ln(own.{label} / {label} + {SMOOTHING} / (frauds + cleared))"

    weight = f"{log_likelihood_sql('frauds')} - {log_likelihood_sql('cleared')}"
    weights = (
        f"transform(slice(slots, 2, {NUM_HASH_BUCKETS}), own -> {weight}) AS weights"
    )
    return counts.selectExpr("valid_from", "frauds", "cleared", weights)


def get_version_start_times(models: DataFrame) -> list[int]:
    """Return the start times of versions 1, 2, ... in epoch microseconds, one per trained model."""
    return sorted(
        start for (start,) in models.select(F.unix_micros("valid_from")).collect()
    )


def score(
    sales: DataFrame, models: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Add the `model_version` valid at the time of sale, and its `score`, to featurised sales.

    Scores range from 0 to 1. Sales that predate the first model or have no timestamp fall back to
    version 0, which scores 1 above the threshold and 0 otherwise.
    """
    start_times = F.lit(get_version_start_times(models)).cast("array<bigint>")
    starts_as_of_sale = F.filter(
        start_times, lambda start: start <= F.unix_micros("vendido_em")
    )
    sales = sales.withColumn("model_version", F.size(starts_as_of_sale))
    # Send tasks only the versions these sales need; one or two for a streaming micro-batch.
    used_versions = [
        version
        for (version,) in sales.select("model_version").distinct().collect()
        if version
    ]
    versioned_models = models.withColumn(
        "version", F.array_position(start_times, F.unix_micros("valid_from"))
    )
    models_by_version = versioned_models.filter(
        F.col("version").isin(used_versions)
    ).selectExpr(
        "map_from_entries(collect_list((int(version), (frauds, cleared, weights))))"
    )
    model = "_models[model_version]"
    evidence = " + ".join(
        f"{model}.weights[{bucket}]" for bucket in _FEATURE_BUCKET_EXPRS
    )
    odds_against = f"{model}.cleared / {model}.frauds * exp(-{DAMPING}D * ({evidence}))"
    probability = F.when(
        F.expr("model_version > 0"), F.expr(f"1 / (1 + {odds_against})")
    )
    return (
        sales.withColumn("_models", models_by_version.scalar())
        .withColumn(
            "score",
            probability.otherwise(money.exceeds("valor_total", threshold).cast("int")),
        )
        .drop("_models")
    )


def evaluate_roc_auc(
    scored: DataFrame, reviews: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute ROC AUC for the model score, the amount alone and the fixed threshold.

    AUC is the fraction of (fraudulent, cleared) pairs that a scorer ranks correctly, with ties
    counting half. It is computed from a cumulative count over the distinct scores.
    """
    labelled = scored.join(verdicts(reviews), "id_transacao").select(
        "fraude",
        F.col("score").alias("model"),
        F.expr("coalesce(valor_total, 0) AS amount"),
        money.exceeds("valor_total", threshold).cast("double").alias("fixed_threshold"),
    )
    counts_by_score = checkpoint(
        labelled.unpivot("fraude", None, "scorer", "value")
        .groupBy("scorer", "value")
        .agg(
            F.expr("count_if(fraude) AS frauds"),
            F.expr("count_if(NOT fraude) AS cleared"),
        )
    )
    score_order = KeyOrder(["scorer"], ["value"])
    cumulative_counts = score_order.scan(
        score_order.split(counts_by_score), below=ordered.sum_before("cleared")
    )
    concordant_pairs = "sum(frauds * (below + cleared / 2))"
    return cumulative_counts.groupBy("scorer").agg(
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(frauds)) * sum(cleared)) AS roc_auc"
        ),
        F.sum("frauds").alias("frauds"),
        F.sum("cleared").alias("cleared"),
    )
