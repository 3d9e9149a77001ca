"""A text quality classifier trained with positive-unlabelled (PU) learning.

Web text is a mixture of high-quality (positive) and low-quality (negative) documents. If a fraction
`prior` is positive, the loss on the negatives is the loss on all text minus `prior` times the loss
on the positives, so no negative labels are needed. A flexible model can overfit by driving that
estimate below zero; the non-negative risk estimator prevents this (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The class prior is estimated from the top of a positive-versus-unlabelled ranking, where nearly all
documents are positive (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021), using
counts over the whole corpus. The weights are fitted on a bounded sample.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_results,
    restore_columns,
    select_keyed_texts,
)
from tillstream.llm.quality_features import FEATURES, compute_text_features
from tillstream.llm.runtime import keep, map_batches, staging
from tillstream.operators.joins import lookup_join

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3
# The minimum number of trusted documents needed to estimate their feature distribution.
MIN_POSITIVES = 20

# Each feature is centred on the positives' median and scaled by their spread, then encoded as
# piecewise-linear ramps between consecutive knots, on both sides of the median.
_DISTANCE_KNOTS = np.array([1.0, 2.0, 4.0, 8.0])
_MIN_SCALE = 0.03
_STEPS, _LEARNING_RATE = 300, 0.2
# L2 regularisation strength. Divided by the number of positives, so it only matters if few exist.
_WEIGHT_DECAY = 0.1
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An additive logistic model over `FEATURES`, with the class prior that it assumes."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept followed by the ramps of each feature."""
        scaled = (np.sqrt(features) - self.centre) / self.spread
        two_sided = np.stack([scaled, -scaled], axis=2)[..., None]
        ramps = np.clip(
            (two_sided - _DISTANCE_KNOTS[:-1]) / np.diff(_DISTANCE_KNOTS), 0, 1
        )
        return np.insert(ramps.reshape(len(features), -1), 0, 1, axis=1).astype(
            np.float32
        )

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of high quality for each row of features."""
        return _sigmoid((self.expand(features) * self.weights).sum(axis=1))


def score_quality(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Add a `score` from 0 to 1: the probability that a text matches the trusted ones in quality.

    `trusted` holds the `doc_id` of known high-quality documents; all of `docs` is the unlabelled
    set. At most `sample_rows` of each are used to fit the weights. A score depends only on the
    full text, so identical texts and duplicate rows get the same score.

    Null text is scored as empty text. A null id is never trusted. With fewer than `MIN_POSITIVES`
    trusted documents, every score is 0.5. Other columns pass through, except an existing `score`
    column. Empty input produces empty output.
    """
    return restore_columns(
        _train_and_score(docs, trusted, sample_rows), score=F.col("score")
    )


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = THRESHOLD,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return, unchanged, the rows whose `score_quality` score is at least `threshold`."""
    return restore_columns(
        _train_and_score(docs, trusted, sample_rows).filter(F.col("score") >= threshold)
    )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return `DOC_KEY_COLUMNS` and `FEATURES` for every row."""
    return map_batches(
        select_keyed_texts(docs),
        lambda batch: (
            batch["id"],
            batch["tag"],
            *compute_text_features(batch["text"]).T.copy(),
        ),
        ", ".join(["id long, tag long", *(f"{name} double" for name in FEATURES)]),
    )


def train(
    features: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Estimate the prior and fit a non-negative PU model on stored `extract_features` output."""
    trusted_ids = trusted.select(F.col("doc_id").cast("long").alias("id"))
    with staging(features.sparkSession) as stage:
        tables = (
            stage(lookup_join(features, trusted_ids, ["id"], "left_semi")),
            features,
        )
        samples = [_sample(table, sample_rows) for table in tables]
        if samples[0].num_rows < MIN_POSITIVES:
            return QualityModel(np.zeros(1), np.ones(1), np.zeros(1), prior=0.5)
        p10, median, p90 = np.quantile(
            np.sqrt(_to_feature_matrix(samples[0])), [0.1, 0.5, 0.9], axis=0
        )
        model = QualityModel(
            median, np.maximum((p90 - p10) / 2, _MIN_SCALE), np.zeros(1), 0.5
        )
        inputs = [model.expand(_to_feature_matrix(sample)) for sample in samples]

        # A ranker overrates its training positives, so score each fold with one fit on the other.
        rankers = []
        for fold in (0, 1):
            train_inputs = (
                matrix[_assign_folds(sample) != fold]
                for matrix, sample in zip(inputs, samples)
            )
            rankers.append(replace(model, weights=_fit_ranker(*train_inputs)))
        fold_histograms = zip(
            *(_compute_score_histograms(table, rankers) for table in tables)
        )
        prior = float(
            np.mean(
                [
                    estimate_prior(*counts)
                    for counts in fold_histograms
                    if counts[0].any()
                ]
            )
        )
    return replace(model, weights=fit_non_negative_pu(*inputs, prior), prior=prior)


def apply_model(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return `DOC_KEY_COLUMNS` and `score` for each `extract_features` row, from any corpus."""
    return map_batches(
        features,
        lambda batch: (
            batch["id"],
            batch["tag"],
            model.score(_to_feature_matrix(batch)),
        ),
        "id long, tag long, score double",
    )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the class prior from positive and unlabelled histograms in ascending score order.

    Above any threshold, the ratio of the unlabelled fraction to the positive fraction is at least
    the prior, with equality when no negatives score that high. The threshold that minimises the
    upper confidence bound is used.
    """
    tail_fractions = [
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    ]
    positive_tail, unlabelled_tail = (
        fractions[tail_fractions[0] > 0] for fractions in tail_fractions
    )
    margin = sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_idx = np.argmin((unlabelled_tail + margin) / positive_tail)
    return min(float(unlabelled_tail[best_idx] / positive_tail[best_idx]), 1.0)


def fit_non_negative_pu(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise prior * positive risk + max(0, estimated negative risk)."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_grad = _weighted_mean(
            _sigmoid(unlabelled_logits), unlabelled
        ) - prior * _weighted_mean(_sigmoid(positive_logits), positives)
        positive_grad = -prior * _weighted_mean(_sigmoid(-positive_logits), positives)
        return positive_grad + negative_grad if negative_risk >= 0 else -negative_grad

    return _optimise_adam(gradient, *positives.shape)


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. False for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _train_and_score(
    docs: DataFrame, trusted: DataFrame, sample_rows: int
) -> DataFrame:
    with staging(docs.sparkSession) as stage:
        features = stage(extract_features(docs).dropDuplicates(DOC_KEY_COLUMNS))
        scores = keep(apply_model(features, train(features, trusted, sample_rows)))
    return join_results(docs, scores)


def _sample(features: DataFrame, max_rows: int) -> pa.Table:
    """Sample the rows with the smallest key hashes, prefiltering so that tasks emit few rows."""
    hash_fraction = F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(2**52)) / 2**52
    candidates = features.filter(
        hash_fraction < 2 * max_rows / max(features.count(), 1)
    )
    return candidates.orderBy(hash_fraction).limit(max_rows).toArrow()


def _to_feature_matrix(rows) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in FEATURES])


def _assign_folds(rows) -> np.ndarray:
    return rows["tag"].to_numpy() % 2


def _compute_score_histograms(
    features: DataFrame, rankers: list[QualityModel]
) -> np.ndarray:
    """Return a score histogram for each of the two folds, using that fold's ranker."""

    def bin_scores(batch):
        folds = _assign_folds(batch)
        matrix = _to_feature_matrix(batch)
        scores = np.choose(folds, [ranker.score(matrix) for ranker in rankers])
        return folds, (scores * _SCORE_BINS).astype(np.int64)

    binned = map_batches(features, bin_scores, "half long, bin long")
    counts = np.zeros((2, _SCORE_BINS + 1))
    for fold, score_bin, count in binned.groupBy("half", "bin").count().collect():
        counts[fold, score_bin] = count
    return counts


def _fit_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a standard logistic regression of positives against unlabelled text."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        negative_grad = _weighted_mean(_sigmoid(unlabelled @ weights), unlabelled)
        return negative_grad - _weighted_mean(
            _sigmoid(-(positives @ weights)), positives
        )

    return _optimise_adam(gradient, *positives.shape)


def _optimise_adam(
    gradient: Callable[[np.ndarray], np.ndarray], num_positives: int, num_weights: int
) -> np.ndarray:
    """Run Adam with weight decay, constraining all weights but the intercept to be non-positive.

    The constraint ensures that deviating from the positives can only lower a score.
    """
    weights, first_moment, second_moment = np.zeros((3, num_weights), np.float32)
    for step in range(1, _STEPS + 1):
        grad = gradient(weights)
        grad[1:] += _WEIGHT_DECAY / max(num_positives, 1) * weights[1:]
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4
        weights -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (1 - 0.9**step)
            / scale
        )
        weights[1:] = np.minimum(weights[1:], 0)
    return weights.astype(np.float64)


def _weighted_mean(row_weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return row_weights @ rows / max(len(rows), 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
