import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect,
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillstream.llm import jobs, quality
from tillstream.llm.quality_features import FEATURES, compute_text_features

HIGH_QUALITY_DOCS = [(100 + n, generate_text(n, 60 + n % 200)) for n in range(400)]
LOW_QUALITY_DOCS = [
    (900 + n, generate_text(n, 80).replace(" ", " ### " if n % 2 else "!! "))
    for n in range(100)
]


def make_trusted_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def test_computes_features_for_short_and_null_text():
    short_features, null_features = (
        dict(zip(FEATURES, row))
        for row in compute_text_features(pa.array(["Go go GO 42!", None]))
    )
    assert (
        short_features["capitals"],
        short_features["digits"],
        short_features["exclamations"],
    ) == (3 / 12, 2 / 12, 1 / 12)
    assert (
        short_features["repeated_words"],
        short_features["repeated_pairs"],
        short_features["stutter"],
    ) == (0.5, 0.25, 0.5)
    assert {name for name, value in null_features.items() if value} == {"brevity"}


def test_estimates_prior_from_bins_without_negatives():
    positives = np.array([0, 100, 400, 500])
    negatives = np.array([2500, 500, 0, 0])
    assert quality.estimate_prior(
        positives, 7 * positives + negatives
    ) == pytest.approx(0.7)


def test_negative_class_risk_stays_non_negative():
    # With pure noise and an overestimated prior, the unbiased risk would decrease without bound.
    features = np.insert(np.random.default_rng(0).random((300, 20)), 0, 1, axis=1)
    positives = features[:30]
    unlabelled = features[30:]
    weights = quality.fit_non_negative_pu(positives, unlabelled, 0.95)
    positive_loss, unlabelled_loss = (
        np.logaddexp(0, rows @ weights).mean() for rows in (positives, unlabelled)
    )
    assert unlabelled_loss - 0.95 * positive_loss > -0.01


def test_detects_low_quality_from_positive_labels_and_scores_edge_case_rows(spark):
    rows = HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + edge_case_rows()
    trusted_df = make_trusted_df(
        spark, [None, 100, 12345, *(doc_id for doc_id, _ in HIGH_QUALITY_DOCS[::2])]
    )
    scored = collect(
        quality.score_quality(make_documents_df(spark, rows), trusted_df, 300),
        "doc_id",
        "score",
    )
    assert Counter(doc_id for doc_id, _ in scored.elements()) == Counter(
        row[0] for row in rows
    )
    scores = dict(scored.keys())
    assert all(0 <= value <= 1 for value in scores.values())
    assert scores[1] == scores[2] and scores[9] == scores[None]
    assert (
        max(scores[n] for n, _ in LOW_QUALITY_DOCS)
        < quality.THRESHOLD
        <= min(scores[n] for n, _ in HIGH_QUALITY_DOCS)
    )


def test_keeps_all_rows_with_too_few_positives(spark):
    docs = make_documents_df(
        spark, LOW_QUALITY_DOCS + edge_case_rows(), (*CONFLICTING_COLUMNS, "score")
    )
    filtered_df = quality.drop_low_quality(docs, make_trusted_df(spark, [4, 6]))
    assert filtered_df.columns == docs.columns
    assert collect(filtered_df, "score") == Counter(
        {("score",): len(LOW_QUALITY_DOCS + edge_case_rows())}
    )


def test_handles_empty_input(spark):
    assert (
        quality.score_quality(
            make_documents_df(spark, []), make_trusted_df(spark, [])
        ).collect()
        == []
    )


def test_job_is_accurate_on_held_out_labels(spark, corpus):
    rows = jobs.quality_scores(spark, corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    training_ids = {
        row.doc_id for row in jobs.load_trusted_ids(spark, corpus).collect()
    }
    labels = dict(read_table_rows(corpus, "labels", "doc_id", "quality"))
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert training_ids.isdisjoint(row.doc_id for row in held_out_rows)
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )
