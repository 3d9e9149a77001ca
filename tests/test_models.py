"""Evaluate the ML jobs on held-out data and check them for data leakage."""

import numpy as np
import pytest

from tests.support import assert_same_rows, append_table_file, run_sql, collect_tuples
from tillstream.learning import forecast, signals
from tillstream.plans import models
from tillstream.plans.shared_sql import SALES_CTE, VERDICTS_CTE
from tillstream.sources import store
from tillstream.sources.tables import read_table
from tillstream.streaming.scoring import FraudScorer
from tillstream.workspace import Workspace

CUTOFF = "TIMESTAMPTZ '2025-03-31 00:00:00+00'"


def load_labelled_sales(data_dir):
    sql = f"""WITH {SALES_CTE}, {VERDICTS_CTE}
        SELECT *, coalesce(vendido_em >= {CUTOFF}, false) AS held_out
        FROM sales LEFT JOIN verdicts USING (id_transacao)"""
    return run_sql(data_dir, sql).to_pandas()


def roc_auc(pdf, score_column):
    pdf = pdf[pdf.fraude.notna()]
    is_fraud = pdf.fraude.astype(bool)
    fraud_count = is_fraud.sum()
    ranks = pdf[score_column].fillna(0).rank()
    return (ranks[is_fraud].mean() - (fraud_count + 1) / 2) / (len(pdf) - fraud_count)


def write_modified_dataset(
    data_dir, folder, compras="FROM compras", revisoes="FROM revisoes"
):
    append_table_file(folder, "compras", collect_tuples(run_sql(data_dir, compras)))
    return append_table_file(
        folder, "revisoes", collect_tuples(run_sql(data_dir, revisoes))
    )


def test_fraud_model_beats_amount_baseline_and_reports_correct_auc(spark, shop, out):
    sales_pdf = load_labelled_sales(shop)
    scores_pdf = models.fraud_score_model(spark, shop, out).toPandas()
    assert sorted(scores_pdf.id_transacao) == sorted(
        sales_pdf.id_transacao[sales_pdf.held_out]
    )
    assert scores_pdf.score.between(0, 1).all()
    scored_pdf = sales_pdf.merge(scores_pdf).assign(
        rule=lambda pdf: pdf.valor_total > 500
    )
    score_columns = {
        "model": "score",
        "amount": "valor_total",
        "fixed_threshold": "rule",
    }
    auc_by_scorer = {
        scorer: roc_auc(scored_pdf, column) for scorer, column in score_columns.items()
    }
    assert auc_by_scorer["model"] > max(0.85, auc_by_scorer["amount"])
    metrics_df = store.load(spark, f"{out}/model_quality").select("scorer", "roc_auc")
    assert dict(collect_tuples(metrics_df)) == pytest.approx(auc_by_scorer)


def test_fraud_scores_ignore_future_sales_and_reviews(spark, shop, tmp_path):
    truncated_dir = write_modified_dataset(
        shop,
        tmp_path,
        compras=f"FROM compras WHERE vendido_em < {CUTOFF} + INTERVAL 2 DAYS ORDER BY valor_total",
        revisoes=f"FROM revisoes WHERE revisado_em < {CUTOFF}",
    )
    early_scores = dict(collect_tuples(models.fraud_score_model(spark, truncated_dir)))
    assert (
        early_scores
        and early_scores.items()
        <= dict(collect_tuples(models.fraud_score_model(spark, shop))).items()
    )


@pytest.mark.usefixtures("split_hot_keys")
def test_incremental_features_match_full_recompute(spark, messy_shop):
    purchases_df = read_table(spark, messy_shop, "compras")
    is_new = "date(vendido_em) <=> DATE '2025-03-11'"
    new_df = purchases_df.where(is_new)
    history_df = purchases_df.where(f"NOT ({is_new})").distinct()
    expected = collect_tuples(signals.compute_features(purchases_df).where(is_new))
    assert len(expected) > 20
    assert_same_rows(signals.compute_features(new_df, history_df), expected)


def test_retraining_preserves_model_versions_and_scores_across_restart(
    spark, shop, tmp_path, out
):
    def run_retraining(comparison_op):
        data_dir = write_modified_dataset(
            shop,
            tmp_path,
            compras=f"FROM compras WHERE coalesce(vendido_em {comparison_op} '2025-03-19', true)",
            revisoes=f"FROM revisoes WHERE revisado_em {comparison_op} '2025-03-19'",
        )
        scores_pdf = models.stream_fraud_retraining(spark, data_dir, out).toPandas()
        models_df = (
            FraudScorer(Workspace(spark, out)).models.read().orderBy("valid_from")
        )
        versions_pdf = models_df.selectExpr(
            "valid_from", "xxhash64(weights) AS weights"
        ).toPandas()
        return scores_pdf, versions_pdf.assign(model_version=versions_pdf.index + 1)

    (early_scores_pdf, early_versions_pdf), (scores_pdf, versions_pdf) = run_retraining(
        "<"
    ), run_retraining(">=")
    assert (
        0
        < len(early_versions_pdf)
        == len(early_versions_pdf.merge(versions_pdf))
        < len(versions_pdf)
    )
    assert len(early_scores_pdf.merge(scores_pdf)) == len(early_scores_pdf)
    sales_pdf = load_labelled_sales(shop)
    assert sorted(scores_pdf.id_transacao) == sorted(sales_pdf.id_transacao)
    versioned_scores_pdf = scores_pdf.merge(versions_pdf)
    assert (versioned_scores_pdf.valid_from <= versioned_scores_pdf.vendido_em).all()
    assert (
        roc_auc(versioned_scores_pdf.merge(sales_pdf, on="id_transacao"), "score")
        > 0.85
    )


def test_anomaly_scores_detect_fraud_without_labels(spark, shop):
    sales_pdf = load_labelled_sales(shop)
    scores_pdf = models.unlabelled_anomaly_scores(spark, shop).toPandas()
    assert sorted(scores_pdf.id_transacao) == sorted(sales_pdf.id_transacao)
    assert (scores_pdf.anomaly_score >= 0).all()
    scored_pdf = sales_pdf.merge(scores_pdf)
    assert roc_auc(scored_pdf, "anomaly_score") > 0.75
    assert roc_auc(scored_pdf[scored_pdf.valor_total <= 500], "anomaly_score") > 0.75


def test_imputation_beats_majority_class_baseline(spark, shop, out):
    sales_pdf = load_labelled_sales(shop)
    predictions_pdf = models.category_imputation(spark, shop, out).toPandas()
    inference_pdf = sales_pdf[sales_pdf.held_out | sales_pdf.categoria.isna()]
    assert sorted(predictions_pdf.id_transacao) == sorted(inference_pdf.id_transacao)
    train_labels = sales_pdf[
        ~sales_pdf.held_out & sales_pdf.vendido_em.notna()
    ].categoria.dropna()
    assert predictions_pdf.predicted.isin(train_labels).all()
    holdout_pdf = inference_pdf.merge(
        predictions_pdf[predictions_pdf.subset == "holdout"]
    )
    assert len(holdout_pdf) == inference_pdf.categoria.count()
    accuracy = (holdout_pdf.predicted == holdout_pdf.categoria).mean()
    baseline = (holdout_pdf.categoria == train_labels.mode()[0]).mean()
    assert accuracy > baseline + 0.2
    metrics_df = store.load(spark, f"{out}/category_accuracy")
    assert_same_rows(metrics_df, [(len(holdout_pdf), float(accuracy), float(baseline))])


def test_imputation_does_not_leak_holdout_labels(spark, messy_shop, tmp_path):
    mask_expr = (
        f"IF(vendido_em >= {CUTOFF}, categoria || ' hidden', categoria) AS categoria"
    )
    masked_dir = write_modified_dataset(
        messy_shop, tmp_path, compras=f"SELECT * REPLACE ({mask_expr}) FROM compras"
    )
    predictions = collect_tuples(models.category_imputation(spark, messy_shop))
    assert all(predicted is not None for _, _, predicted in predictions)
    assert_same_rows(models.category_imputation(spark, masked_dir), predictions)


@pytest.mark.parametrize(("data", "ratio"), [("shop", 1), ("large_shop", 0.8)])
def test_forecast_beats_mean_baseline(spark, request, data, ratio):
    forecast_pdf = models.revenue_forecast(
        spark, request.getfixturevalue(data)
    ).toPandas()
    actual = forecast_pdf.actual.astype(float)
    assert (forecast_pdf.forecast - actual).abs().sum() < ratio * (
        forecast_pdf.baseline - actual
    ).abs().sum()


@pytest.mark.parametrize("data", ["shop", "messy_shop"])
def test_forecast_reports_exact_actuals_and_baseline_without_leakage(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    expected_sql = f"""WITH {SALES_CTE}
        SELECT filed, {CUTOFF}::DATE + n::INT AS d, sum(IF(vendido_em::DATE = d, cents, 0)),
            sum(IF({CUTOFF}::DATE - vendido_em::DATE BETWEEN 1 AND 28, cents, 0))::DOUBLE / 28
        FROM sales, range(7) days(n) GROUP BY 1, 2 HAVING min(vendido_em) < {CUTOFF}"""
    forecast_df = models.revenue_forecast(spark, data_dir)
    assert_same_rows(forecast_df.drop("forecast"), run_sql(data_dir, expected_sql))
    assert all(0 <= row.forecast < float("inf") for row in forecast_df.collect())
    truncated_dir = write_modified_dataset(
        data_dir, tmp_path, compras=f"FROM compras WHERE vendido_em < {CUTOFF}"
    )
    assert_same_rows(
        models.revenue_forecast(spark, truncated_dir).drop("actual"),
        forecast_df.drop("actual"),
    )


def test_forecast_ignores_single_day_spike():
    weekly_pattern = [100, 110, 100, 90, 80, 50, 40]
    daily_counts = weekly_pattern * 4
    daily_counts[11] = 900
    assert forecast.forecast_sale_counts(daily_counts)[-7:] == weekly_pattern


def test_customer_segments_are_compact_and_deterministic(spark, shop, tmp_path, out):
    segments_df = models.customer_segments(spark, shop, out)
    profiles_sql = f"""WITH {SALES_CTE}
        SELECT id_cliente, count(*), avg(valor_total), avg((valor_total > 500)::INT)
        FROM sales WHERE id_cliente IS NOT NULL AND valor_total > 0 GROUP BY 1"""
    assert_same_rows(segments_df.drop("segment"), run_sql(shop, profiles_sql))

    segments_pdf = segments_df.toPandas()
    features = np.column_stack(
        [
            np.log(segments_pdf.sale_count),
            np.log(segments_pdf.mean_amount),
            segments_pdf.high_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.98
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() < 0.4 * (
        features**2
    ).sum()

    sizes_df = store.load(spark, f"{out}/segment_centres").select(
        "segment", "customers"
    )
    assert (
        dict(collect_tuples(sizes_df)) == segments_pdf.segment.value_counts().to_dict()
    )
    reordered_dir = write_modified_dataset(
        shop, tmp_path / "data", compras="FROM compras ORDER BY valor_total"
    )
    assert_same_rows(models.customer_segments(spark, reordered_dir), segments_df)


@pytest.mark.usefixtures("one_file_per_batch", "split_hot_keys")
@pytest.mark.parametrize(
    ("job", "column"),
    [
        (models.fraud_score_model, "score"),
        (models.stream_fraud_retraining, "score"),
        (models.unlabelled_anomaly_scores, "anomaly_score"),
        (models.customer_segments, "segment"),
    ],
)
def test_dirty_data_yields_one_finite_prediction_per_key(
    spark, messy_shop, job, column
):
    predictions_pdf = job(spark, messy_shop).toPandas()
    assert len(predictions_pdf) and predictions_pdf.iloc[:, 0].is_unique
    assert np.isfinite(predictions_pdf[column]).all()
