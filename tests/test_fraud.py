import math
import random

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_input_df,
    run_sql,
    collect_tuples,
)
from tillstream.operators import activity, graphs, thresholds
from tillstream.plans import fraud as jobs
from tillstream.sources.tables import read_table

HIGH_VALUE_SALES_SQL = """SELECT DISTINCT * REPLACE (coalesce(categoria, 'Desconhecida') AS categoria)
    FROM compras WHERE valor_total > 500"""


def make_purchases_df(spark, amounts):
    return make_input_df(
        spark,
        "compras",
        [(f"t{n}", 1, x, "c", timestamp_at(n)) for n, x in enumerate(amounts)],
    )


def test_shuffled_chain_and_star_form_two_connected_components(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(2_000, leaf) for leaf in range(1_000, 1_200)]
    components_df = graphs.find_connected_components(
        spark.createDataFrame(edges, "node INT, parent INT")
    )
    expected = [(node, 0) for node in range(1, 300)]
    assert_same_rows(
        components_df,
        expected + [(node, 1_000) for node in [*range(1_001, 1_200), 2_000]],
    )


def test_finds_nearest_source_and_breaks_ties_by_lowest_id(spark):
    groups = {"a": [9, 5], "b": [5, 6], "c": [6, 7], "d": [7, 1], "e": [20, 21]}
    memberships = [(node, group) for group, nodes in groups.items() for node in nodes]
    nearest_df = graphs.find_nearest_sources(
        spark.createDataFrame(memberships, "node INT, circle STRING"),
        spark.createDataFrame([(1,), (9,), (30,)], "node INT"),
    )
    assert_same_rows(
        nearest_df, [(1, 0, 1), (9, 0, 9), (30, 0, 30), (5, 1, 9), (7, 1, 1), (6, 2, 1)]
    )


@pytest.mark.parametrize(
    ("amounts", "kept", "passes", "threshold", "alerts"),
    [
        ([10.1] * 7, 7, 0, 10.1, 0),
        # A single outlier has a z-score of exactly 3 among ten values, and above 3 among eleven.
        ([10.1] * 9 + [77.7], 10, 0, pytest.approx(77.7), 0),
        ([10.1] * 10 + [77.7], 10, 1, 10.1, 1),
        ([9_999.99] * 10 + [10_000.0] + [0.01], 10, 2, 9_999.99, 1),
    ],
)
def test_sigma_clipping_boundary_cases(spark, amounts, kept, passes, threshold, alerts):
    thresholds_df = thresholds.estimate_by_sigma_clipping(
        make_purchases_df(spark, amounts)
    )
    assert collect_tuples(thresholds_df) == [
        ("c", len(amounts), kept, passes, threshold, alerts)
    ]


@pytest.mark.parametrize(
    ("amounts", "flagged"),
    [
        ([0.1] * 6 + [900.0], 0),
        ([8.0, 8.0, 10.0, 12.0, 12.0, 16.0], 0),
        ([8.0, 8.0, 10.0, 12.0, 12.0, 16.01], 1),
        ([1e9 + 0.01, 1e9 + 0.02] * 3 + [1e9 + 0.1], 1),
    ],
)
def test_outliers_require_nonzero_historical_variance_and_z_score_above_three(
    spark, amounts, flagged
):
    assert (
        activity.find_amount_outliers(make_purchases_df(spark, amounts)).count()
        == flagged
    )


@pytest.mark.parametrize("data", ["large_shop", "messy_shop"])
def test_review_sample_is_unbiased_five_percent_per_category(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sample_pdf = jobs.review_sample(spark, data_dir).toPandas()
    eligible_pdf = run_sql(data_dir, HIGH_VALUE_SALES_SQL).to_pandas()
    assert (
        len(sample_pdf.merge(eligible_pdf))
        == len(sample_pdf)
        == sample_pdf.id_transacao.nunique()
    )
    for category, stratum_pdf in eligible_pdf.groupby("categoria"):
        stratum_sample_pdf = sample_pdf[sample_pdf.categoria == category]
        stratum_size = len(stratum_pdf)
        assert len(stratum_sample_pdf) == math.ceil(stratum_size / 20)
        assert set(stratum_sample_pdf.stratum_size) == {stratum_size}
        assert set(stratum_sample_pdf.weight) == {
            stratum_size / len(stratum_sample_pdf)
        }
        is_sampled = stratum_pdf.id_transacao.isin(stratum_sample_pdf.id_transacao)
        for column in ("valor_total", "vendido_em"):
            ranks = stratum_pdf[column].rank(na_option="top")[is_sampled]
            assert abs(
                ranks.mean() - (stratum_size + 1) / 2
            ) < 4 * stratum_size / math.sqrt(12 * len(stratum_sample_pdf))


def test_review_sample_depends_on_seed_not_partitioning(spark, shop, request):
    def collect_sample(df, seed):
        return sorted(collect_tuples(thresholds.stratified_sample(df, seed=seed)))

    purchases_df = read_table(spark, shop, "compras")
    baseline = collect_sample(purchases_df, seed=1)
    request.getfixturevalue("split_hot_keys")
    assert (
        baseline
        == collect_sample(purchases_df.repartition(5), seed=1)
        != collect_sample(purchases_df, seed=2)
    )
