from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_sql, collect_tuples
from tillstream.operators import sketches
from tillstream.plans import sales, topic

ACTIVE_CUSTOMERS_SQL = """
WITH visits AS (
    SELECT DISTINCT coalesce(categoria, 'Desconhecida') AS name, vendido_em::DATE AS d, id_cliente
    FROM compras WHERE id_cliente IS NOT NULL AND vendido_em IS NOT NULL)
SELECT name, days.d, count(*) FILTER (visits.d = days.d), count(DISTINCT id_cliente)
FROM (SELECT DISTINCT name, d FROM visits) days JOIN visits USING (name)
WHERE days.d - visits.d BETWEEN 0 AND 6 GROUP BY 1, 2"""

SORTED_AMOUNTS_SQL = """
SELECT coalesce(categoria, 'Desconhecida') AS name, list(valor_total ORDER BY valor_total)
FROM (SELECT DISTINCT * FROM compras) WHERE valor_total IS NOT NULL GROUP BY ROLLUP (name)"""


@pytest.fixture(params=["large_shop", "messy_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, n in exact_counts.items() if n >= 0.001 * total} <= {
        row[0] for row in heavy_hitters
    }
    for key, estimate, total_messages in heavy_hitters:
        assert exact_counts[key] >= 0.0005 * total
        assert abs(estimate - exact_counts[key]) <= 0.0005 * total
        assert total_messages == total


def test_approx_customer_counts_are_within_five_percent(spark, data_dir):
    estimates = sorted(collect_tuples(sales.approx_active_customers(spark, data_dir)))
    exact_counts = sorted(collect_tuples(run_sql(data_dir, ACTIVE_CUSTOMERS_SQL)))
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    amounts_by_category = dict(collect_tuples(run_sql(data_dir, SORTED_AMOUNTS_SQL)))
    rows = sales.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_category)
    for grain, category, count, *quantiles in rows:
        amounts = amounts_by_category[category]
        assert (grain, count) == (
            "total" if category is None else "category",
            len(amounts),
        )
        for probability, quantile in zip((0.5, 0.85, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, quantile) + 1
            max_rank = bisect_right(amounts, quantile)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.001 * count - 1
                <= probability * count
                <= max_rank + 0.001 * count + 1
            )


def test_finds_heavy_hitters_in_topic_keys(spark, data_dir):
    exact_counts_sql = (
        "SELECT msg_key, count(*) FROM vendas_raw WHERE msg_key IS NOT NULL GROUP BY 1"
    )
    exact_counts = dict(collect_tuples(run_sql(data_dir, exact_counts_sql)))
    assert_heavy_hitters(
        collect_tuples(topic.approx_heavy_keys(spark, data_dir)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # Each key k of the first 250 has 4k + 2 messages, so many counts are near both thresholds.
    key_expr = "string(IF(id % 4 = 0, floor(sqrt(id / 8)), 1000 + id)) AS msg_key"
    messages_df = spark.range(500_000, numPartitions=4).selectExpr(key_expr)
    exact_counts = dict(collect_tuples(messages_df.groupBy("msg_key").count()))
    assert_heavy_hitters(
        collect_tuples(sketches.find_heavy_hitters(messages_df)), exact_counts
    )
