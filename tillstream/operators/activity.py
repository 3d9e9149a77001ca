"""Fraud signals derived from each customer's sales history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.functions import money, times
from tillstream.operators import ordered
from tillstream.operators.ordered import KeyOrder, find_hot_keys, sample_for_hot_keys
from tillstream.operators.sales import (
    HAS_CUSTOMER_AND_TIME,
    deduplicate_sales,
    fill_missing_category,
)
from tillstream.operators.spans import merge_spans
from tillstream.sources.scratch import checkpoint

# Running sums are several times cheaper on integers than on decimals.
_AMOUNT_CENTS_SQL = f"bigint(CAST(valor_total AS {money.CENTS_DECIMAL_TYPE}) * 100)"


def add_prior_totals(
    sales: DataFrame,
    measures: Mapping[str, Column],
    marks: Mapping[str, int],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add the customer's running totals at several cutoff times to each sale.

    `marks` maps cutoff names to offsets in microseconds. Each `<measure>_<mark>` column sums the
    customer's sales strictly before `vendido_em` plus that offset. Any window total is the
    difference between two cutoffs, so the cost stays linear however many sales a window contains.

    `sales` must be deduplicated and have a customer and timestamp. For `sample`, see
    `KeyOrder.split`.
    """
    is_hot = find_hot_keys(
        sample_for_hot_keys(sales) if sample is None else sample, ["id_cliente"]
    )
    if is_hot is None:
        return _add_totals_with_windows(sales, measures, marks)
    sales = checkpoint(sales)
    non_hot_totals = _add_totals_with_windows(sales.filter(~is_hot), measures, marks)
    return non_hot_totals.unionByName(
        _add_totals_for_hot_keys(sales.filter(is_hot), measures, marks)
    )


def compute_velocity(
    purchases: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute the customer's activity over the trailing 10 minutes and 24 hours for each sale."""
    valid_purchases = purchases.filter(HAS_CUSTOMER_AND_TIME)
    totals = add_prior_totals(
        deduplicate_sales(valid_purchases, "id_cliente", "valor_total", "vendido_em"),
        measures={
            "sales": F.lit(1),
            "cents": F.expr(_AMOUNT_CENTS_SQL),
            "high": money.exceeds("valor_total", threshold).cast("int"),
        },
        marks={"now": 1, "minutes_ago": -10 * times.MINUTE, "day_ago": -times.DAY},
        sample=sample_for_hot_keys(valid_purchases),
    )
    return totals.selectExpr(
        "id_transacao",
        "id_cliente",
        "sales_now - sales_minutes_ago AS sales_10m",
        f"CAST((cents_now - cents_minutes_ago) * 0.01 AS {money.CENTS_DECIMAL_TYPE}) AS amount_10m",
        "sales_now - sales_day_ago AS sales_24h",
        "high_now - high_day_ago AS high_24h",
    )


def split_purchases(
    purchases: DataFrame,
    threshold: float = HIGH_VALUE_THRESHOLD,
    gap_seconds: int = 600,
) -> DataFrame:
    """Find sessions per customer and category whose sales exceed the threshold only in total."""
    amount = F.col("valor_total")
    small_purchases = (
        fill_missing_category(purchases)
        .filter(HAS_CUSTOMER_AND_TIME)
        .filter((amount > 0) & (amount <= threshold))
    )
    keys = ["id_cliente", "categoria"]
    sale_spans = deduplicate_sales(
        small_purchases, *keys, "valor_total", "vendido_em"
    ).selectExpr(
        *keys,
        "vendido_em AS started_at",
        "vendido_em AS ended_at",
        "1 AS sale_count",
        f"CAST(valor_total AS {money.CENTS_DECIMAL_TYPE}) AS amount",
    )
    measures = {"sale_count": F.sum, "amount": money.total_cents}
    sessions = merge_spans(sale_spans, keys, gap_seconds * times.SECOND, measures)
    return sessions.filter(money.exceeds("amount", threshold))


def double_charges(purchases: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Find sales at most `gap_seconds` after one with the same customer, amount and category."""
    charges = purchases.filter(f"{HAS_CUSTOMER_AND_TIME} AND valor_total > 0")
    key_order = KeyOrder(
        ["id_cliente", "valor_total", "categoria"], ["vendido_em", "id_transacao"]
    )
    sales = key_order.split(
        deduplicate_sales(charges, *key_order.keys, "vendido_em"),
        sample_for_hot_keys(charges),
    )
    with_previous = key_order.scan(
        sales, previous=ordered.last_before(F.struct(*key_order.order))
    )
    gap = times.elapsed("previous.vendido_em", "vendido_em")
    return with_previous.filter(gap <= gap_seconds * times.SECOND).select(
        "id_transacao",
        "id_cliente",
        "valor_total",
        F.col("previous.id_transacao").alias("previous_id"),
        times.floor_div(gap, times.MILLISECOND).alias("gap_ms"),
    )


def find_amount_outliers(
    purchases: DataFrame,
    threshold: float = HIGH_VALUE_THRESHOLD,
    min_prior_sales: int = 5,
    min_z: float = 3.0,
) -> DataFrame:
    """Find sales more than `min_z` standard deviations above the customer's historical mean."""
    charges = purchases.filter(f"{HAS_CUSTOMER_AND_TIME} AND valor_total > 0")
    sales = deduplicate_sales(charges, "id_cliente", "valor_total", "vendido_em")
    cents_squared = F.expr(
        "CAST(cents AS DECIMAL(18,0)) * CAST(cents AS DECIMAL(18,0))"
    )
    prior_totals = add_prior_totals(
        sales.withColumn("cents", F.expr(_AMOUNT_CENTS_SQL)),
        measures={"n": F.lit(1), "sum": F.col("cents"), "squares": cents_squared},
        marks={"past": 0},
        sample=sample_for_hot_keys(charges),
    )
    # This is exact in integer cents, so it is 0 if and only if all prior amounts are equal.
    variance_numerator = """coalesce(
        double(try_multiply(n_past, squares_past) - CAST(sum_past AS DECIMAL(19,0)) * sum_past),
        n_past * double(squares_past) - pow(sum_past, 2))"""
    stats = prior_totals.filter(F.col("n_past") >= max(min_prior_sales, 2)).selectExpr(
        "*",
        "try_divide(double(sum_past), n_past) AS mean",
        f"sqrt(try_divide({variance_numerator}, double(n_past) * (n_past - 1))) AS deviation",
    )
    scored = stats.selectExpr(
        "id_transacao",
        "id_cliente",
        "valor_total",
        "n_past AS past_sales",
        "mean / 100 AS past_mean",
        "deviation / 100 AS past_stddev",
        "try_divide(cents - mean, deviation) AS z_score",
    )
    outliers = scored.filter(F.col("z_score") > min_z)
    return outliers.withColumn("alto_valor", money.exceeds("valor_total", threshold))


def _add_totals_with_windows(
    sales: DataFrame, measures: Mapping[str, Column], marks: Mapping[str, int]
) -> DataFrame:
    """Add prior totals for customers that fit in one task. Spark sums growing frames incrementally."""
    customer_window = Window.partitionBy("id_cliente").orderBy("_moment")
    totals = {
        f"{name}_{mark}": F.zeroifnull(
            F.sum(measure).over(
                customer_window.rangeBetween(Window.unboundedPreceding, offset - 1)
            )
        )
        for mark, offset in marks.items()
        for name, measure in measures.items()
    }
    with_micros = sales.withColumn("_moment", F.unix_micros("vendido_em"))
    return with_micros.withColumns(totals).drop("_moment")


def _add_totals_for_hot_keys(
    sales: DataFrame, measures: Mapping[str, Column], marks: Mapping[str, int]
) -> DataFrame:
    """Add prior totals for hot-key customers, whose timelines are split into slices.

    A cutoff may fall in a different slice than its sale, so each sale is expanded into one row that
    contributes to the running totals and one probe row per cutoff that looks them up.
    """
    stack_args = ", ".join(f"'{mark}', {offset}L" for mark, offset in marks.items())
    probes = sales.selectExpr(
        "*", f"stack({len(marks) + 1}, {stack_args}, NULL, 0L) AS (mark, shift)"
    )
    timeline = probes.selectExpr(
        "* EXCEPT (shift)",
        "mark IS NULL AS counts",
        "unix_micros(vendido_em) + shift AS moment",
    )
    by_customer = KeyOrder(["id_cliente"], ["moment", "counts", "id_transacao", "mark"])
    running_totals = {
        f"_{name}": ordered.sum_before(F.when(F.col("counts"), measure))
        for name, measure in measures.items()
    }
    probe_totals = by_customer.scan(
        by_customer.split_all(timeline), **running_totals
    ).filter("NOT counts")
    return probe_totals.groupBy(*sales.columns).agg(
        *(
            F.expr(f"max(IF(mark = '{mark}', _{name}, NULL)) AS {name}_{mark}")
            for mark in marks
            for name in measures
        )
    )
