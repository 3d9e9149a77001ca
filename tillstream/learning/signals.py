"""Low-cardinality, point-in-time features for each sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.functions import times
from tillstream.operators.activity import add_prior_totals
from tillstream.operators.ordered import sample_for_hot_keys
from tillstream.operators.sales import HAS_CUSTOMER_AND_TIME
from tillstream.sources.scratch import checkpoint

# Amounts are binned on a log scale, two bands per doubling. One band ends at the alert threshold.
NUM_AMOUNT_BANDS = 32
AMOUNT_BAND_SQL = f"""CASE
    WHEN valor_total IS NULL THEN 0
    WHEN valor_total <= 0 THEN 1
    ELSE int(least(greatest(20 + ceil(2 * log2(valor_total / {HIGH_VALUE_THRESHOLD})), 2), {NUM_AMOUNT_BANDS - 1}))
    END"""


def log_ratio_band_sql(log_ratio: str) -> str:
    """Return SQL that rounds a log ratio and clamps it to -6..6, preserving nulls."""
    return f"int(sign({log_ratio}) * least(round(abs({log_ratio})), 6))"


SALE_FEATURES = {
    "hour": "hour(vendido_em)",
    "amount_band": AMOUNT_BAND_SQL,
    # The amount relative to the geometric mean of the customer's prior positive amounts.
    "against_habit": log_ratio_band_sql(
        "ln(valor_total) - try_divide(logs_now, 1000 * priced_now)"
    ),
    # The customer's prior sale counts: last ten minutes, 24 hours to one hour ago, and all time.
    "burst": "int(least(coalesce(sales_now - sales_minutes_ago, 0), 5))",
    "pace": "int(log2(1 + sales_hour_ago - sales_day_ago))",
    "tenure": "int(log2(1 + sales_now))",
}

SALE_FEATURES_SCHEMA = (
    f"{schemas.PURCHASES_SCHEMA}, {', '.join(f'{name} INT' for name in SALE_FEATURES)}"
)

# Each sale's contribution to its customer's running totals. Logarithms are stored as integer
# thousandths so that their sum doesn't depend on the order of addition.
_MEASURES = {
    "sales": "1",
    "priced": "int(valor_total > 0)",
    "logs": "bigint(1000 * ln(valor_total))",
}
_WINDOW_OFFSETS = {
    "now": 0,
    "minutes_ago": -10 * times.MINUTE,
    "hour_ago": -times.HOUR,
    "day_ago": -times.DAY,
}


def compute_features(
    purchases: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return one row per sale with `SALE_FEATURES` computed from it and strictly earlier sales.

    `history` holds additional deduplicated sales that count towards prior totals but are not output.
    """
    attributed = purchases.filter(HAS_CUSTOMER_AND_TIME)
    rows = _with_measures(attributed.distinct())
    sample = sample_for_hot_keys(attributed)
    if history is not None:
        history_totals = checkpoint(
            _preaggregate_history(history.filter(HAS_CUSTOMER_AND_TIME), attributed)
        )
        rows = rows.unionByName(history_totals, allowMissingColumns=True)
        sample = sample.unionByName(
            sample_for_hot_keys(history_totals), allowMissingColumns=True
        )
    with_totals = add_prior_totals(
        rows, {name: F.col(name) for name in _MEASURES}, _WINDOW_OFFSETS, sample
    )
    unattributed = purchases.filter(f"NOT ({HAS_CUSTOMER_AND_TIME})").distinct()
    return (
        with_totals.filter("id_transacao IS NOT NULL")
        .unionByName(unattributed, allowMissingColumns=True)
        .selectExpr(
            *purchases.columns,
            *(f"{sql} AS {name}" for name, sql in SALE_FEATURES.items()),
        )
    )


def _with_measures(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _MEASURES.items())
    )


def _preaggregate_history(history: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Aggregate history by customer and day, keeping exact timestamps on new sales' lookback days."""
    new_days = new_sales.selectExpr("unix_date(date(vendido_em))").distinct().collect()
    lookback_days = sorted({day - lag for (day,) in new_days for lag in (0, 1)})
    in_lookback = F.expr("unix_date(date(vendido_em))").isin(lookback_days)
    time_bucket = F.when(in_lookback, F.col("vendido_em")).otherwise(
        F.date_trunc("day", "vendido_em")
    )
    grouped = _with_measures(history).groupBy(
        "id_cliente", time_bucket.alias("vendido_em")
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in _MEASURES))
