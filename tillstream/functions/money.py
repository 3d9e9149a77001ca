"""Exact arithmetic on monetary amounts.

Amounts are summed as decimals, so totals don't depend on partitioning. A cast to a narrower
decimal rounds half up, and fails on overflow rather than returning a wrong amount.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts from messages can have sub-cent precision; they are rounded only after summing.
EXACT_DECIMAL_TYPE = "decimal(38,18)"
CENTS_DECIMAL_TYPE = "decimal(18,2)"

# Running totals are stored as partial sums that no amount can overflow: integer parts, fractional
# parts, and a count of the amounts of 10^28 or more. Each supports both addition and retraction.
PARTIAL_SUM_COLUMNS = ("units", "fractions", "oversized")


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount half up to cents."""
    return (F.expr(amount) if isinstance(amount, str) else amount).cast(
        CENTS_DECIMAL_TYPE
    )


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def total_cents(amount: Column | str) -> Column:
    """Return `total` rounded half up to cents."""
    return round_to_cents(total(amount))


def split_sum_parts(number_text: Column) -> list[Column]:
    """Split a nullable plain decimal string into one value for each of `PARTIAL_SUM_COLUMNS`."""
    units = F.substring_index(number_text, ".", 1).try_cast("decimal(28,0)")
    sign = F.when(number_text.startswith("-"), "-0.").otherwise("0.")
    fraction = F.when(
        number_text.contains("."),
        F.concat(sign, F.substring_index(number_text, ".", -1)),
    )
    is_oversized = number_text.isNotNull() & units.isNull()
    parts = (units, fraction.cast("decimal(19,18)"), is_oversized.cast("long"))
    return [
        part.alias(name) for name, part in zip(PARTIAL_SUM_COLUMNS, parts, strict=True)
    ]


def aggregate_partial_sums(number_text: Column) -> list[Column]:
    """Return aggregate expressions that sum decimal strings into `PARTIAL_SUM_COLUMNS`."""
    return [
        total(col).alias(name)
        for name, col in zip(
            PARTIAL_SUM_COLUMNS, split_sum_parts(number_text), strict=True
        )
    ]


def combine_partial_sums() -> Column:
    """Combine a row's `PARTIAL_SUM_COLUMNS` into an exact total, or null on overflow."""
    exact_total = "try_cast(units AS DECIMAL(19,0)) + CAST(fractions AS DECIMAL(37,18))"
    return F.expr(f"IF(oversized = 0, {exact_total}, NULL)")


def combine_partial_sums_to_cents() -> Column:
    """Combine a row's `PARTIAL_SUM_COLUMNS` and round half up to cents. Overflow fails the job."""
    return round_to_cents(
        F.coalesce(
            combine_partial_sums(),
            F.raise_error("A revenue total overflows its column."),
        )
    )


def exceeds(amount: Column | str, threshold: float) -> Column:
    """Check whether the amount is strictly above the threshold; false for a null amount."""
    amount = F.expr(amount) if isinstance(amount, str) else amount
    return F.coalesce(amount > threshold, F.lit(False))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
