"""Typed accessors for a JSON field.

A *field* is a struct with a `kind` (string, number, boolean, object, array or null) and a `text`.
A missing field is SQL null, so missing, null and wrongly typed values are distinguishable. The text
is a string's content, an integer's digits, any other number in plain form with a decimal point,
compact JSON for the rest, and SQL null for a JSON null.

Each accessor takes the name of a field column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions import money, times

# A decimal number, with optional sign, exponent and surrounding whitespace.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def text(field: str) -> Column:
    """Return the field's text, or null if the field is null or missing."""
    return F.expr(f"{field}.text")


def string(field: str) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.expr(f"IF({field}.kind = 'string', {field}.text, NULL)")


def as_number_text(field: str) -> Column:
    """Return the text of a JSON number, or null for any other type."""
    return F.expr(f"IF({field}.kind = 'number', {field}.text, NULL)")


def as_double(field: str) -> Column:
    """Cast a JSON number to a double."""
    return as_number_text(field).cast("double")


def as_decimal(field: str) -> Column:
    """Cast a JSON number to a decimal, for sums that must not depend on the order of addition."""
    return as_number_text(field).cast(money.EXACT_DECIMAL_TYPE)


def integer(field: str) -> Column:
    """Return a JSON integer that fits in 64 bits, otherwise null. 17.0 and "17" are not integers."""
    return F.expr(
        f"IF({field}.kind = 'number' AND NOT contains({field}.text, '.'),"
        f" try_cast({field}.text AS BIGINT), NULL)"
    )


def coerce_to_double(field: str) -> Column:
    """Cast a JSON number or numeric string to a double. Alerts parse amounts this way."""
    return F.expr(
        f"IF({field}.kind = 'number' OR {field}.text RLIKE r'{NUMERIC_PATTERN}',"
        f" try_cast({field}.text AS DOUBLE), NULL)"
    )


def coerce_to_decimal(field: str) -> Column:
    """Cast a JSON number or numeric string to a decimal, following `coerce_to_double`."""
    # Check the double first so that a string like "1e-999999999" is not expanded in full.
    value = coerce_to_double(field)
    return (
        F.when(value == 0, "0")
        .when(value.isNotNull(), text(field))
        .cast(money.EXACT_DECIMAL_TYPE)
    )


def exceeds_threshold(field: str, threshold: float) -> Column:
    """Check whether the `coerce_to_double` value is strictly above the threshold; never null."""
    return money.exceeds(coerce_to_double(field), threshold)


def as_timestamp(field: str) -> Column:
    """Parse the field as a timestamp; null unless formatted exactly like 2025-03-04T05:06:07Z."""
    return times.from_iso(text(field))


def label(field: str, default: str = "") -> Column:
    """Format the field for alerts: its text, `None` for null, or `default` if it is missing."""
    return F.nvl2(field, F.coalesce(text(field), F.lit("None")), F.lit(default))


def parse_number(column: str) -> Column:
    """Parse a plain string column as a double; null for non-decimal values like "nan" or "600d"."""
    return F.expr(
        f"IF({column} RLIKE r'{NUMERIC_PATTERN}', try_cast({column} AS DOUBLE), NULL)"
    )
