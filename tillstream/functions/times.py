"""UTC timestamp helpers. Differences are computed in microseconds to keep sub-second precision."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Format of the sale timestamp in messages, e.g. 2025-03-04T05:06:07Z.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def literal(moment: datetime | str) -> Column:
    """Return a timestamp literal. Values without a time zone are treated as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def to_iso(moment: Column | str) -> Column:
    """Format a timestamp as `ISO_FORMAT`, truncated to whole seconds."""
    return F.date_format(moment, ISO_FORMAT)


def from_iso(text: Column) -> Column:
    """Parse an `ISO_FORMAT` string, returning null for other formats and invalid timestamps."""
    return F.when(text.rlike(ISO_PATTERN), text.try_cast("timestamp"))


def floor_div(micros: Column, unit: int) -> Column:
    """Divide by `unit`, rounding towards negative infinity."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def elapsed(start: Column | str, end: Column | str, unit: int = 1) -> Column:
    """Return the time from `start` to `end` in whole units, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros if unit == 1 else floor_div(micros, unit)


def add_micros(moment: Column | str, micros: Column | int) -> Column:
    """Add a duration in microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(moment) + micros)


def ceil_timestamp(moment: Column | str, unit: int) -> Column:
    """Round a timestamp up to a multiple of `unit`."""
    return add_micros(moment, F.pmod(F.negative(F.unix_micros(moment)), F.lit(unit)))


def week_start(moment: Column | str) -> Column:
    """Return the Monday of a timestamp's week."""
    return F.trunc(F.to_date(moment), "week")
