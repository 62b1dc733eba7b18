"""Calendar arithmetic on dates and timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the calendar days from `start` to `end`; 23:00 to 01:00 counts as one day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds from `start` to `end`, rounded toward negative infinity."""
    return F.floor((F.col(end) - F.col(start)).cast("decimal(20,6)")).cast("bigint")


def period_start(grain: str, timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the first date of its 'day', 'week' (Monday), 'month' or 'year'."""
    if grain not in ("day", "week", "month", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    date = F.to_date(timestamp)
    return date if grain == "day" else F.trunc(date, grain)


def explode_periods(timestamp: Column | str, grains: tuple[str, ...]) -> Column:
    """Generate one `(grain, period_start)` row for each grain."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(grain, timestamp).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
