"""Monetary arithmetic. Sums stay decimal; only means and ratios are cast to double."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(22,2)"


def total(amount: Column | str) -> Column:
    """Return the exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum, or 0 if there are no non-null values."""
    return coalesce_zero(total(amount))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return F.coalesce(value, F.lit(0))


def mean(amount: Column | str) -> Column:
    """Return the mean amount. Whole cents are divided once, so equal means yield the same double and tie when ranked."""
    return safe_divide(F.sum(amount) * 100, F.count(amount) * 100)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
