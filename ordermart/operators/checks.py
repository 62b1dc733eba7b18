"""Generic data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import skew_safe_join
from ordermart.scratch import materialize


@dataclass(frozen=True)
class Bounds:
    """An inclusive numeric range. A bound of None leaves that side unbounded."""

    low: int | float | None = None
    high: int | float | None = None

    def broken_by(self, column: str) -> Column:
        """Return a predicate that is true when the value is out of range. It is never true for null."""
        return (F.col(column) < F.lit(self.low)) | (F.col(column) > F.lit(self.high))


def is_out_of_bounds(bounds: Mapping[str, Bounds]) -> Column:
    """Return a predicate that is true when any column is outside its bounds."""
    return reduce(
        or_,
        (limits.broken_by(column) for column, limits in bounds.items()),
        F.lit(False),
    )


def out_of_range_rows(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Return the rows with at least one out-of-range value. Each row is reported once."""
    return df.filter(is_out_of_bounds(bounds))


def has_any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return reduce(or_, (F.isnull(column) for column in columns), F.lit(False))


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows in which any of the columns is null."""
    return df.filter(has_any_null(columns))


def check_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate keys with their `occurrences`. Keys that contain a null are ignored."""
    counts = (
        df.filter(~has_any_null(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter("occurrences > 1")


def flag_duplicates(df: DataFrame, columns: Sequence[str], flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` marking rows with a duplicate key. Keys that contain a null are never flagged."""
    # Duplicates are usually rare. Materializing them gives Spark their size, so it avoids shuffling the full rows.
    flagged = skew_safe_join(df, materialize(check_unique(df, *columns)), columns)
    return flagged.select(*df.columns, F.col("occurrences").isNotNull().alias(flag_col))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return the column's values that are not in `values`, with their `row_count`. Nulls are ignored."""
    return (
        df.filter(~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows with no matching parent. A null key never matches, so its row is an orphan."""
    return child.join(parent.select(key), key, "left_anti")


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str | None = None
) -> DataFrame:
    """Return the foreign keys missing from `parent`, with their `row_count` in `child`. Nulls are ignored."""
    key_counts = (
        child.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return orphan_rows(
        key_counts, parent.select(F.col(parent_key or column).alias(column)), column
    )
