"""Running totals, nearest non-null values, row numbers and medians for groups of any size.

A window function processes each group in a single task. Here the rows are first range-partitioned into evenly
sized slices. The window runs within each slice, and state from other slices is carried over in a summary row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermart.functions.money import coalesce_zero
from ordermart.scratch import materialize

SLICE_ID = "_slice"


@dataclass(frozen=True)
class CumulativeSum:
    """Sum of `value` through the current row, or over the whole group if not `running`; 0 if there are no values."""

    value: Column
    running: bool = True

    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate of one group's rows in one slice."""
        return F.sum(self.value)

    def from_other_slices(
        self, partial_agg: Column, group_window: WindowSpec
    ) -> Column:
        """Return a slice's carry from the partial aggregates of its group, or null if there is nothing to carry."""
        offset = self._sum(partial_agg, group_window, [SLICE_ID]) - coalesce_zero(
            partial_agg
        )
        return F.when(offset != 0, offset)

    def of_row(
        self, carry: Column, slice_window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        """Combine a row's result within its slice with the carry from other slices."""
        return coalesce_zero(
            self._sum(self.value, slice_window, order_by)
        ) + coalesce_zero(carry)

    def _sum(
        self, value: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        frame_end = Window.currentRow if self.running else Window.unboundedFollowing
        return F.sum(value).over(
            window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, frame_end)
        )


@dataclass(frozen=True)
class NearestNonNull:
    """The previous non-null `value` for each row, or the next one if `after` is set; null if there is none."""

    value: Column
    after: bool = False

    def of_slice(self, order_by: Sequence[str]) -> Column:
        agg_func = F.min_by if self.after else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))

    def from_other_slices(
        self, partial_agg: Column, group_window: WindowSpec
    ) -> Column:
        return self._nearest(partial_agg, group_window, [SLICE_ID])

    def of_row(
        self, carry: Column, slice_window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        return F.coalesce(self._nearest(self.value, slice_window, order_by), carry)

    def _nearest(
        self, value: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        # Reverse the sort to look ahead, because expanding window frames are evaluated in linear time.
        ordered_window = window.orderBy(*map(F.desc if self.after else F.asc, order_by))
        return F.last(value, ignorenulls=True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition `df` and add the `SLICE_ID` column that `prefix_scan` requires.

    Range bounds are resampled on each evaluation, so the slices are materialized before use.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_ID, F.spark_partition_id()
        )
    )


def prefix_scan(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, CumulativeSum | NearestNonNull],
) -> DataFrame:
    """Add a column for each of `aggs`, computed within `keys` in `order_by` order.

    `SLICE_ID` must be non-decreasing in that order.
    """
    slice_key = F.struct(*keys, SLICE_ID).alias("_place")
    group_window = Window.partitionBy(*keys)
    carry_columns = {
        f"_carried_{name}": agg.from_other_slices(F.col(name), group_window)
        for name, agg in aggs.items()
    }
    carry_df = (
        sliced_df.groupBy(*keys, SLICE_ID)
        .agg(*[agg.of_slice(order_by).alias(name) for name, agg in aggs.items()])
        .withColumns(carry_columns)
        .filter(
            F.coalesce(
                *[F.when(F.col(name).isNotNull(), True) for name in carry_columns]
            )
        )
        .select(slice_key, *carry_columns)
    )
    slice_window = Window.partitionBy(*keys, SLICE_ID)
    result_columns = {
        name: agg.of_row(F.col(f"_carried_{name}"), slice_window, order_by)
        for name, agg in aggs.items()
    }
    # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
    with_carry = (
        sliced_df.select("*", slice_key)
        .join(F.broadcast(carry_df), "_place", "left")
        .drop("_place")
    )
    return with_carry.withColumns(result_columns).drop(*carry_columns)


def add_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers in `order_by` order, starting at 1 for each group of `keys`."""
    return prefix_scan(
        assign_range_slices(df, keys, order_by),
        keys,
        order_by,
        {output_col: CumulativeSum(F.lit(1))},
    ).drop(SLICE_ID)


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """For each distinct value in a group, count the rows `below` it, `up_to` it (inclusive) and `in_group`."""
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("equal"))
    totals = {
        "up_to": CumulativeSum(F.col("equal")),
        "in_group": CumulativeSum(F.col("equal"), running=False),
    }
    return prefix_scan(
        assign_range_slices(counts, keys, [value_col]), keys, [value_col], totals
    ).select(
        *keys,
        value_col,
        (F.col("up_to") - F.col("equal")).alias("below"),
        "up_to",
        "in_group",
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `median` of each group's non-null values, averaging the middle two for an even count."""
    counts = cumulative_counts(df.filter(F.col(value_col).isNotNull()), keys, value_col)
    middle_values = counts.filter("2 * below <= in_group AND in_group <= 2 * up_to")
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
