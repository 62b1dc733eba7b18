"""Build validity periods from a snapshot and its changes, as in a Type 2 slowly changing dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.changes import DELETED, SEQUENCE
from ordermart.operators.frames import union_all
from ordermart.operators.keys import KeySet
from ordermart.operators.ordered import (
    NearestNonNull,
    CumulativeSum,
    prefix_scan,
    assign_range_slices,
)


def build_validity_periods(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return one row per key and period in which the non-key columns of the initial `snapshot` were unchanged.

    Periods are numbered from 1 and run from `valid_from` to `valid_to`, both taken from `time_col` in `changes`.
    `valid_from` is null for a period that predates the changes, and `valid_to` is null for one that `is_current`.
    A delete closes a period without opening a new one, and no-op changes are ignored.
    """
    order_by = [SEQUENCE]
    tracked_columns = [column for column in snapshot.columns if column not in keys]
    changed_keys = KeySet.of([changes], *keys)
    versions = union_all(
        [
            changed_keys.restrict(snapshot).withColumn(DELETED, F.lit(False)),
            changes.dropDuplicates(order_by),
        ]
    )
    # Wrap the state in a struct so that nulls and deleted rows compare like any other value.
    state = F.struct(
        F.when(~F.col(DELETED), F.struct(*tracked_columns)).alias("row")
    ).alias("state")
    states = assign_range_slices(
        versions.select(*keys, *order_by, time_col, DELETED, state), keys, order_by
    )
    transitions = prefix_scan(
        states, keys, order_by, {"previous": NearestNonNull(F.col("state"))}
    ).filter("state IS DISTINCT FROM previous")
    period_aggs = {
        "period_number": CumulativeSum((~F.col(DELETED)).cast("int")),
        "valid_to": NearestNonNull(F.col(time_col), after=True),
    }
    periods = (
        prefix_scan(transitions, keys, order_by, period_aggs)
        .filter(~F.col(DELETED))
        .selectExpr(
            *keys,
            "int(period_number)",
            "state.row.*",
            f"{time_col} AS valid_from",
            "valid_to",
        )
    )
    unchanged = changed_keys.exclude(snapshot).withColumn("period_number", F.lit(1))
    return union_all([periods, unchanged]).withColumn(
        "is_current", F.isnull("valid_to")
    )
