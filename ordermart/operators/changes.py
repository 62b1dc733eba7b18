"""Change data capture (CDC) operators for applying and deriving row-level changes.

A change record is a full row plus `SEQUENCE`, an ID that increases in commit order, and the `DELETED` flag.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQUENCE = "_sequence"
DELETED = "_deleted"


def _null_safe_join_condition(
    keys: Sequence[str], left_alias: str, right_alias: str
) -> Column:
    return F.expr(
        " AND ".join(f"{left_alias}.{key} <=> {right_alias}.{key}" for key in keys)
    )


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = keys_df.select(*keys).alias("listed")
    return df.alias("candidate").join(
        keys_df, _null_safe_join_condition(keys, "candidate", "listed"), how
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `keys_df`, using null-safe equality."""
    return _filter_by_keys(df, keys_df, keys, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `keys_df`, using null-safe equality."""
    return _filter_by_keys(df, keys_df, keys, "left_anti")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence: str = SEQUENCE
) -> DataFrame:
    """Return the row with the highest `sequence` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), sequence).alias("latest")
    )
    return latest.select(
        *[column if column in keys else f"latest.{column}" for column in df.columns]
    )


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str = SEQUENCE,
    deleted: str = DELETED,
) -> DataFrame:
    """Merge `changes` into `target`, upserting or deleting each key according to its latest change."""
    unchanged = anti_join_keys(target, changes.select(*keys).distinct(), keys)
    upserts = latest_per_key(changes, keys, sequence).filter(~F.col(deleted))
    return unchanged.unionByName(upserts.select(*target.columns))


def build_replacement_changes(
    affected: DataFrame, df: DataFrame, keys: Sequence[str], sequence: int
) -> DataFrame:
    """Build one change per `affected` key: an upsert of its recomputed row in `df`, or a delete if it has none."""
    recomputed = df.withColumn(DELETED, F.lit(False)).alias("recomputed")
    changes = affected.alias("affected").join(
        recomputed, _null_safe_join_condition(keys, "affected", "recomputed"), "left"
    )
    return changes.select(
        *[
            f"affected.{column}" if column in keys else f"recomputed.{column}"
            for column in df.columns
        ],
        F.lit(sequence).cast("bigint").alias(SEQUENCE),
        F.isnull(DELETED).alias(DELETED),
    )


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key that differs between `old` and `new`, with its `operation` and new values.

    Value columns are compared using null-safe equality.
    """
    value_columns = [column for column in new.columns if column not in keys]
    before = old.select(*keys, F.struct(*value_columns).alias("before"))
    after = new.select(*keys, F.struct(*value_columns).alias("after"))
    operation = (
        F.when(F.col("before").isNull(), "insert")
        .when(F.col("after").isNull(), "delete")
        .when(F.col("before") != F.col("after"), "update")
    )
    diff = before.join(after, list(keys), "full").select(
        *keys, operation.alias("operation"), "after.*"
    )
    return diff.filter("operation IS NOT NULL")
