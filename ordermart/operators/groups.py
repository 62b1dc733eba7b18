"""Aggregation over high-cardinality keys where most groups are small."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CountDistinct = Callable[[str], Column]

# Maximum row count of a group whose distinct values are collected in memory.
MAX_HELD_ROWS = 100_000


def _set_size(column: str) -> Column:
    return F.size(F.collect_set(column)).cast("bigint")


def aggregate_groups(
    rows: DataFrame, key: str, build_aggs: Callable[[CountDistinct], Sequence[Column]]
) -> DataFrame:
    """Aggregate by `key`. `build_aggs` takes a distinct-count function and returns the aggregate expressions.

    Spark's `count_distinct` shuffles each row once per counted column, and then each group again. Small groups
    use `collect_set` instead, which needs one shuffle. Large groups are detected eagerly and stay distributed
    across tasks.
    """
    key_hash = F.hash(key)
    hot_hashes = [
        value
        for value, _ in rows.groupBy(key_hash)
        .count()
        .filter(F.col("count") > MAX_HELD_ROWS)
        .collect()
    ]
    if not hot_hashes:
        return rows.groupBy(key).agg(*build_aggs(_set_size))
    small_groups = (
        rows.filter(~key_hash.isin(hot_hashes)).groupBy(key).agg(*build_aggs(_set_size))
    )
    return small_groups.union(
        rows.filter(key_hash.isin(hot_hashes))
        .groupBy(key)
        .agg(*build_aggs(F.count_distinct))
    )
