"""Helpers for DataFrame unions, counts and joins."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.money import coalesce_zero, sum_or_zero


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of configuration or job results that can be scanned without a Python worker."""
    rows, struct_type = list(rows), StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls. A balanced tree keeps plan analysis cheap."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def sum_by_key(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Sum counts and amounts per key across DataFrames whose columns may differ. Missing values count as 0."""
    unioned = union_all(dfs)
    sums = [
        (
            sum_or_zero(name)
            if dtype.startswith("decimal")
            else coalesce_zero(F.sum(name))
        ).alias(name)
        for name, dtype in unioned.dtypes
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*sums)


def labels(spark: SparkSession, names: Iterable[str], column: str) -> DataFrame:
    """Return one row per name, so that a report built with `sum_by_key` also lists names with no data."""
    return create_literal_df(spark, [(name,) for name in names], f"{column} string")


def count_rows(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return one `(label_col, count_col)` row per DataFrame, including empty ones, in a single aggregation."""
    spark = next(iter(dfs.values())).sparkSession
    labelled_dfs = [
        df.selectExpr(f"'{name}' AS {label_col}", f"1 AS {count_col}")
        for name, df in dfs.items()
    ]
    return sum_by_key([labels(spark, dfs, label_col), *labelled_dfs], label_col)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Eagerly count a narrow DataFrame and broadcast it if small, as Spark doesn't estimate filter selectivity."""
    return F.broadcast(df) if df.count() <= max_rows else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split a hot key of `left`.

    Spark only splits a skewed join if both inputs come directly from a shuffle and nothing downstream
    relies on its output partitioning. A plain join doesn't qualify when `right` was just grouped by the
    join key, or when the result is grouped by it next. Joining on the key's hash as well gives the join
    its own partitioning. Tables below Spark's broadcast threshold are still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hash_col = unique_column_name(left, "_key_hash")
    key_hash = F.xxhash64(*keys)
    return (
        left.withColumn(hash_col, key_hash)
        .join(right.withColumn(hash_col, key_hash), [hash_col, *keys], how)
        .drop(hash_col)
    )


def fill_missing_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each date missing between the first and last. `df` must have one row per date."""
    day = F.unix_date(date_col)
    gap_end = F.coalesce(F.lead(day).over(Window.orderBy(date_col)) - 1, day)
    exploded = df.withColumn("_last", gap_end).withColumn(
        "_day", F.explode(F.sequence(day, "_last"))
    )
    measures = [
        F.when(F.col("_day") == day, F.col(name)).alias(name)
        for name in df.columns
        if name != date_col
    ]
    return exploded.select(F.date_from_unix_date("_day").alias(date_col), *measures)
