"""Joins to dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.checks import check_unique
from ordermart.operators.frames import (
    broadcast_if_small,
    skew_safe_join,
    unique_column_name,
)


def join_dimension(
    df: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Left join `columns` from `dimension`, without shuffling `df` for queries that use none of them.

    Spark eliminates an unused join only if it knows that the join key is unique. Duplicate keys in `dimension`,
    which are counted eagerly and usually rare, therefore fan out in a separate join.
    """
    duplicate_col = unique_column_name(df, "_repeated")
    first_col = unique_column_name(df, "_only")
    duplicates = dimension.join(check_unique(dimension, key), key, "left_semi")
    fanned_out = df.join(
        broadcast_if_small(
            duplicates.select(key, F.struct(*columns).alias(duplicate_col))
        ),
        key,
        "left",
    )
    joined = skew_safe_join(
        fanned_out,
        dimension.groupBy(key).agg(F.first(F.struct(*columns)).alias(first_col)),
        key,
    )
    return joined.select(
        *df.columns,
        *[F.coalesce(duplicate_col, first_col)[name].alias(name) for name in columns]
    )
