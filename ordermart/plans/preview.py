"""Diff a candidate build against the published marts, for review before publishing."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.changes import anti_join_keys
from ordermart.operators.frames import union_all
from ordermart.operators.keys import KeySet
from ordermart.quality.catalogue import MART_RULES
from ordermart.quality.rules import Unique
from ordermart.scratch import materialize
from ordermart.session import run_concurrently
from ordermart.sources.store import StoredTable, TableStore

MART_KEYS = {rule.model: rule.column for rule in MART_RULES if isinstance(rule, Unique)}
SUMMARY_TABLE = "mart_changes"
SIDES = ("published", "candidate")
COUNT_COLUMNS = tuple(f"{side}_rows" for side in SIDES)
# A key needs a set comparison only if it exists on both sides and is duplicated on at least one.
NEEDS_SET_COMPARISON = "least(published_rows, candidate_rows) > 0 AND greatest(published_rows, candidate_rows) > 1"
# Floating-point means may differ by this much due to summation order alone.
TOLERANCE = 0.000001


def _side_value_sql(side: str, column: str) -> str:
    return f"IF(side = '{side}', {column}, NULL)"


def _side_row_counts() -> list[Column]:
    return [F.expr(f"count_if(side = '{side}') AS {side}_rows") for side in SIDES]


def _with_row_key(rows: DataFrame, mart: str) -> DataFrame:
    return rows.withColumns(
        {"mart": F.lit(mart), "row_key": F.col(MART_KEYS[mart]).cast("string")}
    )


def _compared_columns(rows: DataFrame) -> list[tuple[str, str]]:
    return rows.drop("mart", "row_key", "side").dtypes


def _find_possibly_changed_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows of keys that differ between sides, plus a few false positives. Only hashes are shuffled."""
    columns = rows.drop("side").columns
    checksum = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    checksum_diff = F.sum(
        F.when(F.col("side") == "published", checksum).otherwise(-checksum)
    )
    hashed = rows.withColumn("key_hash", F.hash(key))
    mismatched_hashes = materialize(
        hashed.groupBy("key_hash")
        .agg(checksum_diff.alias("balance"))
        .filter("balance != 0")
        .drop("balance")
    )
    return (
        KeySet(mismatched_hashes, mismatched_hashes.count())
        .possible(hashed)
        .drop("key_hash")
    )


def _compare_rows(rows: DataFrame) -> DataFrame:
    """Return each key's row counts and `changed` columns, comparing one row from each side."""

    def name_if_changed(name: str, dtype: str) -> Column:
        differs_sql = f"NOT (published.{name} <=> candidate.{name})"
        if dtype == "double":
            differs_sql += f" AND coalesce(abs(published.{name} - candidate.{name}) > {TOLERANCE}, TRUE)"
        return F.when(F.expr(differs_sql), name)

    columns = _compared_columns(rows)
    struct_sql = f"struct({', '.join(name for name, _ in columns)})"
    side_structs = [
        F.first(F.expr(_side_value_sql(side, struct_sql)), ignorenulls=True).alias(side)
        for side in SIDES
    ]
    changed = F.concat_ws(",", *[name_if_changed(*column) for column in columns]).alias(
        "changed"
    )
    return (
        rows.groupBy("mart", "row_key")
        .agg(*_side_row_counts(), *side_structs)
        .select("mart", "row_key", *COUNT_COLUMNS, changed)
    )


def _unpivot_values(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per value, with doubles in `number` and all other types in `text`."""

    def build_cell(position: int, name: str, dtype: str) -> Column:
        text, number = ("NULL", name) if dtype == "double" else (name, "NULL")
        return F.expr(
            f"struct({position} AS place, '{name}' AS name, string({text}) AS text, double({number}) AS number)"
        )

    cells = [
        build_cell(position, *column)
        for position, column in enumerate(_compared_columns(rows))
    ]
    return rows.select("mart", "row_key", "side", F.inline(F.array(*cells)))


def _compare_sets(cells: DataFrame) -> DataFrame:
    """Return each key's row counts and the columns whose sets of values have `changed`.

    Marts with doubles have one row per key, so comparing the min and max of a double is sufficient.
    """
    exceeds_tolerance = " OR ".join(
        f"abs({agg_func}({_side_value_sql('published', 'number')}) - {agg_func}({_side_value_sql('candidate', 'number')})) > {TOLERANCE}"
        for agg_func in ("min", "max")
    )
    value_diffs = cells.groupBy(
        "mart", "row_key", "place", "name", "text", F.isnull("number")
    ).agg(*_side_row_counts(), F.expr(f"{exceeds_tolerance} AS moved"))
    column_diffs = value_diffs.groupBy("mart", "row_key", "place", "name").agg(
        *[F.sum(count_col).alias(count_col) for count_col in COUNT_COLUMNS],
        F.expr(f"bool_or(moved OR 0 IN ({', '.join(COUNT_COLUMNS)})) AS changed"),
    )
    changed = F.sort_array(
        F.collect_list(F.when(F.col("changed"), F.struct("place", "name")))
    )["name"]
    counts = [F.max(count_col).alias(count_col) for count_col in COUNT_COLUMNS]
    return column_diffs.groupBy("mart", "row_key").agg(
        *counts, F.array_join(changed, ",").alias("changed")
    )


def _classify_changes(possibly_changed: Collection[DataFrame]) -> DataFrame:
    """Return each key with its `operation`: 'insert', 'update', 'delete', or null if unchanged."""
    compared = materialize(union_all(map(_compare_rows, possibly_changed)))
    key_diffs = compared.filter(f"NOT ({NEEDS_SET_COMPARISON})")
    duplicate_keys = KeySet.of(
        [compared.filter(NEEDS_SET_COMPARISON)], "mart", "row_key"
    )
    if duplicate_keys.size:
        cells = union_all(
            _unpivot_values(duplicate_keys.possible(rows)) for rows in possibly_changed
        )
        key_diffs = key_diffs.unionByName(
            materialize(_compare_sets(cells).filter(NEEDS_SET_COMPARISON))
        )
    operation = """CASE WHEN published_rows = 0 THEN 'insert' WHEN candidate_rows = 0 THEN 'delete'
                        WHEN published_rows != candidate_rows OR changed != '' THEN 'update' END"""
    changed_columns = "IF(operation = 'update', changed, NULL) AS changed_columns"
    return key_diffs.withColumn("operation", F.expr(operation)).selectExpr(
        "mart", "row_key", "operation", *COUNT_COLUMNS, changed_columns
    )


def preview_changes(
    published: Mapping[str, DataFrame],
    candidate: Mapping[str, DataFrame],
    preview_store: TableStore,
) -> DataFrame:
    """Return each mart's keys that the candidate would insert, delete or update, with row counts and changed columns.

    The summary is written to `preview_store`, along with one table per mart holding the full rows of those
    keys from each `side`.
    """
    unioned = {
        mart: union_all(
            marts[mart].withColumn("side", F.lit(side))
            for side, marts in zip(SIDES, (published, candidate))
        )
        for mart in MART_KEYS
    }
    materialized = run_concurrently(
        preview_store.spark,
        lambda mart: materialize(
            _find_possibly_changed_rows(unioned[mart], MART_KEYS[mart])
        ),
        unioned,
    )
    possibly_changed = {
        mart: _with_row_key(rows, mart) for mart, rows in materialized.items()
    }
    classified = _classify_changes(possibly_changed.values())
    summary = preview_store.stage(
        SUMMARY_TABLE, classified.filter("operation IS NOT NULL")
    )
    unchanged = KeySet.of([classified.filter("operation IS NULL")], "mart", "row_key")

    def stage_changed_rows(mart: str) -> StoredTable:
        bloom_false_positives = anti_join_keys(
            unchanged.possible(possibly_changed[mart]),
            unchanged.keys,
            unchanged.keys.columns,
        )
        return preview_store.stage(
            mart,
            unchanged.ruled_out(possibly_changed[mart])
            .unionByName(bloom_false_positives)
            .drop("mart", "row_key"),
        )

    preview_store.commit(
        {
            SUMMARY_TABLE: summary,
            **run_concurrently(
                preview_store.spark, stage_changed_rows, possibly_changed
            ),
        }
    )
    return preview_store[SUMMARY_TABLE]
