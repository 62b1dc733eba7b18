"""Quarantine invalid source rows so that the remaining rows can be published."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.orders import PURCHASED_AT
from ordermart.functions.text import cleaned
from ordermart.models import staging
from ordermart.operators.checks import (
    is_out_of_bounds,
    check_relationship,
    flag_duplicates,
    has_any_null,
)
from ordermart.operators.frames import broadcast_if_small, skew_safe_join, union_all
from ordermart.quality.source_checks import (
    STAGING_REQUIRED_COLUMNS,
    ORPHAN_CHECKS,
    RANGE_CHECKS,
    row_key,
)
from ordermart.scratch import materialize
from ordermart.session import run_concurrently
from ordermart.sources.schemas import ORDER_STATUSES, SOURCES
from ordermart.sources.store import StoredTable, TableStore

# Validate parent tables first, because quarantining a row cascades to its child rows.
DEPENDENCY_LEVELS = (
    ("customers", "geolocation", "products", "sellers", "product_category_translation"),
    ("shop_orders",),
    ("order_items", "order_payments", "order_reviews"),
)

# Unique keys expected by staging, for tables where they differ from the source primary key.
STAGED_KEYS = {
    "order_items": staging.item_key,
    "order_payments": staging.payment_key,
    "order_reviews": staging.review_key,
    "product_category_translation": lambda: cleaned("product_category_name"),
}


def _has_missing_value(table: str) -> Column:
    source = SOURCES[table]
    # An order with no purchase timestamp passes staging but would give the daily mart a null key.
    date_columns = (PURCHASED_AT,) if table == "shop_orders" else ()
    return has_any_null(
        (
            *source.primary_key,
            *source.required,
            *STAGING_REQUIRED_COLUMNS.get(table, ()),
            *date_columns,
        )
    )


def _has_out_of_range_value(table: str) -> Column:
    if table == "shop_orders":
        return ~cleaned("order_status").isin(*ORDER_STATUSES)
    return is_out_of_bounds(dict(RANGE_CHECKS.values()).get(table, {}))


def _flag_duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    if table == "geolocation":
        return df.withColumn("is_repeated", F.lit(False))
    key = (
        STAGED_KEYS[table]()
        if table in STAGED_KEYS
        else F.col(*SOURCES[table].primary_key)
    )
    return flag_duplicates(
        df.withColumn("staged_key", key), ["staged_key"], "is_repeated"
    )


def with_quarantine_reason(
    df: DataFrame, table: str, valid_parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `reason` column with each row's first failed check, or null if the row is valid.

    Foreign keys are checked against `valid_parents`.
    """
    flagged_df = _flag_duplicate_keys(df, table)
    is_orphan = F.lit(False)
    for child, column, parent in ORPHAN_CHECKS.values():
        if child == table:
            # Unlike the parent table, the missing IDs are usually few enough to broadcast, so full rows aren't shuffled.
            missing_ids = check_relationship(df, column, valid_parents[parent]).select(
                column, F.lit(True).alias(f"no_{parent}")
            )
            flagged_df = skew_safe_join(
                flagged_df, broadcast_if_small(materialize(missing_ids)), column
            )
            is_orphan |= F.isnull(column) | F.isnotnull(f"no_{parent}")
    reason = (
        F.when(_has_missing_value(table), "null_value")
        .when(_has_out_of_range_value(table), "bad_value")
        .when(F.col("is_repeated"), "repeated_key")
        .when(is_orphan, "orphan")
    )
    return flagged_df.select(*df.columns, reason.alias("reason"))


class Quarantine:
    """Two stores under `root`: `kept` for valid source rows, unchanged, and `held` for invalid rows with a reason."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.kept = TableStore(spark, f"{root}/kept")
        self.held = TableStore(spark, f"{root}/held")

    def sort(self, raw: Mapping[str, DataFrame]) -> None:
        """Split the nine source tables into valid and quarantined rows. Each row is written once."""
        valid_tables: dict[str, StoredTable] = {}
        quarantined_tables: dict[str, StoredTable] = {}
        valid_parents: dict[str, DataFrame] = {}

        def split_table(table: str) -> None:
            flagged_df = with_quarantine_reason(
                raw[table], table, valid_parents
            ).withColumn("is_kept", F.isnull("reason"))
            valid_split, quarantined_tables[table] = self.kept.stage_split(
                table, flagged_df, "is_kept"
            )
            valid_tables[table] = valid_split.with_columns(SOURCES[table].columns)
            valid_parents[table] = valid_tables[table].read(self.spark)

        for level in DEPENDENCY_LEVELS:
            run_concurrently(self.spark, split_table, level)
        self.held.commit(quarantined_tables)
        self.kept.commit(valid_tables)

    def report(self) -> DataFrame:
        """Return the table name, key and reason for each quarantined row."""
        return union_all(
            df.select(F.lit(table).alias("table_name"), row_key(table), "reason")
            for table, df in self.held.items()
        )
