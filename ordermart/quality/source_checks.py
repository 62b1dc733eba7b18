"""Checks on the raw tables, where an invalid row can still be identified by its primary key and fixed."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import composite_key
from ordermart.operators.checks import (
    Bounds,
    check_not_null,
    orphan_rows,
    out_of_range_rows,
)
from ordermart.operators.frames import union_all
from ordermart.quality.rules import NoRows, Relationship, run_checks
from ordermart.scratch import materialize
from ordermart.sources.database import Database, read_tables
from ordermart.sources.schemas import GEOLOCATION, MONEY, REVIEW_SCORES, SOURCES


class ForeignKey(NamedTuple):
    """A `column` of the `child` table that references the primary key of the `parent` table."""

    child: str
    column: str
    parent: str


class RangeCheck(NamedTuple):
    """Per-column `bounds` for a table. A row counts as one failure even if it violates several bounds."""

    table: str
    bounds: Mapping[str, Bounds]

    def find(self, raw: Mapping[str, DataFrame]) -> DataFrame:
        return out_of_range_rows(raw[self.table], self.bounds)


ORPHAN_CHECKS = {
    "orders_without_customer": ForeignKey("shop_orders", "customer_id", "customers"),
    "items_without_order": ForeignKey("order_items", "order_id", "shop_orders"),
    "items_without_product": ForeignKey("order_items", "product_id", "products"),
    "items_without_seller": ForeignKey("order_items", "seller_id", "sellers"),
    "payments_without_order": ForeignKey("order_payments", "order_id", "shop_orders"),
    "reviews_without_order": ForeignKey("order_reviews", "order_id", "shop_orders"),
}
FOREIGN_KEY_TABLES = {
    table for child, _, parent in ORPHAN_CHECKS.values() for table in (child, parent)
}

NON_NEGATIVE = Bounds(low=0)

RANGE_CHECKS = {
    "invalid_review_scores": RangeCheck(
        "order_reviews",
        {"review_score": Bounds(min(REVIEW_SCORES), max(REVIEW_SCORES))},
    ),
    "negative_item_prices": RangeCheck(
        "order_items", {"price": NON_NEGATIVE, "freight_value": NON_NEGATIVE}
    ),
    "negative_payment_values": RangeCheck(
        "order_payments", {"payment_value": NON_NEGATIVE}
    ),
}

# Columns that are nullable in the source but required by the staging rules.
STAGING_REQUIRED_COLUMNS = {
    "customers": ("customer_state",),
    "geolocation": tuple(GEOLOCATION.columns),
    "sellers": ("seller_state",),
    "shop_orders": ("order_status",),
    "order_items": ("product_id", "seller_id", "price", "freight_value"),
    "order_payments": ("payment_type", "payment_installments", "payment_value"),
    "order_reviews": ("review_id", "order_id", "review_score"),
    "product_category_translation": ("product_category_name_english",),
}


def row_key(table: str) -> Column:
    """Return a source row's primary key as a string, for reports that span multiple tables."""
    return composite_key(*SOURCES[table].primary_key, separator="/").alias("row_key")


def validate_source(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count the `failed_rows` of each orphan and range check, sorted by check name. Failed checks never raise."""
    rules = [
        *[
            Relationship(*foreign_key, null_passes=False, label=name)
            for name, foreign_key in ORPHAN_CHECKS.items()
        ],
        *[
            NoRows(check.table, ",".join(check.bounds), check.find, label=name)
            for name, check in RANGE_CHECKS.items()
        ],
    ]
    return (
        run_checks(raw, rules)
        .selectExpr("rule AS check_name", "failures AS failed_rows")
        .orderBy("check_name")
    )


def validate_database(spark: SparkSession, database: Database) -> DataFrame:
    """Run `validate_source` on the live operational database to catch invalid rows before they are replicated.

    IDs are compared in Spark, so matching is exact even if the database ignores case or trailing spaces.
    """
    return materialize(
        validate_source(read_tables(spark, database, FOREIGN_KEY_TABLES))
    ).orderBy("check_name")


def list_orphans(raw: Mapping[str, DataFrame]) -> DataFrame:
    """List the rows that fail the orphan checks, each with its unmatched foreign key."""
    return union_all(
        orphan_rows(raw[child], raw[parent], column).select(
            F.lit(name).alias("check_name"),
            row_key(child),
            F.col(column).alias("missing_id"),
        )
        for name, (child, column, parent) in ORPHAN_CHECKS.items()
    )


def list_out_of_range(raw: Mapping[str, DataFrame]) -> DataFrame:
    """List the values that fail the range checks, with one row per source row and column."""
    violations = []
    for table, bounds in RANGE_CHECKS.values():
        bad_values = [
            F.when(column_bounds.broken_by(column), F.col(column).cast(MONEY)).alias(
                column
            )
            for column, column_bounds in bounds.items()
        ]
        invalid_df = out_of_range_rows(raw[table], bounds)
        wide_df = invalid_df.select(
            F.lit(table).alias("table_name"), row_key(table), *bad_values
        )
        violations.append(
            wide_df.unpivot(
                ["table_name", "row_key"], list(bounds), "column_name", "bad_value"
            )
        )
    return union_all(violations).filter("bad_value IS NOT NULL")


def list_missing_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """List the source rows that will fail a staging not-null rule, with the names of their null columns."""
    return union_all(
        check_not_null(raw[table], *columns).select(
            F.lit(table).alias("table_name"),
            row_key(table),
            F.concat_ws(
                ",", *[F.when(F.isnull(column), column) for column in columns]
            ).alias("null_columns"),
        )
        for table, columns in STAGING_REQUIRED_COLUMNS.items()
    )
