"""Data quality checks as queries over an export directory."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.warehouse import Warehouse
from ordermart.quality import addresses, reconciliation, source_checks
from ordermart.quality.catalogue import (
    DERIVED_KEY_RULES,
    INTERMEDIATE_RULES,
    MART_RULES,
    STAGING_RULES,
)
from ordermart.quality.quarantine import Quarantine
from ordermart.quality.rules import (
    AcceptedValues,
    Relationship,
    find_failing_values,
    run_checks,
)
from ordermart.quality.timeline import find_timeline_violations
from ordermart.reports.places import area_names
from ordermart.scratch import create_work_folder
from ordermart.sources.exports import Exports
from ordermart.sources.store import TableStore


def validate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that fail each of the nine orphan and range checks."""
    return source_checks.validate_source(
        Exports(spark, data_dir).open(source_checks.FOREIGN_KEY_TABLES)
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source rows that reference a missing customer, order, product or seller."""
    return source_checks.list_orphans(
        Exports(spark, data_dir).open(source_checks.FOREIGN_KEY_TABLES)
    )


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-range review scores and negative amounts, with their row keys."""
    return source_checks.list_out_of_range(Exports(spark, data_dir))


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose timestamps are out of sequence or inconsistent with their status."""
    return find_timeline_violations(
        Warehouse.from_exports(spark, data_dir)["stg_orders"]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source rows with nulls in columns that staging requires."""
    return source_checks.list_missing_values(
        Exports(spark, data_dir).open(source_checks.STAGING_REQUIRED_COLUMNS)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that are duplicated after the source is cleaned and joined."""
    models = Warehouse.from_exports(spark, data_dir)
    duplicates = find_failing_values(
        ChainMap({"fct_order_items": models.order_items()}, models), DERIVED_KEY_RULES
    )
    return duplicates.selectExpr(
        "model", "column_name", "value AS key_value", "row_count AS occurrences"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid order statuses and review scores, with their row counts."""
    rules = [rule for rule in STAGING_RULES if isinstance(rule, AcceptedValues)]
    invalid_values = find_failing_values(Warehouse.from_exports(spark, data_dir), rules)
    return invalid_values.selectExpr(
        "model", "column_name", "value AS bad_value", "row_count"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values in the fact tables that have no match in the referenced table."""
    models = Warehouse.from_exports(spark, data_dir)
    # Only the fact tables' keys are needed, so skip the joins that add measures and dimension attributes.
    facts = {
        "fct_orders": models["stg_orders"],
        "fct_order_items": models.order_items(order=True),
    }
    missing_ids = find_failing_values(
        ChainMap(facts, models),
        [rule for rule in MART_RULES if isinstance(rule, Relationship)],
    )
    return missing_ids.selectExpr(
        "model", "column_name", "value AS missing_id", "row_count"
    )


def audit_staging_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each rule on the staging layer."""
    return run_checks(Warehouse(Exports(spark, data_dir).open()), STAGING_RULES)


def audit_intermediate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each rule on the intermediate layer."""
    return run_checks(Warehouse.from_exports(spark, data_dir), INTERMEDIATE_RULES)


def reconcile_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List paid orders whose stored total is missing or doesn't match their payments.

    Uses the order fact table at `output` if it exists. Otherwise, order totals are computed, written and checked.
    """
    models = Warehouse.from_exports(spark, data_dir)
    store = TableStore.open(spark, output)
    if "fct_orders" in store:
        totals = store["fct_orders"]
    else:
        totals = store.write(
            "order_totals",
            models.orders(payments=True).select("order_id", "total_payment_value"),
        )
    return reconciliation.reconcile_payments(models["stg_order_payments"], totals)


def quarantine_source_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined source rows separately, and list the quarantined rows with their reasons."""
    quarantine = Quarantine(spark, output or create_work_folder(spark))
    quarantine.sort(Exports(spark, data_dir))
    return quarantine.report()


def repair_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls and fix accents in customer and seller cities and states using postal areas, and flag conflicts."""
    models = Warehouse.from_exports(spark, data_dir)
    customers, sellers, geolocation = models.pick(
        "stg_customers", "stg_sellers", "stg_geolocation"
    )
    return addresses.repair_addresses(customers, sellers, area_names(geolocation))
