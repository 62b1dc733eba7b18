"""Ingest jobs exposed as queries over a folder of exports. Writes go to a work folder if `output` is not set."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.ingest import archive
from ordermart.ingest.history import build_customer_history, build_status_history
from ordermart.sources.exports import register_exports, read_source
from ordermart.sources.logs import as_detail_log
from ordermart.sources.schemas import GEOLOCATION, ORDERS, REVIEWS
from ordermart.sources.store import TableStore


def csv_unreadable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived CSV records that can't be parsed, with the reason for each."""
    return archive.find_unreadable_records(read_source(spark, data_dir, "csv_records"))


def csv_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived CSV records with a duplicate key, a missing required value or an overlong state code."""
    return archive.find_constraint_violations(
        read_source(spark, data_dir, "csv_records")
    )


def load_review_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed, row-numbered reviews for every archived load whose review files are readable."""
    reviews = archive.parse_loads_with_row_numbers(
        read_source(spark, data_dir, "csv_records"), REVIEWS
    )
    return TableStore.open(spark, output).write("order_reviews_by_load", reviews)


def load_geolocation_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed, row-numbered geolocation samples for every archived load whose geolocation files are readable."""
    samples = archive.parse_loads_with_row_numbers(
        read_source(spark, data_dir, "csv_records"), GEOLOCATION
    )
    return TableStore.open(spark, output).write("geolocation_by_load", samples)


def diff_order_loads(
    spark: SparkSession, data_dir: str, old_load: int = 1, new_load: int = 3
) -> DataFrame:
    """Derive the inserts, updates and deletes between two archived exports of the orders."""
    return archive.diff_loads(
        read_source(spark, data_dir, "csv_records"), ORDERS, old_load, new_load
    )


def order_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each order's status history as validity periods."""
    history = build_status_history(
        read_source(spark, data_dir, ORDERS.name),
        read_source(spark, data_dir, "order_changes"),
    )
    return TableStore.open(spark, output).write("order_status_history", history)


def customer_record_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each customer record's owner and address history as validity periods."""
    history = build_customer_history(
        *[
            read_source(spark, data_dir, table)
            for table in ("customers", "detail_changes")
        ]
    )
    return TableStore.open(spark, output).write("customer_record_history", history)
