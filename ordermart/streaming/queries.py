"""Entry points that run the streaming jobs on a directory of exports and change logs.

Rerunning a job with the same `output` resumes where it stopped. Without `output`, it uses a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from ordermart.sources.exports import register_exports, read_source
from ordermart.sources.intervals import VersionInterval
from ordermart.sources.logs import REPLICATED_TABLES, stream_both_logs, stream_log
from ordermart.sources.store import TableStore
from ordermart.streaming.payments import track_payment_matches
from ordermart.streaming.sales import (
    DAILY_INPUTS,
    track_category_sales,
    track_daily_sales,
)
from ordermart.streaming.validation import VALIDATION_FLAGS, validate_items


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily delivered orders, revenue and late deliveries from order and payment changes."""
    store = register_exports(TableStore.open(spark, output), data_dir, DAILY_INPUTS)
    return track_daily_sales(stream_both_logs(spark, data_dir), store)


def stream_category_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the count and value of newly ordered items by day and category."""
    detail_log = stream_log(spark, data_dir, "detail_changes")
    products = read_source(spark, data_dir, "products")
    return track_category_sales(detail_log, products, TableStore.open(spark, output))


def stream_payment_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each new order with the payments made in its first 48 hours."""
    return track_payment_matches(
        stream_both_logs(spark, data_dir), TableStore.open(spark, output)
    )


def stream_item_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return item changes that have an unknown product, an unknown seller or a negative amount."""
    products, sellers = (
        read_source(spark, data_dir, table) for table in ("products", "sellers")
    )
    detail_log = stream_log(spark, data_dir, "detail_changes")
    quarantined = validate_items(
        detail_log, products, sellers, TableStore.open(spark, output)
    )
    return quarantined.select(
        "change_id", "item_row.order_id", "item_row.order_item_id", *VALIDATION_FLAGS
    )
