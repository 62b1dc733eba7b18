"""Apply the source data quality checks to streaming item changes, and quarantine those that fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.checks import is_out_of_bounds
from ordermart.quality.source_checks import RANGE_CHECKS
from ordermart.sources.store import TableStore
from ordermart.streaming.arrivals import stage_new_changes
from ordermart.streaming.runner import Staged, run_available

RECEIVED_TABLE = "received_item_changes"
ACCEPTED_TABLE = "accepted_item_changes"
QUARANTINED_TABLE = "quarantined_item_changes"
VALIDATION_FLAGS = ("without_product", "without_seller", "negative_amount")


def flag_item_changes(
    changes: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add the three non-null `VALIDATION_FLAGS` columns. A null id fails validation; a null amount passes."""
    joined = (
        changes.select("*", "item_row.*")
        .join(
            products.selectExpr("product_id", "TRUE AS has_product"),
            "product_id",
            "left",
        )
        .join(
            sellers.selectExpr("seller_id", "TRUE AS has_seller"), "seller_id", "left"
        )
    )
    return joined.select(
        *changes.columns,
        F.isnull("has_product").alias("without_product"),
        F.isnull("has_seller").alias("without_seller"),
        is_out_of_bounds(RANGE_CHECKS["negative_item_prices"].bounds)
        .eqNullSafe(True)
        .alias("negative_amount"),
    )


def validate_items(
    detail_log: DataFrame, products: DataFrame, sellers: DataFrame, store: TableStore
) -> DataFrame:
    """Append each full item insert or update record to the accepted or quarantined table; return the latter."""
    changes = detail_log.filter("table_name = 'order_items' AND operation != 'delete'")
    store.declare(ACCEPTED_TABLE, dict(changes.dtypes))
    store.declare(
        QUARANTINED_TABLE,
        {**dict(changes.dtypes), **dict.fromkeys(VALIDATION_FLAGS, "boolean")},
    )

    def stage_batch(batch: DataFrame, _: int) -> Staged:
        arrivals = stage_new_changes(batch, store, RECEIVED_TABLE)
        flagged = flag_item_changes(arrivals.new, products, sellers).withColumn(
            "fails", F.expr(" OR ".join(VALIDATION_FLAGS))
        )
        invalid_changes, valid_changes = store.stage_split(
            "checked_item_changes", flagged, "fails"
        )
        return {
            RECEIVED_TABLE: arrivals.received,
            QUARANTINED_TABLE: store.extended(QUARANTINED_TABLE, invalid_changes),
            ACCEPTED_TABLE: store.extended(ACCEPTED_TABLE, valid_changes),
        }

    run_available(changes, store, "item_validation", stage_batch)
    return store[QUARANTINED_TABLE]
