"""Sales aggregates maintained incrementally from the change logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import TOTAL_TYPE
from ordermart.ingest.replication import stage_log
from ordermart.models.marts import mart_daily_sales
from ordermart.models.staging import stg_products
from ordermart.models.warehouse import Warehouse
from ordermart.operators.frames import sum_by_key
from ordermart.operators.keys import KeySet
from ordermart.scratch import materialize
from ordermart.sources.logs import extract_table_changes
from ordermart.sources.schemas import SOURCES
from ordermart.sources.store import StoredTable, TableStore
from ordermart.streaming.arrivals import stage_new_changes
from ordermart.streaming.runner import Staged, run_available

DAILY_SALES_TABLE = "daily_sales"
DAILY_INPUTS = ("shop_orders", "order_payments")
DAILY_MEASURES = ("order_count", "total_revenue", "late_delivery_count")

CATEGORY_SALES_TABLE = "category_sales"
NEW_ITEMS_TABLE = "new_items"
CATEGORY_KEY = {"sales_date": "date", "product_category_name": "string"}
CATEGORY_MEASURES = {
    "item_count": "bigint",
    "total_price": TOTAL_TYPE,
    "total_freight": TOTAL_TYPE,
}


def _compute_daily_sales(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    return mart_daily_sales(
        Warehouse(raw_tables).orders(payments=True), only=DAILY_MEASURES
    )


def track_daily_sales(logs: DataFrame, store: TableStore) -> DataFrame:
    """Incrementally maintain daily delivered orders and revenue. `store` must hold the initial orders and payments.

    Each batch retracts the previous contribution of the affected orders and adds their current one.
    This handles cancellations, deletes and date changes without recomputing a whole day.
    """
    if DAILY_SALES_TABLE not in store:
        store.sort({name: SOURCES[name].primary_key for name in DAILY_INPUTS})
        store.write(DAILY_SALES_TABLE, _compute_daily_sales(store))

    def stage_batch(batch: DataFrame, _: int) -> Staged:
        batch = materialize(batch, session=store.spark)
        staged = stage_log(store, batch, DAILY_INPUTS)
        affected_keys = KeySet.of(
            [extract_table_changes(batch, table) for table in DAILY_INPUTS], "order_id"
        )

        def compute_contribution(tables: Mapping[str, StoredTable]) -> DataFrame:
            return _compute_daily_sales(
                {
                    name: tables[name].read(store.spark, affected_keys)
                    for name in DAILY_INPUTS
                }
            )

        retractions = compute_contribution(store.tables).withColumns(
            {name: -F.col(name) for name in DAILY_MEASURES}
        )
        daily_totals = sum_by_key(
            [store[DAILY_SALES_TABLE], retractions, compute_contribution(staged)],
            "order_purchase_date",
        )
        return {
            **staged,
            DAILY_SALES_TABLE: store.stage(
                DAILY_SALES_TABLE, daily_totals.filter("order_count > 0")
            ),
        }

    relevant_logs = logs.filter(F.col("table_name").isin(*DAILY_INPUTS))
    changes = relevant_logs.select(
        "change_id", "operation", "table_name", "order_row", "payment_row"
    )
    run_available(changes, store, DAILY_SALES_TABLE, stage_batch)
    return store[DAILY_SALES_TABLE]


def track_category_sales(
    detail_log: DataFrame, products: DataFrame, store: TableStore
) -> DataFrame:
    """Maintain the count and value of newly ordered items by day and category, ignoring updates and deletes."""
    store.declare(CATEGORY_SALES_TABLE, {**CATEGORY_KEY, **CATEGORY_MEASURES})
    inserts = detail_log.filter(
        "table_name = 'order_items' AND operation = 'insert' AND item_row IS NOT NULL"
    )
    new_items = inserts.select(
        "change_id",
        "changed_at",
        "item_row.product_id",
        "item_row.price",
        "item_row.freight_value",
    )

    def stage_batch(batch: DataFrame, _: int) -> Staged:
        arrivals = stage_new_changes(batch, store, NEW_ITEMS_TABLE)
        amounts = arrivals.new.selectExpr(
            "to_date(changed_at) AS sales_date",
            "product_id",
            "1 AS item_count",
            "price AS total_price",
            "freight_value AS total_freight",
        )
        product_sales = sum_by_key([amounts], "sales_date", "product_id")
        enriched_sales = product_sales.join(
            stg_products(products), "product_id", "left"
        )
        totals = sum_by_key(
            [
                store[CATEGORY_SALES_TABLE],
                enriched_sales.select(*CATEGORY_KEY, *CATEGORY_MEASURES),
            ],
            *CATEGORY_KEY
        )
        return {
            NEW_ITEMS_TABLE: arrivals.received,
            CATEGORY_SALES_TABLE: store.stage(CATEGORY_SALES_TABLE, totals),
        }

    run_available(new_items, store, CATEGORY_SALES_TABLE, stage_batch)
    return store[CATEGORY_SALES_TABLE]
