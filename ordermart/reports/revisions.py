"""Restatement history of daily sales across syncs, which a rebuilt mart does not retain.

Changes are first deduplicated to one per key and sync, so window partition size is bounded by the number of
syncs, even for skewed orders or dates. Rows with a null `synced_at` hold the snapshot before the first sync.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermart.functions.money import TOTAL_TYPE, coalesce_zero
from ordermart.functions.orders import ORDER_DATE, PURCHASED_AT
from ordermart.functions.text import cleaned
from ordermart.operators.changes import DELETED, SEQUENCE
from ordermart.operators.frames import sum_by_key, union_all
from ordermart.sources.schemas import PAYMENTS


def _sync_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("synced_at")


def _versions_per_sync(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return each key's `latest` change ID and `value` (null if deleted) as of every sync that touched it."""
    version = F.struct(
        SEQUENCE, F.when(~F.col(DELETED).eqNullSafe(True), value).alias("value")
    )
    latest_per_sync = (
        union_all([snapshot, changes])
        .groupBy(*keys, "synced_at")
        .agg(F.max(version).alias("latest"))
    )
    return latest_per_sync.withColumn(
        "latest", F.max("latest").over(_sync_window(*keys))
    )


def sales_restatements(
    orders: DataFrame,
    payments: DataFrame,
    order_changes: DataFrame,
    payment_changes: DataFrame,
) -> DataFrame:
    """Return each purchase date's delivered order count and revenue, with deltas, after every sync that changed them."""
    delivered_sale = F.when(
        cleaned("order_status") == "delivered",
        F.struct(F.to_date(PURCHASED_AT).alias("date")),
    )
    order_versions = _versions_per_sync(
        orders, order_changes, ["order_id"], delivered_sale
    )
    amount = coalesce_zero("latest.value")
    payment_deltas = _versions_per_sync(
        payments, payment_changes, PAYMENTS.primary_key, F.col("payment_value")
    ).select(
        "order_id",
        "synced_at",
        (
            amount
            - coalesce_zero(F.lag(amount).over(_sync_window(*PAYMENTS.primary_key)))
        ).alias("paid"),
    )
    order_window = _sync_window("order_id")
    validity_intervals = (
        union_all([order_versions, payment_deltas])
        .groupBy("order_id", "synced_at")
        .agg(
            F.max(F.max("latest")).over(order_window)["value"].alias("sale"),
            F.sum(F.sum("paid")).over(order_window).alias("paid"),
            F.lead("synced_at").over(order_window).alias("until"),
        )
    )
    # Add a delivered order to its date's totals at the start of each validity interval and retract it at the end.
    sales_deltas = validity_intervals.filter("sale IS NOT NULL").selectExpr(
        f"sale.date AS {ORDER_DATE}",
        "stack(2, synced_at, 1, paid, until, -1, -paid) AS (synced_at, order_count_change, revenue_change)",
    )
    revisions = sum_by_key(
        [sales_deltas.filter("order_count_change = 1 OR synced_at IS NOT NULL")],
        ORDER_DATE,
        "synced_at",
    )
    return revisions.select(
        ORDER_DATE,
        "synced_at",
        F.sum("order_count_change").over(_sync_window(ORDER_DATE)).alias("order_count"),
        F.sum("revenue_change")
        .over(_sync_window(ORDER_DATE))
        .cast(TOTAL_TYPE)
        .alias("total_revenue"),
        "order_count_change",
        "revenue_change",
    ).filter(
        "synced_at IS NOT NULL AND (order_count_change != 0 OR revenue_change != 0)"
    )
