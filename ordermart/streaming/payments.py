"""Match newly placed orders with their subsequent payments, and flag unpaid orders."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import total
from ordermart.operators.changes import DELETED, SEQUENCE
from ordermart.operators.keys import KeySet
from ordermart.operators.ordered import (
    NearestNonNull,
    CumulativeSum,
    prefix_scan,
    assign_range_slices,
)
from ordermart.sources.schemas import TIME
from ordermart.sources.store import TableStore
from ordermart.streaming.arrivals import (
    change_day,
    select_day_partitions,
    stage_new_changes,
)
from ordermart.streaming.runner import Staged, run_available

PAYMENT_WINDOW = timedelta(hours=48)

INSERTS_TABLE = "order_and_payment_inserts"
MATCHES_TABLE = "payment_matches"
MATCH_COLUMNS = {
    "change_id": "bigint",
    "order_id": "string",
    "placed_at": TIME,
    "payment_count": "bigint",
    "paid_value": "decimal(22,2)",
    "first_paid_at": TIME,
    "is_unpaid": "boolean",
}

# Event types on an order's timeline. Their sort order breaks timestamp ties so that both window bounds are inclusive.
OPENS, PAYS, CLOSES = -1, 0, 1


def _event_struct(event_time: Column, event_type: int) -> Column:
    return F.struct(event_time.alias("time"), F.lit(event_type).alias("kind"))


def match_payments(inserts: DataFrame, window: timedelta = PAYMENT_WINDOW) -> DataFrame:
    """For each order insert, aggregate the order's payments within `window` after it (bounds inclusive).

    An order id can be inserted many times, so joining those inserts to its payments would fan out.
    Instead, take the difference between the cumulative payment totals at the start and end of each window.
    """
    changed_at = F.col("changed_at")
    events = F.when(
        F.col("is_payment"), F.array(_event_struct(changed_at, PAYS))
    ).otherwise(
        F.array(
            _event_struct(changed_at, OPENS),
            _event_struct(changed_at + F.lit(window), CLOSES),
        )
    )
    partition_keys = ["order_id"]
    sort_keys = ["time", "kind", "change_id"]
    timeline = prefix_scan(
        assign_range_slices(
            inserts.select("*", F.inline(events)), partition_keys, sort_keys
        ),
        partition_keys,
        sort_keys,
        {
            "payments": CumulativeSum(F.col("is_payment").cast("int")),
            "paid": CumulativeSum(F.col("payment_value")),
            "next_paid_at": NearestNonNull(
                F.when(F.col("is_payment"), changed_at), after=True
            ),
        },
    )
    payment_count = F.sum(F.col("kind") * F.col("payments"))
    return (
        timeline.filter("NOT is_payment")
        .groupBy("change_id", "order_id", changed_at.alias("placed_at"))
        .agg(
            payment_count.alias("payment_count"),
            total(
                F.when(F.col("kind") == OPENS, -F.col("paid")).otherwise(F.col("paid"))
            ).alias("paid_value"),
            F.when(payment_count > 0, F.min("next_paid_at")).alias("first_paid_at"),
            (payment_count == 0).alias("is_unpaid"),
        )
    )


def track_payment_matches(
    logs: DataFrame, store: TableStore, window: timedelta = PAYMENT_WINDOW
) -> DataFrame:
    """Incrementally maintain the `match_payments` result for all orders, and return the stored matches.

    A stream-stream outer join would need a watermark and would therefore drop late payments. Instead, inserts
    are stored in a table and the orders affected by each batch are rematched, reading only the day partitions
    needed for the payment windows around its changes.
    """
    store.declare(MATCHES_TABLE, MATCH_COLUMNS)
    inserts = (
        logs.filter(
            "operation = 'insert' AND (log_name = 'order_changes' OR table_name = 'order_payments')"
        )
        .selectExpr(
            "log_name = 'detail_changes' AS is_payment",
            "change_id",
            "coalesce(order_row.order_id, payment_row.order_id) AS order_id",
            "changed_at",
            "payment_row.payment_value",
        )
        .filter("order_id IS NOT NULL")
    )

    def stage_batch(batch: DataFrame, batch_id: int) -> Staged:
        arrivals = stage_new_changes(
            batch, store, INSERTS_TABLE, ("is_payment", "change_id")
        )
        day_offsets = range(math.ceil(window / timedelta(days=1)) + 1)
        order_days = {day - offset for day in arrivals.days for offset in day_offsets}
        pruned_table = select_day_partitions(
            arrivals.received,
            {day + offset for day in order_days for offset in day_offsets},
        )
        affected_inserts = pruned_table.read(
            store.spark, KeySet.of([arrivals.new], "order_id")
        )
        affected_inserts = affected_inserts.filter(
            F.col("is_payment") | change_day().isin(order_days)
        )
        changes = match_payments(affected_inserts, window).withColumns(
            {SEQUENCE: F.lit(batch_id).cast("bigint"), DELETED: F.lit(False)}
        )
        return {
            INSERTS_TABLE: arrivals.received,
            MATCHES_TABLE: store.stage_merge(MATCHES_TABLE, changes, ["change_id"]),
        }

    run_available(inserts, store, MATCHES_TABLE, stage_batch)
    return store[MATCHES_TABLE]
