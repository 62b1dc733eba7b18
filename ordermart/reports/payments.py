"""Payment method mix, payment reconciliation and item-level payment allocation."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import period_start
from ordermart.functions.money import (
    TOTAL_TYPE,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from ordermart.functions.orders import PURCHASED_AT, is_delivered
from ordermart.models.intermediate import with_item_value
from ordermart.operators.frames import sum_by_key, skew_safe_join
from ordermart.operators.ordered import CumulativeSum, prefix_scan, assign_range_slices
from ordermart.quality.reconciliation import TOLERANCE
from ordermart.scratch import materialize


def payment_method_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate monthly delivered revenue by payment type. An order with multiple types counts under each."""
    order_months = orders.filter(
        is_delivered() & F.col(PURCHASED_AT).isNotNull()
    ).select("order_id", period_start("month", PURCHASED_AT).alias("month_start"))
    mix = (
        skew_safe_join(payments, order_months, "order_id", "inner")
        .groupBy("month_start", "payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            sum_or_zero("payment_value").alias("total_value"),
            F.avg("payment_installments").alias("average_installments"),
        )
    )
    share = safe_divide(
        F.col("total_value"),
        F.sum("total_value").over(Window.partitionBy("month_start")),
    )
    return mix.select(
        *mix.columns[:-1], share.alias("value_share"), "average_installments"
    )


def paid_versus_billed(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return orders whose paid and billed totals differ by more than `tolerance`, with the mismatch type."""
    billed = (
        with_item_value(items)
        .groupBy("order_id")
        .agg(sum_or_zero("total_item_value").alias("billed"))
    )
    paid = payments.groupBy("order_id").agg(sum_or_zero("payment_value").alias("paid"))
    difference = coalesce_zero("paid") - coalesce_zero("billed")
    mismatch_type = (
        F.when(F.isnull("billed"), "no_items")
        .when(F.isnull("paid"), "no_payments")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        orders.join(billed, "order_id", "left")
        .join(paid, "order_id", "left")
        .filter(F.abs(difference) > F.lit(tolerance))
        .select(
            "order_id",
            "order_status",
            coalesce_zero("billed").alias("billed_value"),
            coalesce_zero("paid").alias("paid_value"),
            difference.cast(TOTAL_TYPE).alias("difference"),
            mismatch_type.alias("finding"),
        )
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(24,0)")


def allocate_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each order's payments to its items pro rata by value, preserving the total to the cent.

    Uses the largest remainder method, breaking ties by ascending `order_item_id`. Items with a null or negative
    value are allocated zero, unless no item has a positive value, in which case the total is split evenly.
    An order with payments but no items gets a single row with null item columns.
    """
    id_cols = ["order_id", "order_item_id", "product_id", "seller_id"]
    weight = F.greatest(_to_cents(F.col("total_item_value")), F.lit(0)).cast(
        "decimal(13,0)"
    )
    weighted_items = with_item_value(items).select(*id_cols, weight.alias("weight"))
    billed = weighted_items.selectExpr(
        "order_id", "weight AS order_weight", "1 AS item_count"
    )
    order_totals = materialize(
        sum_by_key(
            [billed, payments.selectExpr("order_id", "payment_value AS paid")],
            "order_id",
        )
    )
    denominator = F.expr(
        "CAST(IF(order_weight = 0, item_count, order_weight) AS decimal(20,0))"
    )
    numerator = _to_cents(F.abs("paid")) * F.expr("IF(order_weight = 0, 1, weight)")
    base_allocations = skew_safe_join(
        weighted_items, order_totals, "order_id", "inner"
    ).select(
        *id_cols,
        F.signum("paid").cast("int").alias("sign"),
        denominator.alias("whole"),
        ((numerator - numerator % denominator) / denominator)
        .cast("decimal(24,0)")
        .alias("cents"),
        (-(numerator % denominator)).alias("shortfall"),
    )
    sort_cols = ["shortfall", "order_item_id"]
    scan_aggs = {
        "rank": CumulativeSum(F.lit(1)),
        "left_over": CumulativeSum(-F.col("shortfall"), running=False),
    }
    ranked = prefix_scan(
        assign_range_slices(base_allocations, ["order_id"], sort_cols),
        ["order_id"],
        sort_cols,
        scan_aggs,
    )
    allocated_value = F.expr(
        "sign * (cents + int(rank * whole <= left_over)) / 100"
    ).cast(TOTAL_TYPE)
    unmatched_payments = order_totals.filter("item_count = 0").selectExpr(
        "order_id", "paid AS allocated_value"
    )
    return ranked.select(
        *id_cols, allocated_value.alias("allocated_value")
    ).unionByName(unmatched_payments, allowMissingColumns=True)
