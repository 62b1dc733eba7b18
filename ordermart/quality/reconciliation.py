"""Reconcile stored totals against the records they were computed from."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import coalesce_zero, total, sum_or_zero
from ordermart.functions.orders import is_delivered
from ordermart.operators.frames import union_all

TOLERANCE = Decimal("0.01")

# Measures shared across marts, mapped to the expression to sum in each table.
FACT_MEASURES = {
    "delivered_revenue": "total_payment_value",
    "delivered_orders": "1",
    "delivered_items": "item_count",
    "delivered_product_value": "total_product_value",
}
MART_MEASURES = {
    "mart_daily_sales": {
        "delivered_revenue": "total_revenue",
        "delivered_orders": "order_count",
        "delivered_items": "item_count",
    },
    "mart_customer_summary": {
        "delivered_revenue": "lifetime_revenue",
        "delivered_orders": "delivered_order_count",
    },
    "mart_product_category_performance": {
        "delivered_items": "item_count",
        "delivered_product_value": "total_product_revenue",
    },
}


def reconcile_payments(
    payments: DataFrame, order_fact: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return paid orders that are missing from the fact table or whose total differs by more than `tolerance`.

    Payments are re-aggregated here to keep the check independent of the model under test.
    """
    actual = "actual_total_payment_value"
    expected = "expected_total_payment_value"
    payment_totals = payments.groupBy("order_id").agg(
        total("payment_value").alias(expected)
    )
    fact_totals = order_fact.select(
        "order_id",
        F.col("total_payment_value").alias(actual),
        F.lit(True).alias("found"),
    )
    exceeds_tolerance = F.abs(coalesce_zero(actual) - F.col(expected)) > F.lit(
        tolerance
    )
    joined_df = payment_totals.join(fact_totals, "order_id", "left")
    return joined_df.filter(F.isnull("found") | exceeds_tolerance).select(
        "order_id", actual, expected
    )


def _compute_totals(
    df: DataFrame, measures: Mapping[str, str], value_column: str
) -> DataFrame:
    totals = df.agg(
        *[sum_or_zero(F.expr(column)).alias(name) for name, column in measures.items()]
    )
    return totals.unpivot([], None, "measure", value_column)


def reconcile_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each reporting mart's totals with the order fact table to detect stale marts or duplicate items."""
    fact_totals = _compute_totals(
        marts["fct_orders"].filter(is_delivered()), FACT_MEASURES, "fact_total"
    )
    mart_totals = union_all(
        _compute_totals(marts[mart], measures, "mart_total").withColumn(
            "mart", F.lit(mart)
        )
        for mart, measures in MART_MEASURES.items()
    )
    joined_df = mart_totals.join(fact_totals, "measure")
    return joined_df.selectExpr(
        "measure",
        "mart",
        "fact_total",
        "mart_total",
        "fact_total = mart_total AS agrees",
    )
