"""Rebuild SCD Type 2 history from the change logs for source tables whose rows are overwritten in place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import cleaned, state_code
from ordermart.operators.periods import build_validity_periods
from ordermart.sources.logs import as_detail_log, extract_table_changes


def build_status_history(orders: DataFrame, order_log: DataFrame) -> DataFrame:
    """Build validity periods for each order's normalized status. Null is treated as a distinct status."""
    cleaned_cols = {"order_status": cleaned("order_status")}
    initial = orders.select("order_id", "order_status")
    changes = extract_table_changes(
        as_detail_log(order_log), "shop_orders", "changed_at"
    )
    return build_validity_periods(
        initial.withColumns(cleaned_cols),
        changes.withColumns(cleaned_cols),
        ["order_id"],
        "changed_at",
    )


def build_customer_history(customers: DataFrame, detail_log: DataFrame) -> DataFrame:
    """Build validity periods for each customer record's owner and address."""
    cleaned_cols = {
        "customer_city": F.trim("customer_city"),
        "customer_state": state_code("customer_state"),
    }
    changes = extract_table_changes(detail_log, "customers", "changed_at")
    return build_validity_periods(
        customers.withColumns(cleaned_cols),
        changes.withColumns(cleaned_cols),
        ["customer_id"],
        "changed_at",
    )
