"""Business definitions of delivery metrics, for any table with the cleaned order columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.dates import days_between

CUSTOMER_UNIQUE_ID = "customer_unique_id"
ORDER_DATE = "order_purchase_date"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
)


def is_delivered() -> Column:
    """Return whether the status is delivered. Revenue is counted by status alone, even without a delivery timestamp."""
    return F.col("order_status") == "delivered"


def delivery_days() -> Column:
    """Return the calendar days from purchase to delivery."""
    return days_between(PURCHASED_AT, DELIVERED)


def delay_days() -> Column:
    """Return the calendar days from estimated to actual delivery, negative if early."""
    return days_between(ESTIMATED_DELIVERY_AT, DELIVERED)


def is_late() -> Column:
    """Return whether delivery was after the estimate: null until delivered, false if delivered with no estimate.

    Compares timestamps, so a delivery later on the estimated day is late with a delay of 0 days.
    """
    after_estimate = F.coalesce(
        F.col(DELIVERED) > F.col(ESTIMATED_DELIVERY_AT), F.lit(False)
    )
    return F.when(F.col(DELIVERED).isNotNull(), after_estimate)
