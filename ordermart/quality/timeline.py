"""Detect orders whose timestamps are inconsistent with each other or with the order status.

No rule rejects these orders, but they distort delivery time and lateness metrics, so they should be reviewed.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.orders import (
    APPROVED_AT,
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    PURCHASED_AT,
    is_delivered,
)

MILESTONES = {
    "purchase": PURCHASED_AT,
    "approval": APPROVED_AT,
    "handover": SHIPPED_AT,
    "delivery": DELIVERED,
}


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per staged order and violation, named in `fault` (e.g. 'delivery_before_handover')."""
    violation_conditions = {
        **{
            f"{later}_before_{earlier}": F.col(MILESTONES[later])
            < F.col(MILESTONES[earlier])
            for earlier, later in combinations(MILESTONES, 2)
        },
        "estimate_before_purchase": F.to_date(ESTIMATED_DELIVERY_AT)
        < F.to_date(PURCHASED_AT),
        "delivered_without_time": is_delivered() & F.isnull(DELIVERED),
        "arrived_with_other_status": F.col(DELIVERED).isNotNull()
        & ~is_delivered().eqNullSafe(True),
    }
    violation = F.explode(
        F.array(
            *[
                F.when(condition, name)
                for name, condition in violation_conditions.items()
            ]
        )
    )
    return orders.select("order_id", "order_status", violation.alias("fault")).filter(
        "fault IS NOT NULL"
    )
