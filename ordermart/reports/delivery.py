"""Reports on delivery times, order backlog, and the impact of delays and shipping distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import period_start, seconds_between
from ordermart.functions.geo import great_circle_km
from ordermart.functions.money import mean, coalesce_zero, safe_divide
from ordermart.functions.orders import (
    APPROVED_AT,
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    PURCHASED_AT,
    is_delivered,
)
from ordermart.operators.frames import fill_missing_dates
from ordermart.reports.places import with_coordinates

LOW_SCORE = 2

# Fulfilment stage -> (start timestamp column, end timestamp column).
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED),
}

# Band name -> exclusive upper bound in kilometres.
DISTANCE_BANDS = {
    "under_100": 100,
    "100_to_500": 500,
    "500_to_1000": 1000,
    "1000_to_2000": 2000,
}

# An epoch day later than any real date, used for events that haven't occurred yet.
NEVER_SENTINEL = 2**31 - 2


def lane_performance(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute delivery days and late share per lane (seller state, customer state).

    `orders` must include customer columns. Percentiles are exact and come from a per-lane histogram of
    delivery days, which stays small regardless of order volume.
    """
    lane_keys = ["seller_state", "customer_state"]
    delivered_orders = orders.filter(is_delivered()).dropna(
        subset=["delivery_days", "customer_state"]
    )
    origins = items.join(
        sellers.filter("seller_state IS NOT NULL"), "seller_id"
    ).select("order_id", "seller_state")
    histogram = (
        origins.distinct()
        .join(delivered_orders, "order_id")
        .groupBy(*lane_keys, "delivery_days")
        .agg(F.count("*").alias("orders"), F.count_if("is_late_delivery").alias("late"))
        .withColumn(
            "up_to",
            F.sum("orders").over(
                Window.partitionBy(lane_keys).orderBy("delivery_days")
            ),
        )
        .withColumn("in_lane", F.sum("orders").over(Window.partitionBy(lane_keys)))
    )

    def percentile(percent: int) -> Column:
        return F.expr(
            f"min(IF(100 * up_to >= {percent} * in_lane, delivery_days, NULL))"
        )

    return histogram.groupBy(lane_keys).agg(
        F.sum("orders").alias("order_count"),
        safe_divide(
            F.sum(F.col("orders") * F.col("delivery_days")), F.sum("orders")
        ).alias("average_delivery_days"),
        percentile(50).alias("median_delivery_days"),
        percentile(90).alias("p90_delivery_days"),
        safe_divide(F.sum("late"), F.sum("orders")).alias("late_share"),
    )


def stage_times(orders: DataFrame) -> DataFrame:
    """Summarize stage durations of delivered orders by purchase month, excluding null and negative durations."""
    stage_hours = [
        (seconds_between(*timestamp_cols) / 3600).alias(stage)
        for stage, timestamp_cols in STAGES.items()
    ]
    return (
        orders.filter(is_delivered() & F.col(PURCHASED_AT).isNotNull())
        .select(period_start("month", PURCHASED_AT).alias("month_start"), *stage_hours)
        .unpivot("month_start", list(STAGES), "stage", "hours")
        .filter("hours >= 0")
        .groupBy("month_start", "stage")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("hours").alias("average_hours"),
            F.max("hours").alias("longest_hours"),
        )
    )


def review_scores_by_delay(orders: DataFrame) -> DataFrame:
    """Summarize review scores of delivered orders by delay band. `orders` must include review columns."""
    delay = F.col("delivery_delay_days")
    score = F.col("average_review_score")
    band = (
        F.when(delay.isNull(), "unknown")
        .when(~F.col("is_late_delivery"), "on_time")
        .when(delay == 0, "late_same_day")
        .when(delay <= 3, "late_1_3")
        .when(delay <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    return (
        orders.filter(is_delivered())
        .groupBy(band.alias("delay_band"))
        .agg(
            F.count("*").alias("order_count"),
            F.count(score).alias("scored_order_count"),
            F.avg(score).alias("average_review_score"),
            safe_divide(F.count_if(score <= LOW_SCORE), F.count(score)).alias(
                "low_score_share"
            ),
        )
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count open, overdue and awaiting-carrier orders for each day in the purchase date range.

    Each order emits +1 on the day it enters a state and -1 on the day it leaves, so the cost per order does
    not depend on how long it stays open. Running sums of these deltas give the daily backlog.
    """

    def to_epoch_day(timestamp_col: str) -> Column:
        return F.coalesce(F.unix_date(F.to_date(timestamp_col)), F.lit(NEVER_SENTINEL))

    is_excluded = F.col("order_status").isin("canceled", "unavailable") | (
        is_delivered() & F.isnull(DELIVERED)
    )
    eligible_orders = orders.filter(
        F.col(PURCHASED_AT).isNotNull() & ~is_excluded.eqNullSafe(True)
    )
    state_intervals = {
        "open_orders": (to_epoch_day(PURCHASED_AT), to_epoch_day(DELIVERED)),
        "overdue_orders": (
            F.greatest(
                to_epoch_day(PURCHASED_AT), to_epoch_day(ESTIMATED_DELIVERY_AT) + 1
            ),
            to_epoch_day(DELIVERED),
        ),
        "awaiting_carrier_orders": (
            to_epoch_day(PURCHASED_AT),
            F.least(to_epoch_day(DELIVERED), to_epoch_day(SHIPPED_AT)),
        ),
    }

    def build_event(state: str, day: Column, delta: int) -> Column:
        return F.struct(
            F.lit(state).alias("state"), day.alias("day"), F.lit(delta).alias("step")
        )

    events = [build_event("purchases", to_epoch_day(PURCHASED_AT), 1)]
    for state, (start_day, end_day) in state_intervals.items():
        events += [
            build_event(state, start_day, 1),
            build_event(state, F.greatest(start_day, end_day), -1),
        ]
    daily_deltas = (
        eligible_orders.select(F.inline(F.array(*events)))
        .filter(F.col("day") < NEVER_SENTINEL)
        .groupBy(F.date_from_unix_date("day").alias("backlog_date"))
        .agg(
            *[
                F.expr(f"sum(IF(state = '{state}', step, 0)) AS {state}")
                for state in ("purchases", *state_intervals)
            ]
        )
        .withColumn(
            "last_purchase",
            F.expr("max(IF(purchases > 0, backlog_date, NULL)) OVER ()"),
        )
        .filter("backlog_date <= last_purchase")
    )
    running_window = Window.orderBy("backlog_date")
    backlog_counts = [
        coalesce_zero(F.sum(state).over(running_window)).alias(state)
        for state in state_intervals
    ]
    return fill_missing_dates(daily_deltas, "backlog_date").select(
        "backlog_date", *backlog_counts
    )


def shipping_distance_km() -> Column:
    """Return the great-circle distance between the seller and customer coordinates."""
    return great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def freight_by_distance(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    coordinates: DataFrame,
) -> DataFrame:
    """Compute average distance, freight and delivery days of delivered items by distance band."""
    destinations = orders.filter(is_delivered()).join(
        with_coordinates(customers, "customer", coordinates), "customer_id", "left"
    )
    delivered_items = items.join(
        with_coordinates(sellers, "seller", coordinates), "seller_id", "left"
    ).join(destinations, "order_id")
    band = F.when(F.isnull("km"), "unknown")
    for name, upper_bound in DISTANCE_BANDS.items():
        band = band.when(F.col("km") < upper_bound, name)
    return (
        delivered_items.withColumn("km", shipping_distance_km())
        .groupBy(band.otherwise("2000_plus").alias("distance_band"))
        .agg(
            F.count("*").alias("item_count"),
            F.avg("km").alias("average_distance_km"),
            mean("freight_value").alias("average_freight_value"),
            F.avg("delivery_days").alias("average_delivery_days"),
        )
    )
