"""Revenue reports by period and region.

Window functions run over one row per calendar period, so window size does not grow with order volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import period_start, explode_periods
from ordermart.functions.money import (
    TOTAL_TYPE,
    mean,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from ordermart.functions.orders import ORDER_DATE, is_delivered
from ordermart.operators.frames import fill_missing_dates


def sales_overview(
    orders: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Compute summary metrics for delivered orders, optionally limited to purchases from `start` through `end`.

    Uses order-level data rather than the daily mart, because daily averages cannot be re-aggregated.
    """
    delivered_orders = orders.filter(is_delivered())
    if start:
        delivered_orders = delivered_orders.filter(F.col(ORDER_DATE) >= start)
    if end:
        delivered_orders = delivered_orders.filter(F.col(ORDER_DATE) <= end)
    return delivered_orders.agg(
        sum_or_zero("total_payment_value").alias("total_revenue"),
        F.count("*").alias("order_count"),
        coalesce_zero(F.sum("item_count")).alias("items_sold"),
        mean("total_payment_value").alias("average_order_value"),
        F.avg("delivery_days").alias("average_delivery_days"),
        F.avg(F.col("is_late_delivery").cast("int")).alias("late_delivery_share"),
        F.avg("average_review_score").alias("average_review_score"),
    )


def revenue_trend(
    daily_sales: DataFrame, grains: tuple[str, ...] = ("day", "week", "month")
) -> DataFrame:
    """Aggregate revenue, orders and items per period, with growth over the preceding period if it had revenue."""
    period_totals = (
        daily_sales.filter(F.col(ORDER_DATE).isNotNull())
        .select("*", explode_periods(ORDER_DATE, grains))
        .groupBy("grain", "period_start")
        .agg(
            total("total_revenue").alias("total_revenue"),
            F.sum("order_count").alias("order_count"),
            F.sum("item_count").alias("item_count"),
        )
    )
    prev_day = F.date_sub("period_start", 1)
    prev_start = F.coalesce(
        *[
            F.when(F.col("grain") == grain, period_start(grain, prev_day))
            for grain in grains
        ]
    )
    period_window = Window.partitionBy("grain").orderBy("period_start")
    prev_revenue = F.lag("total_revenue").over(period_window)
    is_comparable = (F.lag("period_start").over(period_window) == prev_start) & (
        prev_revenue > 0
    )
    return period_totals.withColumn(
        "revenue_growth",
        F.when(
            is_comparable,
            safe_divide(F.col("total_revenue") - prev_revenue, prev_revenue),
        ),
    )


def rolling_revenue(daily_sales: DataFrame) -> DataFrame:
    """Return daily revenue with moving averages and a year-to-date total, filling missing dates with zero."""
    sales = daily_sales.filter(F.col(ORDER_DATE).isNotNull()).selectExpr(
        f"{ORDER_DATE} AS sales_date", "total_revenue"
    )
    daily_revenue = fill_missing_dates(sales, "sales_date").select(
        "sales_date", coalesce_zero("total_revenue").alias("revenue")
    )

    def moving_average(num_days: int) -> Column:
        window = Window.orderBy("sales_date").rowsBetween(
            1 - num_days, Window.currentRow
        )
        return safe_divide(
            F.sum("revenue").over(window), F.count("*").over(window)
        ).alias(f"mean_{num_days}_days")

    ytd_window = Window.partitionBy(F.year("sales_date")).orderBy("sales_date")
    ytd_revenue = (
        F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date_revenue")
    )
    return daily_revenue.select("*", moving_average(7), moving_average(28), ytd_revenue)


def regional_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders, exact distinct customers and revenue by state and month.

    Includes subtotals for each dimension and a grand total.
    """
    levels = F.array(*map(F.lit, ("state_month", "state", "month", "total")))
    cube = (
        orders.filter(is_delivered())
        .withColumn("month_start", period_start("month", ORDER_DATE))
        .cube("customer_state", "month_start")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_unique_id").alias("customer_count"),
            total("total_payment_value").alias("total_revenue"),
        )
    )
    return cube.select(
        "level",
        "customer_state",
        "month_start",
        "order_count",
        "customer_count",
        "total_revenue",
    )
