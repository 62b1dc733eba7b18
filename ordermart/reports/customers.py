"""Customer acquisition, retention and lifetime value reports, keyed by `customer_unique_id`.

Orders without a matching customer record are excluded from all of these reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import period_start
from ordermart.functions.money import mean, safe_divide, total, sum_or_zero
from ordermart.functions.orders import ORDER_DATE, CUSTOMER_UNIQUE_ID, is_delivered
from ordermart.operators.ordered import cumulative_counts
from ordermart.scratch import materialize


def _identified_customers(df: DataFrame) -> DataFrame:
    return df.filter(F.col(CUSTOMER_UNIQUE_ID).isNotNull())


def customer_acquisition(
    customer_summary: DataFrame, grain: str = "month"
) -> DataFrame:
    """Count new and cumulative customers by the period of their first order."""
    period_col = f"{grain}_start"
    new_customers = (
        _identified_customers(customer_summary)
        .filter("first_order_date IS NOT NULL")
        .groupBy(period_start(grain, "first_order_date").alias(period_col))
        .agg(F.count("*").alias("new_customers"))
    )
    return new_customers.withColumn(
        "cumulative_customers", F.sum("new_customers").over(Window.orderBy(period_col))
    )


def repeat_customers(orders: DataFrame) -> DataFrame:
    """Compute the repeat customer count and rate, and the average days between first and second orders."""
    # Pre-aggregate by customer and date so each window partition has at most one row per day, even for hot keys.
    daily_orders = (
        _identified_customers(orders)
        .groupBy(CUSTOMER_UNIQUE_ID, ORDER_DATE)
        .agg(F.count("*").alias("orders"))
    )
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(
        F.asc_nulls_last(ORDER_DATE)
    )
    has_same_day_repeat = F.col("orders") > 1
    second_order_date = F.when(has_same_day_repeat, F.col(ORDER_DATE)).otherwise(
        F.lead(ORDER_DATE).over(customer_window)
    )
    customers = daily_orders.select(
        F.row_number().over(customer_window).alias("position"),
        (
            has_same_day_repeat | F.lead("orders").over(customer_window).isNotNull()
        ).alias("repeats"),
        F.datediff(second_order_date, ORDER_DATE).alias("days_to_second"),
    ).filter("position = 1")
    return customers.agg(
        F.count("*").alias("customer_count"),
        F.count_if("repeats").alias("repeat_customer_count"),
        safe_divide(F.count_if("repeats"), F.count("*")).alias("repeat_share"),
        F.avg("days_to_second").alias("average_days_to_second_order"),
    )


def customer_segments(
    customer_summary: DataFrame, lower_bounds: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Aggregate customers and lifetime revenue by order count band. `lower_bounds` must be ascending."""
    segment = F.lit(None).cast("string")
    for low, next_low in zip(lower_bounds, [*lower_bounds[1:], None]):
        label = (
            f"{low}+"
            if next_low is None
            else str(low) if next_low == low + 1 else f"{low}-{next_low - 1}"
        )
        segment = F.when(F.col("total_order_count") >= low, label).otherwise(segment)
    return (
        _identified_customers(customer_summary)
        .groupBy(segment.alias("segment"))
        .agg(
            F.count("*").alias("customer_count"),
            total("lifetime_revenue").alias("total_lifetime_revenue"),
            mean("lifetime_revenue").alias("average_lifetime_revenue"),
        )
    )


HIGH_VALUE_MEASURES = (
    "lifetime_revenue",
    "total_order_count",
    "delivered_order_count",
    "first_order_date",
    "latest_order_date",
)


def high_value_customers(customer_summary: DataFrame, top: int = 100) -> DataFrame:
    """Return the `top` customers by lifetime revenue, breaking ties by ascending ID."""
    sort_order = [F.desc("lifetime_revenue"), F.asc(CUSTOMER_UNIQUE_ID)]
    top_customers = (
        _identified_customers(customer_summary).orderBy(sort_order).limit(top)
    )
    return top_customers.select(
        CUSTOMER_UNIQUE_ID,
        F.row_number().over(Window.orderBy(sort_order)).alias("revenue_rank"),
        *HIGH_VALUE_MEASURES,
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and delivered revenue for each acquisition cohort."""
    customer_months = (
        _identified_customers(orders)
        .filter(F.col(ORDER_DATE).isNotNull())
        .groupBy(CUSTOMER_UNIQUE_ID, period_start("month", ORDER_DATE).alias("month"))
        .agg(
            F.sum(F.when(is_delivered(), F.col("total_payment_value"))).alias("revenue")
        )
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
        )
    )
    cohort_age = F.expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohorts = customer_months.groupBy(
        "cohort_month", cohort_age.alias("months_since")
    ).agg(
        F.count("*").alias("active_customers"), sum_or_zero("revenue").alias("revenue")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    retention = cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": safe_divide(F.col("active_customers"), cohort_size),
        }
    )
    return retention.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "retention",
        "revenue",
    )


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Compute RFM measures per customer from delivered orders, with recency relative to the latest purchase overall."""
    customer_metrics = materialize(
        _identified_customers(orders)
        .filter(is_delivered() & F.col(ORDER_DATE).isNotNull())
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.max(ORDER_DATE).alias("latest"),
            F.count("*").alias("frequency"),
            total("total_payment_value").alias("monetary"),
        )
    )
    (latest_epoch_day,) = customer_metrics.agg(F.max(F.unix_date("latest"))).first()
    recency = (F.lit(latest_epoch_day).cast("int") - F.unix_date("latest")).alias(
        "recency_days"
    )
    return customer_metrics.select(CUSTOMER_UNIQUE_ID, recency, "frequency", "monetary")


def rfm_scores(measures: DataFrame, num_bands: int = 5) -> DataFrame:
    """Score `rfm_measures` from 1 to `num_bands` by the share of customers with a strictly worse value.

    Ties get the same score. Only each score's exact lower threshold is collected, which avoids ranking customers.
    """
    measure_exprs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    unpivoted = measures.select(
        [expr.alias(name) for name, expr in measure_exprs.items()]
    ).unpivot([], None, "name", "merit")
    counts = cumulative_counts(unpivoted, ["name"], "merit")
    score_expr = F.expr(f"1 + {num_bands} * below div in_group").alias("score")
    thresholds = sorted(
        counts.groupBy("name", score_expr).agg(F.min("merit")).collect()
    )
    scores: dict[str, Column] = dict.fromkeys(measure_exprs, F.lit(1))
    for name, score, threshold in thresholds:
        scores[name] = F.when(measure_exprs[name] >= threshold, score).otherwise(
            scores[name]
        )
    return measures.withColumns(scores)
