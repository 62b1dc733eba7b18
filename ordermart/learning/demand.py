"""Forecast weekly units per category from its recent demand level and a growth rate pooled across categories.

Most categories have too few sales to estimate a reliable individual trend. The pooled growth rate is estimated
within categories, so a new category launch is not mistaken for growth in existing ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import days_between
from ordermart.functions.money import coalesce_zero, safe_divide
from ordermart.functions.orders import PURCHASED_AT
from ordermart.models.intermediate import CATEGORY
from ordermart.scratch import materialize

HALF_LIFE_WEEKS = 20


def aggregate_weekly_units(
    items: DataFrame, orders: DataFrame, products: DataFrame, start_date: date
) -> DataFrame:
    """Count `units` sold per category for each `week` with sales. Week 0 begins on `start_date`."""
    order_weeks = orders.select(
        "order_id",
        F.floor(days_between(F.lit(start_date), PURCHASED_AT) / 7)
        .cast("int")
        .alias("week"),
    )
    sold_items = items.join(order_weeks.dropna(), "order_id").join(
        products.filter(F.col(CATEGORY).isNotNull()), "product_id"
    )
    return sold_items.groupBy(CATEGORY, "week").agg(F.count("*").alias("units"))


def _fill_missing_weeks(
    categories: DataFrame,
    weekly_units: DataFrame,
    first_week: Column | int,
    last_week: int,
) -> DataFrame:
    week_spine = categories.withColumn(
        "week", F.explode(F.sequence(F.lit(first_week), F.lit(last_week)))
    )
    return week_spine.join(weekly_units, [CATEGORY, "week"], "left").withColumn(
        "units", coalesce_zero("units")
    )


def _estimate_demand_levels(history: DataFrame) -> DataFrame:
    """Compute exponentially weighted demand statistics for each category.

    Returns mean units (`level`), mean week (`centre`), week variance (`spread`) and the covariance of week and
    units (`rise`). All weeks since the first sale are included, with recent weeks weighted more heavily. Units
    are smoothed with a three-week rolling median because bulk orders are poor predictors of future demand.
    """
    filled_history = _fill_missing_weeks(
        history.groupBy(CATEGORY).agg(F.min("week").alias("launch")),
        history,
        F.col("launch"),
        -1,
    )
    rolling_window = Window.partitionBy(CATEGORY).orderBy("week").rowsBetween(-1, 1)
    smoothed = filled_history.withColumn(
        "units", F.percentile("units", 0.5).over(rolling_window)
    )
    week = F.col("week")
    units = F.col("units")
    weight = F.pow(2, F.col("week") / HALF_LIFE_WEEKS)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    return smoothed.groupBy(CATEGORY).agg(
        weighted_mean(units).alias("level"),
        weighted_mean(week).alias("centre"),
        (weighted_mean(F.pow(week, 2)) - F.pow(weighted_mean(week), 2)).alias("spread"),
        (
            weighted_mean(week * units) - weighted_mean(week) * weighted_mean(units)
        ).alias("rise"),
    )


def forecast_demand(
    weekly_units: DataFrame, start_date: date, weeks: int = 8
) -> DataFrame:
    """Return `forecast_items` and `actual_items` for `weeks` weeks from `start_date`, fitting on all earlier weeks."""
    weekly_units = materialize(weekly_units)
    levels = materialize(_estimate_demand_levels(weekly_units.filter("week < 0")))
    (growth_rate,) = levels.agg(
        coalesce_zero(safe_divide(F.sum("rise"), F.expr("sum(level * spread)")))
    ).first()
    forecast = F.col("level") * (1 + growth_rate * (F.col("week") - F.col("centre")))
    return _fill_missing_weeks(levels, weekly_units, 0, weeks - 1).select(
        CATEGORY,
        F.date_add(F.lit(start_date), 7 * F.col("week")).alias("week_start"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_items"),
        F.col("units").alias("actual_items"),
    )
