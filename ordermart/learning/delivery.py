"""Predict, at purchase time, how long a delivery will take and whether it will be late."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import days_between
from ordermart.functions.money import coalesce_zero
from ordermart.functions.orders import (
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivery_days,
)
from ordermart.learning.training import fit, positive_probability
from ordermart.operators.frames import skew_safe_join
from ordermart.reports.delivery import shipping_distance_km
from ordermart.reports.places import area_coordinates, with_coordinates
from ordermart.scratch import materialize

LATE_MODEL = "late_delivery_model"
DAYS_MODEL = "delivery_days_model"

# All features are known at purchase time. Status and approval, carrier and delivery times would leak future data.
FEATURES = (
    "distance",
    "root_distance",
    "lacks_distance",
    "promise",
    "lacks_promise",
    "sellers",
    "items",
    "destination",
    "fortnight",
)
NUM_HASH_FEATURES = 512

MAX_PREDICTED_DAYS = 3650.0


def build_order_features(models: Mapping[str, DataFrame]) -> DataFrame:
    """Build the `FEATURES`, dates and labels for each order with a purchase timestamp.

    The labels `actual_days` and `actual_late` are null where unknown.
    """
    coordinates = materialize(area_coordinates(models["stg_geolocation"]))
    orders = (
        models["stg_orders"]
        .filter(F.col(PURCHASED_AT).isNotNull())
        .join(
            with_coordinates(models["stg_customers"], "customer", coordinates),
            "customer_id",
            "left",
        )
    )
    shipments = (
        models["stg_order_items"]
        .groupBy("order_id", "seller_id")
        .count()
        .join(
            with_coordinates(models["stg_sellers"], "seller", coordinates),
            "seller_id",
            "left",
        )
    )
    # Use the maximum distance: an order is complete when the shipment from its farthest seller arrives.
    shipment_stats = (
        skew_safe_join(shipments, orders, "order_id", "inner")
        .groupBy("order_id")
        .agg(
            F.max(shipping_distance_km()).alias("km"),
            F.count("*").alias("parcels"),
            F.sum("count").alias("units"),
        )
    )
    return orders.join(shipment_stats, "order_id", "left").select(
        "order_id",
        F.to_date(PURCHASED_AT).alias("purchased_on"),
        F.to_date(DELIVERED).alias("delivered_on"),
        delivery_days().alias("actual_days"),
        (F.col(DELIVERED) > F.col(ESTIMATED_DELIVERY_AT)).alias("actual_late"),
        (coalesce_zero("km") / 1000).alias("distance"),
        F.sqrt(coalesce_zero("km") / 1000).alias("root_distance"),
        F.isnull("km").cast("double").alias("lacks_distance"),
        F.log1p(
            F.greatest(days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT), F.lit(0))
        ).alias("promise"),
        F.isnull(ESTIMATED_DELIVERY_AT).cast("double").alias("lacks_promise"),
        F.log1p(coalesce_zero("parcels")).alias("sellers"),
        F.log1p(coalesce_zero("units")).alias("items"),
        F.col("customer_state").alias("destination"),
        F.floor(F.dayofyear(PURCHASED_AT) / 14).cast("string").alias("fortnight"),
    )


def _fit(
    features: DataFrame, cutoff: date, label_expr: str, estimator
) -> PipelineModel:
    training_orders = features.filter(
        (F.col("purchased_on") < cutoff) & (F.col("delivered_on") < cutoff)
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return fit(
        [hasher, estimator],
        training_orders.selectExpr(*FEATURES, f"CAST({label_expr} AS double) AS label"),
    )


def train_late_model(features: DataFrame, cutoff: date) -> PipelineModel:
    """Train a logistic regression for late delivery on the orders purchased and delivered before `cutoff`."""
    return _fit(
        features,
        cutoff,
        "actual_late",
        LogisticRegression(regParam=0.002, maxIter=20, weightCol="weight"),
    )


def train_days_model(features: DataFrame, cutoff: date) -> PipelineModel:
    """Train a single-pass ridge regression for delivery days on the orders purchased and delivered before `cutoff`.

    The label is log-transformed to reduce the influence of the long tail of delays.
    """
    ridge = LinearRegression(regParam=0.002, solver="normal", weightCol="weight")
    return _fit(
        features, cutoff, "IF(actual_days >= 0, log1p(actual_days), NULL)", ridge
    )


def score_lateness(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each order's `late_probability` and its actual outcome, if known."""
    return model.transform(features).select(
        "order_id", positive_probability().alias("late_probability"), "actual_late"
    )


def score_days(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each order's `predicted_days` and its actual delivery days, if known."""
    days = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(MAX_PREDICTED_DAYS)
    )
    return model.transform(features).select(
        "order_id", days.alias("predicted_days"), "actual_days"
    )
