"""ML models exposed as queries over a folder of exports.

Predictions are backtests: models train on data known before a cutoff date and score later data, returning
predictions alongside actual outcomes. Trained models are saved to `output`, or to a work folder if it is not set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.learning import (
    categories,
    comments,
    complaints,
    delivery,
    demand,
    hubs,
    offers,
    retention,
    segments,
)
from ordermart.learning.training import save_model
from ordermart.models.warehouse import Warehouse
from ordermart.reports.customers import rfm_measures
from ordermart.reports.places import area_coordinates
from ordermart.scratch import materialize
from ordermart.sources.exports import read_source
from ordermart.sources.store import TableStore

DEFAULT_CUTOFF = date(2023, 7, 1)
DEFAULT_FORECAST_START = date(2023, 9, 4)


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of late delivery for each order purchased on or after the cutoff."""
    features = materialize(
        delivery.build_order_features(Warehouse.from_exports(spark, data_dir))
    )
    model = delivery.train_late_model(features, cutoff)
    save_model(TableStore.open(spark, output), delivery.LATE_MODEL, model)
    return delivery.score_lateness(
        model, features.filter(F.col("purchased_on") >= cutoff)
    )


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the days until delivery for each order purchased on or after the cutoff."""
    features = materialize(
        delivery.build_order_features(Warehouse.from_exports(spark, data_dir))
    )
    model = delivery.train_days_model(features, cutoff)
    save_model(TableStore.open(spark, output), delivery.DAYS_MODEL, model)
    return delivery.score_days(model, features.filter(F.col("purchased_on") >= cutoff))


def classify_review_comments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of a low score from text alone for each comment created on or after the cutoff."""
    review_comments = comments.prepare_review_comments(
        read_source(spark, data_dir, "order_reviews")
    )
    model = comments.train_comment_model(review_comments, cutoff)
    save_model(TableStore.open(spark, output), comments.COMMENT_MODEL, model)
    return comments.score_comments(
        model, review_comments.filter(F.col("created_on") >= cutoff)
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of a repeat purchase within 180 days for each customer known at the cutoff."""
    orders = Warehouse.from_exports(spark, data_dir).orders(customer=True)
    model = retention.train_repeat_model(orders, cutoff)
    save_model(TableStore.open(spark, output), retention.REPEAT_MODEL, model)
    return retention.score_repeat(
        model, retention.build_customer_features(orders, cutoff)
    )


def suggest_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its measurements and return it alongside the current category."""
    return categories.suggest_categories(
        Warehouse.from_exports(spark, data_dir)["stg_products"]
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Return each category's forecast and actual units for the eight weeks starting at the cutoff."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    weekly_units = demand.aggregate_weekly_units(
        *warehouse.pick("stg_order_items", "stg_orders", "stg_products"), cutoff
    )
    return demand.forecast_demand(weekly_units, cutoff)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the top ten product recommendations for each customer, based on purchases before the cutoff."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    orders = warehouse.orders(customer=True).filter(
        F.col("order_purchase_date") < cutoff
    )
    history = offers.build_purchase_history(
        warehouse["stg_order_items"], orders, warehouse["stg_products"]
    )
    return TableStore.open(spark, output).write(
        "recommendations", offers.recommend(history)
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    orders = Warehouse.from_exports(spark, data_dir).orders(
        customer=True, payments=True
    )
    return segments.cluster_customers(rfm_measures(orders))


def delivery_hub_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to eight hub locations near order destinations."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    coordinates = area_coordinates(warehouse["stg_geolocation"])
    return hubs.place_hubs(
        hubs.build_demand_points(
            *warehouse.pick("stg_orders", "stg_customers"), coordinates
        )
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of negative review comments, with their share and lift in each product category."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    review_comments = comments.prepare_review_comments(warehouse.raw["order_reviews"])
    return complaints.summarize_complaint_topics(
        review_comments, *warehouse.pick("stg_order_items", "stg_products")
    )
