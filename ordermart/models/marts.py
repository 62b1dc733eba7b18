"""The materialized layer: a star schema of three dimensions and two facts, plus three reporting marts.

Revenue has two definitions. Daily and customer revenue use payment values, while category revenue uses
item prices, so the totals may not reconcile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import mean, total, sum_or_zero
from ordermart.functions.orders import is_delivered
from ordermart.models.intermediate import (
    CATEGORY,
    ENGLISH_CATEGORY,
    ENRICHED_ITEM_COLUMNS,
    fan_out_items_by_translation,
)
from ordermart.sources import schemas

# Descriptive attributes belong in the dimensions and are excluded from the fact tables.
DESCRIPTIVE_COLUMNS = (
    "customer_city",
    "customer_state",
    "seller_city",
    "seller_state",
    CATEGORY,
    ENGLISH_CATEGORY,
)

PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Return one row per staged customer record, without deduplicating on `customer_unique_id`."""
    return customers.select(*schemas.CUSTOMERS.columns)


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Return one row per staged seller, including sellers without sales."""
    return sellers.select(*schemas.SELLERS.columns)


def dim_products(enriched_products: DataFrame) -> DataFrame:
    """Return products with their original and English category names and numeric attributes."""
    return enriched_products.select(
        "product_id", CATEGORY, ENGLISH_CATEGORY, *PRODUCT_MEASURES
    )


def fct_orders(enriched_orders: DataFrame) -> DataFrame:
    """Return one row per order, with delivery metrics and item, payment and review totals."""
    return enriched_orders.drop(*DESCRIPTIVE_COLUMNS)


def fct_order_items(
    items: DataFrame,
    customer_orders: DataFrame,
    products: DataFrame,
    translations: DataFrame,
) -> DataFrame:
    """Return the enriched order items without their descriptive columns.

    Built from staging because Spark can't eliminate the joins that only supply descriptive columns: it doesn't
    know that their join keys are unique.
    """
    order_items = fan_out_items_by_translation(items, products, translations)
    columns = [
        column for column in ENRICHED_ITEM_COLUMNS if column not in DESCRIPTIVE_COLUMNS
    ]
    return order_items.join(customer_orders, "order_id", "left").select(columns)


def _aggregate_measures(
    df: DataFrame, key: str, measures: Mapping[str, Column], only: Sequence[str]
) -> DataFrame:
    return df.groupBy(key).agg(
        *[measures[name].alias(name) for name in only or measures]
    )


def mart_daily_sales(orders: DataFrame, only: Sequence[str] = ()) -> DataFrame:
    """Aggregate delivered orders by purchase date.

    If `only` selects a subset of measures, `orders` needs just the input columns for those measures.
    """
    measures = {
        "order_count": F.count("*"),
        "customer_count": F.count_distinct("customer_unique_id"),
        "item_count": F.sum("item_count"),
        "total_revenue": total("total_payment_value"),
        "average_order_value": mean("total_payment_value"),
        "total_freight_value": total("total_freight_value"),
        "average_delivery_days": F.avg("delivery_days"),
        "average_review_score": F.avg("average_review_score"),
        "late_delivery_count": F.count_if("is_late_delivery"),
    }
    return _aggregate_measures(
        orders.filter(is_delivered()), "order_purchase_date", measures, only
    )


def mart_customer_summary(orders: DataFrame, only: Sequence[str] = ()) -> DataFrame:
    """Summarize the order history of each unique customer.

    Only delivered orders count towards revenue; the rest of the history covers every status.
    If `only` selects a subset of measures, `orders` needs just the input columns for those measures.
    """
    delivered_value = F.when(is_delivered(), F.col("total_payment_value"))
    measures = {
        "first_order_date": F.min("order_purchase_date"),
        "latest_order_date": F.max("order_purchase_date"),
        "total_order_count": F.count("*"),
        "delivered_order_count": F.count_if(is_delivered()),
        "lifetime_revenue": sum_or_zero(delivered_value),
        "average_delivered_order_value": mean(delivered_value),
        "average_review_score": F.avg("average_review_score"),
        "late_delivery_count": F.count_if("is_late_delivery"),
    }
    return _aggregate_measures(orders, "customer_unique_id", measures, only)


def mart_product_category_performance(
    items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate delivered items by English category. Items with no matching product group under null, not 'unknown'."""
    return (
        items.filter(is_delivered())
        .join(products, "product_id", "left")
        .groupBy(ENGLISH_CATEGORY)
        .agg(
            F.count("*").alias("item_count"),
            *[
                F.count_distinct(f"{entity}_id").alias(f"{entity}_count")
                for entity in ("order", "product", "seller")
            ],
            total("price").alias("total_product_revenue"),
            total("freight_value").alias("total_freight_value"),
            total("total_item_value").alias("total_item_value"),
            mean("price").alias("average_item_price"),
        )
    )
