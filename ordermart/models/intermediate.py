"""Intermediate models: staging tables joined together and aggregated to order grain.

All joins preserve unmatched rows, and child tables are aggregated before they are joined to orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import coalesce_zero, total
from ordermart.functions.orders import (
    ORDER_TIMESTAMP_COLUMNS,
    PURCHASED_AT,
    delay_days,
    delivery_days,
    is_late,
)
from ordermart.functions.text import cleaned
from ordermart.operators.checks import check_unique
from ordermart.operators.dimensions import join_dimension
from ordermart.operators.frames import broadcast_if_small
from ordermart.operators.groups import aggregate_groups

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
UNKNOWN_CATEGORY = "unknown"

# Maximum number of categories with duplicate translations to collect and inline in the query plan.
MAX_INLINED_CATEGORIES = 200

ENRICHED_ITEM_COLUMNS = (
    "order_item_key",
    "order_id",
    "order_item_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "product_id",
    CATEGORY,
    ENGLISH_CATEGORY,
    "seller_id",
    "seller_city",
    "seller_state",
    "order_status",
    *ORDER_TIMESTAMP_COLUMNS,
    "shipping_limit_date",
    "price",
    "freight_value",
    "total_item_value",
)


def int_products_enriched(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the English category to each product, defaulting to 'unknown'.

    A category with multiple translations duplicates its products. Deduplicating here would hide the ambiguity
    from the uniqueness tests, which are meant to block it from being published.
    """
    measures = [
        column for column in products.columns if column not in ("product_id", CATEGORY)
    ]
    english_category = F.coalesce(ENGLISH_CATEGORY, F.lit(UNKNOWN_CATEGORY)).alias(
        ENGLISH_CATEGORY
    )
    return products.join(translations, CATEGORY, "left").select(
        "product_id", CATEGORY, english_category, *measures
    )


def with_item_value(items: DataFrame) -> DataFrame:
    """Add `total_item_value`, which is null if either price or freight is null."""
    return items.withColumn("total_item_value", F.col("price") + F.col("freight_value"))


def find_duplicated_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return the products that `int_products_enriched` duplicates, with their number of `copies`.

    Inputs may be raw tables. The translations are evaluated eagerly: a valid catalogue has no duplicates, and
    knowing that at planning time lets Spark eliminate every join with this result, along with its shuffles.
    """
    duplicate_categories = check_unique(
        translations.select(cleaned(CATEGORY).alias("name")), "name"
    )
    category_counts = duplicate_categories.take(MAX_INLINED_CATEGORIES + 1)
    if len(category_counts) > MAX_INLINED_CATEGORIES:
        matched = products.join(
            duplicate_categories, cleaned(CATEGORY) == F.col("name")
        )
        return matched.selectExpr("product_id", "int(occurrences) AS copies")
    copies = F.coalesce(
        *[F.when(cleaned(CATEGORY) == name, count) for name, count in category_counts],
        F.lit(1),
    )
    return products.select("product_id", copies.alias("copies")).filter("copies > 1")


def fan_out_items_by_translation(
    items: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return items at the grain of `int_order_items_enriched`, for models that don't need its descriptive columns."""
    with_copies = items.join(
        broadcast_if_small(find_duplicated_products(products, translations)),
        "product_id",
        "left",
    )
    exploded = with_copies.withColumn(
        "copies", F.expr("explode(array_repeat(0, coalesce(copies, 1)))")
    )
    return with_item_value(exploded.drop("copies"))


def int_order_items_enriched(
    items: DataFrame,
    customer_orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Denormalize each item with its order, customer, enriched product and seller."""
    # The wide order columns are joined last so that they aren't carried through the other shuffles.
    with_dimensions = join_dimension(
        items, products, "product_id", [CATEGORY, ENGLISH_CATEGORY]
    )
    with_dimensions = join_dimension(
        with_dimensions, sellers, "seller_id", ["seller_city", "seller_state"]
    )
    enriched = with_dimensions.join(customer_orders, "order_id", "left")
    return with_item_value(enriched).select(*ENRICHED_ITEM_COLUMNS)


def int_order_items_aggregated(
    items: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Aggregate enriched items into counts, product value and freight per order."""
    return aggregate_groups(
        fan_out_items_by_translation(items, products, translations),
        "order_id",
        lambda count_distinct: [
            F.count("*").alias("item_count"),
            count_distinct("product_id").alias("distinct_product_count"),
            count_distinct("seller_id").alias("distinct_seller_count"),
            total("price").alias("total_product_value"),
            total("freight_value").alias("total_freight_value"),
            total("total_item_value").alias("total_order_item_value"),
        ],
    )


def int_order_payments_aggregated(payments: DataFrame) -> DataFrame:
    """Aggregate payments into record and payment type counts, maximum installments and total value per order."""
    return aggregate_groups(
        payments,
        "order_id",
        lambda count_distinct: [
            F.count("*").alias("payment_record_count"),
            count_distinct("payment_type").alias("payment_type_count"),
            F.max("payment_installments").alias("max_payment_installments"),
            total("payment_value").alias("total_payment_value"),
        ],
    )


def int_order_reviews_aggregated(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews into a count, score statistics and latest timestamps per order.

    The two timestamps may come from different reviews.
    """
    return reviews.groupBy("order_id").agg(
        F.count("*").alias("review_count"),
        F.avg("review_score").alias("average_review_score"),
        F.min("review_score").alias("minimum_review_score"),
        F.max("review_score").alias("maximum_review_score"),
        F.max("review_creation_date").alias("latest_review_date"),
        F.max("review_answer_timestamp").alias("latest_review_answer_timestamp"),
    )


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add the purchase date and delivery metrics to staged orders, with or without customer columns."""
    return orders.select(
        *[column for column in orders.columns if column not in ORDER_TIMESTAMP_COLUMNS],
        PURCHASED_AT,
        F.to_date(PURCHASED_AT).alias("order_purchase_date"),
        *ORDER_TIMESTAMP_COLUMNS[1:],
        delivery_days().alias("delivery_days"),
        delay_days().alias("delivery_delay_days"),
        is_late().alias("is_late_delivery"),
    )


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's unique ID, city and state to each order."""
    leading_columns = (
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
    )
    other_columns = [
        column for column in orders.columns if column not in leading_columns
    ]
    return orders.join(customers, "customer_id", "left").select(
        *leading_columns, *other_columns
    )


def with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Join item or payment totals to orders, defaulting missing totals to 0."""
    measures = {
        column: coalesce_zero(column)
        for column in totals.columns
        if column != "order_id"
    }
    return orders.join(totals, "order_id", "left").withColumns(measures)


def with_reviews(orders: DataFrame, review_totals: DataFrame) -> DataFrame:
    """Join review metrics to orders. They stay null for unreviewed orders so that averages ignore them."""
    return orders.join(review_totals, "order_id", "left")


def int_orders_enriched(
    customer_orders: DataFrame,
    item_totals: DataFrame,
    payment_totals: DataFrame,
    review_totals: DataFrame,
) -> DataFrame:
    """Return every order with its customer, delivery metrics and item, payment and review totals."""
    # The three joins on order_id are consecutive, so they share a single shuffle of the orders.
    enriched = with_delivery_metrics(customer_orders)
    return with_reviews(
        with_totals(with_totals(enriched, item_totals), payment_totals), review_totals
    )
