"""Staging models: one cleaned row per source row.

Nothing is filtered or deduplicated here, because the data tests need to see every source row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import cleaned, composite_key, state_code
from ordermart.sources import schemas
from ordermart.sources.schemas import SourceTable


def item_key() -> Column:
    return composite_key("order_id", "order_item_id")


def payment_key() -> Column:
    return composite_key("order_id", "payment_sequential")


def review_key() -> Column:
    """Build the review key. A review can cover multiple orders, so `review_id` alone is not unique."""
    return composite_key("review_id", "order_id")


def _clean_columns(table: SourceTable, **cleaners) -> list[Column | str]:
    """Return the table's columns, excluding the load-time row number, with `cleaners` applied by column name."""
    return [
        cleaners[name](name).alias(name) if name in cleaners else name
        for name in table.exported_columns
    ]


def stg_customers(customers: DataFrame) -> DataFrame:
    """Trim customer cities and uppercase their state codes."""
    return customers.select(
        _clean_columns(
            schemas.CUSTOMERS, customer_city=F.trim, customer_state=state_code
        )
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Trim seller cities and uppercase their state codes."""
    return sellers.select(
        _clean_columns(schemas.SELLERS, seller_city=F.trim, seller_state=state_code)
    )


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    """Normalize cities and states, and expand the abbreviated coordinate column names."""
    columns = _clean_columns(
        schemas.GEOLOCATION, geolocation_city=F.trim, geolocation_state=state_code
    )
    return geolocation.select(columns).withColumnsRenamed(
        {
            "geolocation_lat": "geolocation_latitude",
            "geolocation_lng": "geolocation_longitude",
        }
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Normalize product categories and correct the source's misspelt column names."""
    normalized = products.select(
        _clean_columns(schemas.PRODUCTS, product_category_name=cleaned)
    )
    return normalized.toDF(
        *[column.replace("_lenght", "_length") for column in normalized.columns]
    )


def stg_product_category_translation(translations: DataFrame) -> DataFrame:
    """Normalize category names in both languages. This can turn distinct source names into duplicates."""
    return translations.select(
        _clean_columns(
            schemas.TRANSLATIONS,
            product_category_name=cleaned,
            product_category_name_english=cleaned,
        )
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Normalize order statuses."""
    return orders.select(_clean_columns(schemas.ORDERS, order_status=cleaned))


def stg_order_items(items: DataFrame) -> DataFrame:
    """Add a surrogate key to order items."""
    return items.select(
        item_key().alias("order_item_key"), *_clean_columns(schemas.ITEMS)
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Add a surrogate key to payments and normalize payment types."""
    columns = _clean_columns(schemas.PAYMENTS, payment_type=cleaned)
    return payments.select(payment_key().alias("order_payment_key"), *columns)


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """Add a surrogate key to reviews and trim their comments."""
    columns = _clean_columns(
        schemas.REVIEWS, review_comment_title=F.trim, review_comment_message=F.trim
    )
    return reviews.select(review_key().alias("order_review_key"), *columns)
