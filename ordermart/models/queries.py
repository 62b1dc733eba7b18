"""Entry points that build each model from an export directory. Marts are materialized and read back."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.models import marts
from ordermart.models.warehouse import Warehouse, register_views
from ordermart.sources.exports import Exports
from ordermart.sources.store import TableStore

ORDERS_BY_LOCATION_AND_STATUS = """
    SELECT customer_state, customer_city, order_status,
           count(*) AS order_count,
           CAST(sum(total_payment_value) AS decimal(22,2)) AS total_payment_value,
           count(review_count) AS reviewed_order_count,
           count_if(is_late_delivery) AS late_delivery_count
    FROM int_orders_enriched
    GROUP BY customer_state, customer_city, order_status
"""


def _build_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Warehouse.from_exports(spark, data_dir)[name]


def _materialize_model(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    return TableStore.open(spark, output).write(
        name, _build_model(spark, data_dir, name)
    )


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with normalized cities and states."""
    return _build_model(spark, data_dir, "stg_customers")


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocation records with normalized cities and states."""
    return _build_model(spark, data_dir, "stg_geolocation")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with normalized categories and corrected column names."""
    return _build_model(spark, data_dir, "stg_products")


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with normalized cities and states."""
    return _build_model(spark, data_dir, "stg_sellers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with normalized statuses."""
    return _build_model(spark, data_dir, "stg_orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a surrogate key."""
    return _build_model(spark, data_dir, "stg_order_items")


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a surrogate key and normalized payment types."""
    return _build_model(spark, data_dir, "stg_order_payments")


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a surrogate key and trimmed comments."""
    return _build_model(spark, data_dir, "stg_order_reviews")


def stg_product_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized category names in both languages."""
    return _build_model(spark, data_dir, "stg_product_category_translation")


def int_products_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their English category."""
    return _build_model(spark, data_dir, "int_products_enriched")


def int_order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item with its order, customer, category and seller."""
    return _build_model(spark, data_dir, "int_order_items_enriched")


def int_order_items_aggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and values per order."""
    return _build_model(spark, data_dir, "int_order_items_aggregated")


def int_order_payments_aggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts and total value per order."""
    return _build_model(spark, data_dir, "int_order_payments_aggregated")


def int_order_reviews_aggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, score statistics and latest timestamps per order."""
    return _build_model(spark, data_dir, "int_order_reviews_aggregated")


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its customer location, delivery metrics and totals."""
    return _build_model(spark, data_dir, "int_orders_enriched")


def dim_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the customer dimension."""
    return _materialize_model(spark, data_dir, output, "dim_customers")


def dim_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the product dimension."""
    return _materialize_model(spark, data_dir, output, "dim_products")


def dim_sellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the seller dimension."""
    return _materialize_model(spark, data_dir, output, "dim_sellers")


def fct_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the order fact table."""
    return _materialize_model(spark, data_dir, output, "fct_orders")


def fct_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the order item fact table."""
    return _materialize_model(spark, data_dir, output, "fct_order_items")


def mart_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize daily revenue, customer counts, delivery times and review scores for delivered orders."""
    return _materialize_model(spark, data_dir, output, "mart_daily_sales")


def mart_customer_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize each unique customer's order history and lifetime revenue."""
    orders = Warehouse.from_exports(spark, data_dir).orders(
        customer=True, payments=True, reviews=True
    )
    return TableStore.open(spark, output).write(
        "mart_customer_summary", marts.mart_customer_summary(orders)
    )


def mart_product_category_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize volume, revenue, freight and average price of delivered items per English category."""
    categories = Warehouse.from_exports(spark, data_dir).category_performance()
    return TableStore.open(spark, output).write(
        "mart_product_category_performance", categories
    )


def query_model_views(
    spark: SparkSession, data_dir: str, sql: str = ORDERS_BY_LOCATION_AND_STATUS
) -> DataFrame:
    """Run SQL against the staging and intermediate views. The default query groups orders by location and status."""
    register_views(Warehouse(Exports(spark, data_dir).open()))
    return spark.sql(sql)
