"""Report entry points that query an export directory. Each reads only the tables it needs."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.marts import mart_customer_summary, mart_daily_sales
from ordermart.models.warehouse import Warehouse
from ordermart.reports import (
    catalog,
    customers,
    delivery,
    estimates,
    payments,
    places,
    revisions,
    sales,
)
from ordermart.scratch import materialize
from ordermart.sources.exports import read_source
from ordermart.sources.logs import as_detail_log, extract_table_changes
from ordermart.sources.store import TableStore


def _load_orders(
    spark: SparkSession, data_dir: str, **include_flags: bool
) -> DataFrame:
    return Warehouse.from_exports(spark, data_dir).orders(**include_flags)


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, volume, order value, delivery performance and review score for delivered orders."""
    return sales.sales_overview(
        _load_orders(spark, data_dir, items=True, payments=True, reviews=True)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue, orders and items per day, week and month, with growth."""
    orders = _load_orders(spark, data_dir, items=True, payments=True)
    return sales.revenue_trend(
        mart_daily_sales(orders, only=["total_revenue", "order_count", "item_count"])
    )


def rolling_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with 7-day and 28-day moving averages and a year-to-date total."""
    return sales.rolling_revenue(
        mart_daily_sales(
            _load_orders(spark, data_dir, payments=True), only=["total_revenue"]
        )
    )


def regional_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered orders, customers and revenue by state and month, with subtotals."""
    return sales.regional_rollup(
        _load_orders(spark, data_dir, customer=True, payments=True)
    )


def category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue, volume and price."""
    return catalog.category_comparison(
        Warehouse.from_exports(spark, data_dir).category_performance()
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by delivered revenue in each category."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    return catalog.top_products(
        *warehouse.pick("stg_order_items", "stg_orders", "stg_products")
    )


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's volume, revenue, on-time performance and review score."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    return catalog.seller_performance(
        *warehouse.pick("stg_sellers", "stg_order_items"),
        warehouse.orders(reviews=True)
    )


def customer_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative customers per month."""
    customer_summary = mart_customer_summary(
        _load_orders(spark, data_dir, customer=True), only=["first_order_date"]
    )
    return customers.customer_acquisition(customer_summary)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat customer count and rate, and the average days to a second order."""
    return customers.repeat_customers(_load_orders(spark, data_dir, customer=True))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and lifetime revenue by order count band."""
    orders = _load_orders(spark, data_dir, customer=True, payments=True)
    return customers.customer_segments(
        mart_customer_summary(orders, only=["total_order_count", "lifetime_revenue"])
    )


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by lifetime revenue."""
    orders = _load_orders(spark, data_dir, customer=True, payments=True)
    return customers.high_value_customers(
        mart_customer_summary(orders, only=customers.HIGH_VALUE_MEASURES)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each acquisition cohort."""
    return customers.cohort_retention(
        _load_orders(spark, data_dir, customer=True, payments=True)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(
        customers.rfm_measures(
            _load_orders(spark, data_dir, customer=True, payments=True)
        )
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly delivered revenue by payment method."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    return payments.payment_method_mix(
        *warehouse.pick("stg_order_payments", "stg_orders")
    )


def paid_versus_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments don't match the value of their items."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    return payments.paid_versus_billed(
        *warehouse.pick("stg_orders", "stg_order_items", "stg_order_payments")
    )


def delivery_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery times and late share by seller state and customer state."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    return delivery.lane_performance(
        warehouse.orders(customer=True),
        *warehouse.pick("stg_order_items", "stg_sellers")
    )


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approval, handling and transit hours by purchase month."""
    return delivery.stage_times(_load_orders(spark, data_dir))


def review_scores_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by delivery delay band."""
    return delivery.review_scores_by_delay(_load_orders(spark, data_dir, reviews=True))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, overdue and awaiting-carrier orders for each day."""
    return delivery.open_order_backlog(
        Warehouse.from_exports(spark, data_dir)["stg_orders"]
    )


def zip_prefix_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one location, city and state per zip code prefix."""
    return places.area_centres(
        Warehouse.from_exports(spark, data_dir)["stg_geolocation"]
    )


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight and delivery time by the distance between seller and customer."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    coordinates = materialize(places.area_coordinates(warehouse["stg_geolocation"]))
    return delivery.freight_by_distance(
        warehouse["stg_order_items"],
        warehouse.orders(),
        *warehouse.pick("stg_customers", "stg_sellers"),
        coordinates
    )


def approx_customer_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily customer sketches and merge them to estimate distinct customers per period."""
    daily_sketches = estimates.daily_reach(_load_orders(spark, data_dir, customer=True))
    return estimates.customer_reach(
        TableStore.open(spark, output).write("daily_reach", daily_sketches)
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times for each customer state."""
    return estimates.delivery_percentiles(_load_orders(spark, data_dir, customer=True))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products and sellers that account for roughly 0.5% or more of all units."""
    return estimates.best_sellers(
        Warehouse.from_exports(spark, data_dir)["stg_order_items"]
    )


def allocate_payments_to_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments to items so that paid revenue can be reported by product, category and seller."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    return payments.allocate_payments(
        *warehouse.pick("stg_order_items", "stg_order_payments")
    )


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue change into volume, price, and gained and lost products."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    return catalog.revenue_bridge(
        *warehouse.pick("stg_order_items", "stg_orders", "stg_products")
    )


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sync's restatements of daily order counts and revenue."""
    source_names = ("shop_orders", "order_payments", "order_changes", "detail_changes")
    orders, order_payments, order_log, detail_log = (
        read_source(spark, data_dir, name) for name in source_names
    )
    order_changes = extract_table_changes(
        as_detail_log(order_log), "shop_orders", "synced_at"
    )
    payment_changes = extract_table_changes(detail_log, "order_payments", "synced_at")
    return revisions.sales_restatements(
        orders, order_payments, order_changes, payment_changes
    )
