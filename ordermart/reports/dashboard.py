"""Dashboard measures computed entirely from stored marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordermart.reports import catalog, customers, delivery, sales

# Measure name -> (report function, source mart).
MEASURES = {
    "sales_overview": (sales.sales_overview, "fct_orders"),
    "revenue_trend": (sales.revenue_trend, "mart_daily_sales"),
    "rolling_daily_revenue": (sales.rolling_revenue, "mart_daily_sales"),
    "fulfilment_stage_times": (delivery.stage_times, "fct_orders"),
    "review_scores_by_delay": (delivery.review_scores_by_delay, "fct_orders"),
    "open_order_backlog": (delivery.open_order_backlog, "fct_orders"),
    "category_comparison": (
        catalog.category_comparison,
        "mart_product_category_performance",
    ),
    "customer_acquisition": (customers.customer_acquisition, "mart_customer_summary"),
    "repeat_customers": (customers.repeat_customers, "fct_orders"),
    "customer_segments": (customers.customer_segments, "mart_customer_summary"),
    "high_value_customers": (customers.high_value_customers, "mart_customer_summary"),
    "customer_cohort_retention": (customers.cohort_retention, "fct_orders"),
}


def compute_dashboard_measure(marts: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Compute the named measure in `MEASURES` from the given marts, usually the published ones."""
    report_fn, mart_name = MEASURES[name]
    return report_fn(marts[mart_name])
