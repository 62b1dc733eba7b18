"""The 110 data quality rules that a build must pass before it is published."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ordermart.quality.reconciliation import reconcile_payments
from ordermart.quality.rules import (
    AcceptedValues,
    NoRows,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from ordermart.sources.schemas import ORDER_STATUSES, REVIEW_SCORES


def build_rules(
    model: str,
    key: str | None = None,
    filled: Sequence[str] = (),
    parents: Mapping[str, str] | None = None,
) -> list[Rule]:
    """Build a model's rules: a unique, non-null `key`, non-null `filled` columns, and foreign keys to `parents`."""
    return [
        *([NotNull(model, key), Unique(model, key)] if key else []),
        *[NotNull(model, column) for column in filled],
        *[
            Relationship(model, column, parent)
            for column, parent in (parents or {}).items()
        ],
    ]


def _unreconciled_orders(models: Mapping[str, DataFrame]) -> DataFrame:
    return reconcile_payments(models["stg_order_payments"], models["fct_orders"])


STAGING_RULES = (
    *build_rules(
        "stg_customers", "customer_id", filled=["customer_unique_id", "customer_state"]
    ),
    *build_rules(
        "stg_orders",
        "order_id",
        filled=["customer_id", "order_status"],
        parents={"customer_id": "stg_customers"},
    ),
    AcceptedValues("stg_orders", "order_status", ORDER_STATUSES),
    *build_rules(
        "stg_order_items",
        "order_item_key",
        filled=[
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "freight_value",
        ],
        parents={
            "order_id": "stg_orders",
            "product_id": "stg_products",
            "seller_id": "stg_sellers",
        },
    ),
    *build_rules("stg_products", "product_id"),
    *build_rules("stg_sellers", "seller_id", filled=["seller_state"]),
    *build_rules(
        "stg_order_payments",
        "order_payment_key",
        filled=[
            "order_id",
            "payment_sequential",
            "payment_type",
            "payment_installments",
            "payment_value",
        ],
        parents={"order_id": "stg_orders"},
    ),
    *build_rules(
        "stg_order_reviews",
        "order_review_key",
        filled=["review_id", "order_id", "review_score"],
        parents={"order_id": "stg_orders"},
    ),
    AcceptedValues("stg_order_reviews", "review_score", REVIEW_SCORES),
    *build_rules(
        "stg_product_category_translation",
        "product_category_name",
        filled=["product_category_name_english"],
    ),
    *build_rules(
        "stg_geolocation",
        filled=[
            "geolocation_zip_code_prefix",
            "geolocation_latitude",
            "geolocation_longitude",
            "geolocation_city",
            "geolocation_state",
        ],
    ),
)

INTERMEDIATE_RULES = (
    *build_rules(
        "int_products_enriched", "product_id", filled=["product_category_name_english"]
    ),
    *build_rules(
        "int_order_items_enriched",
        "order_item_key",
        filled=[
            "order_id",
            "customer_id",
            "product_id",
            "seller_id",
            "total_item_value",
        ],
    ),
    *build_rules(
        "int_order_payments_aggregated", "order_id", filled=["total_payment_value"]
    ),
    *build_rules(
        "int_order_items_aggregated", "order_id", filled=["total_order_item_value"]
    ),
    *build_rules(
        "int_order_reviews_aggregated", "order_id", filled=["average_review_score"]
    ),
    *build_rules(
        "int_orders_enriched",
        "order_id",
        filled=[
            "customer_id",
            "order_status",
            "item_count",
            "total_order_item_value",
            "total_payment_value",
        ],
    ),
)

MART_RULES = (
    *build_rules(
        "dim_customers", "customer_id", filled=["customer_unique_id", "customer_state"]
    ),
    *build_rules(
        "dim_products", "product_id", filled=["product_category_name_english"]
    ),
    *build_rules("dim_sellers", "seller_id", filled=["seller_state"]),
    *build_rules(
        "fct_orders",
        "order_id",
        filled=[
            "customer_id",
            "order_status",
            "total_order_item_value",
            "total_payment_value",
        ],
        parents={"customer_id": "dim_customers"},
    ),
    NoRows(
        "fct_orders", "total_payment_value", _unreconciled_orders, label="reconciles"
    ),
    *build_rules(
        "fct_order_items",
        "order_item_key",
        filled=["order_id", "total_item_value"],
        parents={
            "order_id": "fct_orders",
            "customer_id": "dim_customers",
            "product_id": "dim_products",
            "seller_id": "dim_sellers",
        },
    ),
    *build_rules("mart_daily_sales", "order_purchase_date", filled=["total_revenue"]),
    *build_rules(
        "mart_product_category_performance",
        "product_category_name_english",
        filled=["total_product_revenue"],
    ),
    *build_rules(
        "mart_customer_summary", "customer_unique_id", filled=["lifetime_revenue"]
    ),
)

ALL_RULES = (*STAGING_RULES, *INTERMEDIATE_RULES, *MART_RULES)

# The source can't enforce uniqueness of these keys, because they are derived by cleaning, concatenating or joining.
DERIVED_KEY_RULES = (
    Unique("stg_order_reviews", "order_review_key"),
    Unique("stg_product_category_translation", "product_category_name"),
    Unique("dim_products", "product_id"),
    Unique("fct_order_items", "order_item_key"),
)
