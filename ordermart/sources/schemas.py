"""Schemas and keys for the nine source tables and the two replication logs."""

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(12,2)"
TIME = "timestamp_ntz"

# Valid order statuses and review scores.
ORDER_STATUSES = (
    "approved",
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)
REVIEW_SCORES = (1, 2, 3, 4, 5)

STATE_LENGTH = 2


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class SourceTable:
    """Schema and constraints of a table in the operational database.

    `identity` is a surrogate key column assigned at load time and absent from exports and logged rows. `required`
    and primary key columns are non-nullable. `state` is the column holding a two-letter state code.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...]
    identity: str | None = None
    required: tuple[str, ...] = ()
    state: str | None = None

    @property
    def exported_columns(self) -> dict[str, str]:
        """The columns in a CSV file or logged row, which exclude the identity column."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != self.identity
        }


CUSTOMERS = SourceTable(
    "customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
    },
    primary_key=("customer_id",),
    required=("customer_unique_id",),
    state="customer_state",
)
GEOLOCATION = SourceTable(
    "geolocation",
    {
        "geolocation_id": "bigint",
        "geolocation_zip_code_prefix": "int",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    primary_key=("geolocation_id",),
    identity="geolocation_id",
    state="geolocation_state",
)
PRODUCTS = SourceTable(
    "products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    primary_key=("product_id",),
)
SELLERS = SourceTable(
    "sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "int",
        "seller_city": "string",
        "seller_state": "string",
    },
    primary_key=("seller_id",),
    state="seller_state",
)
ORDERS = SourceTable(
    "shop_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    primary_key=("order_id",),
    required=("customer_id",),
)
ITEMS = SourceTable(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    primary_key=("order_id", "order_item_id"),
)
PAYMENTS = SourceTable(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY,
    },
    primary_key=("order_id", "payment_sequential"),
)
REVIEWS = SourceTable(
    "order_reviews",
    {
        "review_row_id": "bigint",
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    primary_key=("review_row_id",),
    identity="review_row_id",
)
TRANSLATIONS = SourceTable(
    "product_category_translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
    primary_key=("product_category_name",),
)

SOURCES = {
    table.name: table
    for table in (
        CUSTOMERS,
        GEOLOCATION,
        PRODUCTS,
        SELLERS,
        ORDERS,
        ITEMS,
        PAYMENTS,
        REVIEWS,
        TRANSLATIONS,
    )
}

# The struct column in the detail log that holds each table's changed row.
DETAIL_STRUCTS = {
    "customers": "customer_row",
    "order_items": "item_row",
    "order_payments": "payment_row",
    "order_reviews": "review_row",
    "products": "product_row",
    "sellers": "seller_row",
}

CHANGE_HEADER = {
    "change_id": "bigint",
    "changed_at": TIME,
    "synced_at": TIME,
    "operation": "string",
}

LOGS = {
    "order_changes": {**CHANGE_HEADER, **ORDERS.columns},
    "detail_changes": {
        **CHANGE_HEADER,
        "table_name": "string",
        "review_row_id": "bigint",
        **{
            column: f"struct<{to_ddl(SOURCES[table].exported_columns)}>"
            for table, column in DETAIL_STRUCTS.items()
        },
    },
}

# Schema of the CSV delivery archive, with one row per record. Record 0 of each file is its header.
CSV_RECORDS = {
    "record_id": "bigint",
    "load_number": "int",
    "table_name": "string",
    "file_name": "string",
    "record_number": "int",
    "record_text": "string",
}

DECLARED_COLUMNS = {
    **{name: table.columns for name, table in SOURCES.items()},
    **LOGS,
    "csv_records": CSV_RECORDS,
}
