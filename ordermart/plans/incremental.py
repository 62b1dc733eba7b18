"""Incrementally update stored marts after a sync by recomputing only the affected rows.

Changes propagate from the raw tables to the order fact, and from the order fact to the customer summary.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermart.functions.orders import CUSTOMER_UNIQUE_ID
from ordermart.models.intermediate import find_duplicated_products
from ordermart.models.marts import mart_customer_summary
from ordermart.models.warehouse import Warehouse
from ordermart.operators.changes import DELETED, build_replacement_changes
from ordermart.operators.keys import KeySet
from ordermart.scratch import materialize
from ordermart.session import run_concurrently
from ordermart.sources.intervals import VersionInterval
from ordermart.sources.schemas import SOURCES
from ordermart.sources.store import TableStore

Tables = Mapping[str, DataFrame]

ORDER_INPUTS = ("shop_orders", "customers", "order_payments", "order_reviews")
FACT_INPUTS = (*ORDER_INPUTS, "order_items", "products", "product_category_translation")

# Sort keys for the raw tables, so that an update's key lookups can skip data. Secondary columns split large orders.
LOOKUP_SORT_KEYS = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_row_id"),
}


@dataclass(frozen=True)
class IncrementalTable:
    """An incrementally maintained table that `build` computes from `inputs` in the same or another store.

    Given a version interval, `narrow` finds the keys whose rows may have changed and filters the inputs to
    what is needed to rebuild them. `sorted_by` holds the lookup keys used by the downstream table.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[[Tables], DataFrame]
    narrow: Callable[[VersionInterval], tuple[KeySet, Tables]]
    sorted_by: tuple[str, ...] = ()

    def update(self, source: TableStore, store: TableStore) -> DataFrame:
        """Update the table in `store` to match a full build from `source`, and return it.

        The store tracks which source version the table reflects. A full refresh runs on the first
        update, and after the table or one of its inputs has been overwritten.
        """
        version = source.version
        interval = self._since_last_update(source, store)
        if interval is None:
            table = store.stage(self.name, self.build(source), self.sorted_by)
        elif interval.is_unchanged(self.inputs):
            return store[self.name]
        else:
            affected, inputs = self.narrow(interval)
            key_columns = affected.keys.columns
            changes = build_replacement_changes(
                affected.keys, self.build(inputs), key_columns, sequence=version
            )
            table = store.stage_merge(self.name, changes, key_columns)
        lineage = {
            "source": source.root,
            "inputs": list(self.inputs),
            "origin": list(table.origin),
        }
        store.commit(
            {self.name: table},
            {f"basis:{self.name}": lineage, f"source_version:{self.name}": version},
        )
        return store[self.name]

    def _since_last_update(
        self, source: TableStore, store: TableStore
    ) -> VersionInterval | None:
        if self.name not in store:
            return None
        lineage = {
            "source": source.root,
            "inputs": list(self.inputs),
            "origin": list(store.tables[self.name].origin),
        }
        if store.notes.get(f"basis:{self.name}") != lineage:
            return None
        interval = VersionInterval(
            source.at(store.notes[f"source_version:{self.name}"]), source
        )
        return interval if interval.has_only_merges(self.inputs) else None


def get_baseline_versions(store: TableStore) -> list[TableStore]:
    """Return the source versions that the next updates of the tables in `store` will compare against."""
    incremental_tables = [name for name in store if f"basis:{name}" in store.notes]
    return [
        TableStore(
            store.spark,
            store.notes[f"basis:{name}"]["source"],
            store.notes[f"source_version:{name}"],
        )
        for name in incremental_tables
    ]


def _orders_with_changed_details(interval: VersionInterval) -> list[DataFrame]:
    """Return orders whose own row, customer, payments or reviews changed. A reassigned review affects both orders."""
    return [
        *[
            interval.changes(name)
            for name in ("shop_orders", "order_payments", "order_reviews")
        ],
        interval.earlier_rows("order_reviews", "review_row_id"),
        interval.before.read(
            "shop_orders", interval.changed_keys("customers", "customer_id")
        ),
    ]


def _orders_with_changed_items(interval: VersionInterval) -> list[DataFrame]:
    """Return orders whose items changed, or whose products now match a different number of translations."""
    changed_product_ids = interval.changed_keys("products", "product_id")
    duplicates_before, duplicates_after = (
        find_duplicated_products(
            snapshot.read("products", changed_product_ids),
            snapshot["product_category_translation"],
        )
        for snapshot in (interval.before, interval.after)
    )
    changed_counts = (
        duplicates_before.union(duplicates_after)
        .groupBy("product_id", "copies")
        .count()
        .filter("count = 1")
    )
    return [
        interval.changes("order_items"),
        interval.before.read("order_items", KeySet.of([changed_counts], "product_id")),
    ]


def _filter_to_orders(
    raw: TableStore, table_names: Sequence[str], order_dfs: list[DataFrame]
) -> tuple[KeySet, Tables]:
    """Filter the raw tables to the given orders and their child rows, customers and products, reading each once."""
    order_ids = KeySet.of(
        [df.filter("order_id IS NOT NULL") for df in order_dfs], "order_id"
    )
    order_tables = [name for name in table_names if "order_id" in SOURCES[name].columns]
    filtered = run_concurrently(
        raw.spark, lambda name: materialize(raw.read(name, order_ids)), order_tables
    )
    filtered["customers"] = raw.read(
        "customers", KeySet.of([filtered["shop_orders"]], "customer_id")
    )
    if "products" in table_names:
        filtered["products"] = materialize(
            raw.read("products", KeySet.of([filtered["order_items"]], "product_id"))
        )
        filtered["product_category_translation"] = raw["product_category_translation"]
    return order_ids, filtered


ORDER_FACT = IncrementalTable(
    "fct_orders",
    FACT_INPUTS,
    build=lambda raw: Warehouse(raw)["fct_orders"],
    narrow=lambda interval: _filter_to_orders(
        interval.after,
        FACT_INPUTS,
        _orders_with_changed_details(interval) + _orders_with_changed_items(interval),
    ),
    sorted_by=(CUSTOMER_UNIQUE_ID, "order_id"),
)

# The order fact without its item totals, for when only the customer summary is maintained.
CUSTOMER_ORDERS = IncrementalTable(
    "customer_orders",
    ORDER_INPUTS,
    build=lambda raw: Warehouse(raw).orders(customer=True, payments=True, reviews=True),
    narrow=lambda interval: _filter_to_orders(
        interval.after, ORDER_INPUTS, _orders_with_changed_details(interval)
    ),
    sorted_by=(CUSTOMER_UNIQUE_ID, "order_id"),
)


def customer_summary(fact: IncrementalTable = ORDER_FACT) -> IncrementalTable:
    """Define the incremental customer summary, sourced from the store that holds `fact`."""

    def filter_to_affected_customers(
        interval: VersionInterval,
    ) -> tuple[KeySet, Tables]:
        # Dates and means can't be updated from deltas, so fully recompute each changed order's old and new customer.
        changed_orders = [
            interval.earlier_rows(fact.name, "order_id"),
            interval.changes(fact.name).filter(f"NOT {DELETED}"),
        ]
        customer_ids = KeySet.of(changed_orders, CUSTOMER_UNIQUE_ID)
        return customer_ids, {fact.name: interval.after.read(fact.name, customer_ids)}

    return IncrementalTable(
        "mart_customer_summary",
        (fact.name,),
        lambda marts: mart_customer_summary(marts[fact.name]),
        filter_to_affected_customers,
    )
