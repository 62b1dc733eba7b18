"""The model dependency graph and a registry for looking up models by name."""

import threading
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import TOTAL_TYPE, total
from ordermart.models import intermediate, marts, staging
from ordermart.operators.frames import create_literal_df, union_all
from ordermart.sources.exports import Exports


@dataclass(frozen=True)
class Model:
    """A transformation of the source tables, models or shared joins named in `inputs`.

    `stands_on` names a logical upstream model whose rows this model derives more cheaply instead of reading them.
    """

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    stands_on: str | None = None


_TRANSLATED_PRODUCTS = ("stg_products", "stg_product_category_translation")
_ORDER_TOTALS = (
    "int_order_items_aggregated",
    "int_order_payments_aggregated",
    "int_order_reviews_aggregated",
)

# Joins reused by several models. They are not models themselves, so they have no views or data quality rules.
SHARED_JOINS = {
    "orders_with_customers": Model(
        "intermediate", intermediate.with_customer, ("stg_orders", "stg_customers")
    ),
}

MODELS = {
    model.build.__name__: model
    for model in (
        Model("staging", staging.stg_customers, ("customers",)),
        Model("staging", staging.stg_geolocation, ("geolocation",)),
        Model("staging", staging.stg_products, ("products",)),
        Model("staging", staging.stg_sellers, ("sellers",)),
        Model("staging", staging.stg_orders, ("shop_orders",)),
        Model("staging", staging.stg_order_items, ("order_items",)),
        Model("staging", staging.stg_order_payments, ("order_payments",)),
        Model("staging", staging.stg_order_reviews, ("order_reviews",)),
        Model(
            "staging",
            staging.stg_product_category_translation,
            ("product_category_translation",),
        ),
        Model("intermediate", intermediate.int_products_enriched, _TRANSLATED_PRODUCTS),
        Model(
            "intermediate",
            intermediate.int_order_items_enriched,
            (
                "stg_order_items",
                "orders_with_customers",
                "int_products_enriched",
                "stg_sellers",
            ),
        ),
        Model(
            "intermediate",
            intermediate.int_order_items_aggregated,
            ("stg_order_items", *_TRANSLATED_PRODUCTS),
            stands_on="int_order_items_enriched",
        ),
        Model(
            "intermediate",
            intermediate.int_order_payments_aggregated,
            ("stg_order_payments",),
        ),
        Model(
            "intermediate",
            intermediate.int_order_reviews_aggregated,
            ("stg_order_reviews",),
        ),
        Model(
            "intermediate",
            intermediate.int_orders_enriched,
            ("orders_with_customers", *_ORDER_TOTALS),
        ),
        Model("marts", marts.dim_customers, ("stg_customers",)),
        Model("marts", marts.dim_products, ("int_products_enriched",)),
        Model("marts", marts.dim_sellers, ("stg_sellers",)),
        Model("marts", marts.fct_orders, ("int_orders_enriched",)),
        Model(
            "marts",
            marts.fct_order_items,
            ("stg_order_items", "orders_with_customers", *_TRANSLATED_PRODUCTS),
            stands_on="int_order_items_enriched",
        ),
        Model("marts", marts.mart_daily_sales, ("fct_orders",)),
        Model("marts", marts.mart_customer_summary, ("fct_orders",)),
        Model(
            "marts",
            marts.mart_product_category_performance,
            ("fct_order_items", "dim_products"),
        ),
    )
}
_ALL_NODES = ChainMap(MODELS, SHARED_JOINS)

MARTS = tuple(name for name, model in MODELS.items() if model.layer == "marts")
VIEWS = tuple(name for name in MODELS if name not in MARTS)
REPORTING_MARTS = tuple(name for name in MARTS if name.startswith("mart_"))
STAR_SCHEMA = tuple(name for name in MARTS if name not in REPORTING_MARTS)

# The column summed as each mart's control total, used to reconcile two builds.
CONTROL_COLUMNS = {
    "fct_orders": "total_payment_value",
    "fct_order_items": "total_item_value",
    "mart_daily_sales": "total_revenue",
    "mart_customer_summary": "lifetime_revenue",
    "mart_product_category_performance": "total_product_revenue",
}


def upstream_of(name: str) -> set[str]:
    """Return all models that `name` depends on, directly or transitively."""
    model = _ALL_NODES[name]
    parents = {
        parent for parent in (*model.inputs, model.stands_on) if parent in _ALL_NODES
    }
    return parents.union(*map(upstream_of, parents)) - set(SHARED_JOINS)


class Warehouse(Mapping[str, DataFrame]):
    """A registry of models over the `raw` tables. Models in `stored` are read from there; the rest are built lazily.

    `keep_join` is called once per required shared join with its name and DataFrame, and may materialize it.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        stored: Mapping[str, DataFrame] | None = None,
        keep_join: Callable[[str, DataFrame], DataFrame] | None = None,
    ):
        self.raw = raw
        self.stored = {} if stored is None else stored
        self._views: dict[str, DataFrame] = {}
        self._keep_join = keep_join
        self._joining = threading.Lock()

    @classmethod
    def from_exports(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Create a warehouse over a directory of Parquet exports, with no materialized models."""
        return cls(Exports(spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        if name in MARTS:
            return self.build(name)
        if name not in self._views:
            self._views[name] = self.build(name)
        return self._views[name]

    def __contains__(self, name: object) -> bool:
        return name in MODELS

    def __iter__(self) -> Iterator[str]:
        return iter(MODELS)

    def __len__(self) -> int:
        return len(MODELS)

    def build(self, name: str) -> DataFrame:
        """Build the model from its inputs, even if it is already materialized."""
        self.open_sources([name])
        model = _ALL_NODES[name]
        return model.build(*map(self._input, model.inputs))

    def _input(self, name: str) -> DataFrame:
        if name not in SHARED_JOINS:
            return self[name] if name in MODELS else self.raw[name]
        with self._joining:
            if name not in self._views:
                df = self.build(name)
                self._views[name] = self._keep_join(name, df) if self._keep_join else df
        return self._views[name]

    def open_sources(self, names: Iterable[str]) -> None:
        """Open all source exports for these models in one batch, rather than individually on first access."""
        if isinstance(self.raw, Exports):
            self.raw.open({table for name in names for table in self._sources_of(name)})

    def _sources_of(self, name: str) -> Iterator[str]:
        for source in _ALL_NODES[name].inputs:
            if source not in _ALL_NODES:
                yield source
            elif source not in self.stored:
                yield from self._sources_of(source)

    def pick(self, *names: str) -> list[DataFrame]:
        """Return the named models, opening their sources in one batch."""
        self.open_sources(names)
        return [self[name] for name in names]

    def orders(
        self,
        *,
        customer: bool = False,
        items: bool = False,
        payments: bool = False,
        reviews: bool = False,
    ) -> DataFrame:
        """Build `int_orders_enriched` with only the requested joins, to avoid reading the other tables."""
        join_options = [
            (customer, "stg_customers", intermediate.with_customer),
            (items, "int_order_items_aggregated", intermediate.with_totals),
            (payments, "int_order_payments_aggregated", intermediate.with_totals),
            (reviews, "int_order_reviews_aggregated", intermediate.with_reviews),
        ]
        joins = {model: join for enabled, model, join in join_options if enabled}
        self.open_sources(["stg_orders", *joins])
        orders = intermediate.with_delivery_metrics(self["stg_orders"])
        for model, join in joins.items():
            orders = join(orders, self[model])
        return orders

    def order_items(self, *, order: bool = False) -> DataFrame:
        """Return the rows of `fct_order_items` with only item columns, plus order columns if `order` is set."""
        items = intermediate.fan_out_items_by_translation(
            *self.pick("stg_order_items", *_TRANSLATED_PRODUCTS)
        )
        return items.join(self["stg_orders"], "order_id", "left") if order else items

    def category_performance(self) -> DataFrame:
        """Build the category mart from staging, skipping the customer join that only `fct_order_items` needs."""
        return marts.mart_product_category_performance(
            self.order_items(order=True), self["int_products_enriched"]
        )


def register_views(
    models: Mapping[str, DataFrame], names: Iterable[str] = VIEWS
) -> None:
    """Register the models as temporary views in the current session, without materializing them."""
    for name in names:
        models[name].createOrReplaceTempView(name)


def compute_model_stats(
    models: Mapping[str, DataFrame], names: Iterable[str] = MODELS
) -> DataFrame:
    """Return each model's layer, row count and control total."""
    names = list(names)
    amount_dfs = [
        models[name].selectExpr(
            f"'{name}' AS model",
            f"CAST({CONTROL_COLUMNS.get(name, 'NULL')} AS {TOTAL_TYPE}) AS amount",
        )
        for name in names
    ]
    stats = (
        union_all(amount_dfs)
        .groupBy("model")
        .agg(F.count("*").alias("rows"), total("amount").alias("total"))
    )
    layers = [(name, MODELS[name].layer) for name in names]
    return (
        create_literal_df(stats.sparkSession, layers, "model string, layer string")
        .join(stats, "model", "left")
        .selectExpr(
            "model", "layer", "coalesce(rows, 0) AS row_count", "total AS control_total"
        )
    )


def compute_mart_stats(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total of each mart in `stored`."""
    stats = compute_model_stats(stored, [name for name in MARTS if name in stored])
    return stats.selectExpr("model AS mart", "row_count", "control_total")
