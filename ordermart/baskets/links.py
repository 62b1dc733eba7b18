"""Compute exact co-purchase counts without enumerating the product pairs in bulk orders.

Products that appear in the same set of bulk orders form an equivalence class. Bulk orders are compared at the
class level, so two orders of the same 100,000 products yield one class and no pairs. Product pairs are only
generated for non-bulk baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.baskets.pairs import find_frequent_pairs
from ordermart.operators.frames import sum_by_key, skew_safe_join
from ordermart.scratch import materialize

# Orders with more distinct products than this are bulk orders. The threshold does not affect results.
BULK_SIZE = 128


def _classes(bulk_df: DataFrame) -> DataFrame:
    """Map each bulk-order product to its `class` (the lowest member ID), with the class's `size` and `orders`."""
    # Fingerprint each product's set of orders with a 128-bit hash to avoid collecting the set.
    hash_columns = [
        F.bit_xor(F.xxhash64(F.lit(half), "order_id")).alias(half)
        for half in ("high", "low")
    ]
    products_df = materialize(
        bulk_df.groupBy("product_id").agg(*hash_columns, F.count("*").alias("orders"))
    )
    classes_df = products_df.groupBy("high", "low").agg(
        F.min("product_id").alias("class"), F.count("*").alias("size")
    )
    return materialize(
        skew_safe_join(products_df, classes_df, ["high", "low"], "inner").drop(
            "high", "low"
        )
    )


class CopurchaseGraph:
    """Graph linking products that share at least two baskets, built from `build_basket_members` output."""

    def __init__(self, members_df: DataFrame):
        self._members = members_df
        is_bulk = F.col("basket_size") > BULK_SIZE
        self._classes = _classes(members_df.filter(is_bulk))
        representatives_df = self._classes.filter("product_id = class")
        self._class_members = materialize(
            members_df.filter(is_bulk).join(
                representatives_df, "product_id", "left_semi"
            )
        )
        inter_class_df = (
            find_frequent_pairs(self._class_members)
            .join(
                representatives_df.selectExpr("class AS product_a", "size AS size_a"),
                "product_a",
            )
            .join(
                representatives_df.selectExpr("class AS product_b", "size AS size_b"),
                "product_b",
            )
            .selectExpr(
                "stack(2, product_a, product_b, size_b, product_b, product_a, size_a) AS (class, other, partners)",
                "pair_orders",
            )
        )
        intra_class_df = representatives_df.filter("orders > 1").selectExpr(
            "class", "class", "size - 1", "orders"
        )
        # Each product in `class` shares `pair_orders` (at least two) bulk orders with `partners` products in `other`.
        self._class_links = materialize(inter_class_df.union(intra_class_df))
        self._pairs = materialize(self._ordinary_pairs(members_df.filter(~is_bulk)))

    def _ordinary_pairs(self, non_bulk_df: DataFrame) -> DataFrame:
        """Count `in_ordinary` and `in_bulk` orders for pairs sharing two or more baskets, at least one non-bulk."""
        pair_keys = ["product_a", "product_b"]
        product_struct = F.struct("orders", "class", "product_id")
        with_class_df = non_bulk_df.join(self._classes, "product_id").select(
            "order_id", product_struct
        )
        pairs_df = with_class_df.toDF("order_id", "a").join(
            with_class_df.toDF("order_id", "b"), "order_id"
        )
        pairs_df = pairs_df.filter("a.product_id < b.product_id").groupBy(
            *map(F.expr, ["a.product_id AS product_a", "b.product_id AS product_b"]),
            *map(
                F.expr,
                ["least(a, b).class AS rarer", "greatest(a, b).class AS commoner"],
            ),
        )
        pairs_df = materialize(pairs_df.agg(F.count("*").alias("in_ordinary")))
        class_orders_df = self._class_members.select("product_id", "order_id")
        candidates_df = (
            pairs_df.select("rarer", "commoner")
            .distinct()
            .join(class_orders_df.toDF("rarer", "order_id"), "rarer")
        )
        shared_orders_df = candidates_df.join(
            class_orders_df.toDF("commoner", "order_id"),
            ["commoner", "order_id"],
            "left_semi",
        )
        bulk_counts_df = shared_orders_df.groupBy("rarer", "commoner").agg(
            F.count("*").alias("in_bulk")
        )
        mixed_pairs_df = skew_safe_join(
            pairs_df, bulk_counts_df, ["rarer", "commoner"], "inner"
        ).select(*pair_keys, "in_ordinary", "in_bulk")
        all_pairs_df = mixed_pairs_df.union(
            find_frequent_pairs(non_bulk_df).selectExpr(*pair_keys, "pair_orders", "0L")
        )
        return all_pairs_df.groupBy(pair_keys).agg(
            *[F.max(name).alias(name) for name in ("in_ordinary", "in_bulk")]
        )

    def _per_product(
        self, name: str, class_link_expr: str, pair_expr: str, *extra_dfs: DataFrame
    ) -> DataFrame:
        class_totals_df = self._class_links.groupBy("class").agg(
            F.expr(f"sum({class_link_expr}) AS {name}")
        )
        class_contribs_df = skew_safe_join(
            self._classes, class_totals_df, "class", "inner"
        ).select("product_id", name)
        pair_contribs_df = self._pairs.selectExpr(
            "explode(array(product_a, product_b)) AS product_id", f"{pair_expr} {name}"
        )
        return sum_by_key(
            [class_contribs_df, pair_contribs_df, *extra_dfs], "product_id"
        )

    def link_counts(self) -> DataFrame:
        """Return each linked product's degree: the number of products it shares at least two baskets with."""
        return self._per_product("link_count", "partners", "int(in_bulk < 2)")

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-purchased products for each product that has any.

        Derives total co-occurrences from basket sizes, then subtracts each link's repeat co-occurrences.
        """
        cooccurrences_df = self._members.filter("basket_size > 1").selectExpr(
            "product_id", "basket_size - 1 neighbour_count"
        )
        class_correction = "partners * (1 - pair_orders)"
        pair_correction = "int(in_bulk = 0) - in_ordinary"
        return self._per_product(
            "neighbour_count", class_correction, pair_correction, cooccurrences_df
        )

    def spanning_edges(self) -> DataFrame:
        """Return edges that preserve the graph's connected components, reducing each linked class to a star."""
        star_edges_df = skew_safe_join(
            self._classes,
            self._class_links.select("class").distinct(),
            "class",
            "left_semi",
        )
        pairs_df = self._pairs.select("product_a", "product_b")
        return pairs_df.union(star_edges_df.select("product_id", "class")).union(
            self._class_links.select("class", "other")
        )
