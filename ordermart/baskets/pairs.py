"""Find co-purchased product pairs without enumerating every pair in very large baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import safe_divide
from ordermart.operators.frames import skew_safe_join
from ordermart.scratch import materialize

# Approximate number of products per task when a basket's self-join is sharded.
PRODUCTS_PER_SHARD = 512
MAX_SHARDS = 256


def build_basket_members(items: DataFrame) -> DataFrame:
    """Materialize one row per order and product, with the order's distinct product count as `basket_size`."""
    members_df = (
        items.filter("product_id IS NOT NULL AND order_id IS NOT NULL")
        .select("order_id", "product_id")
        .distinct()
    )
    basket_sizes_df = members_df.groupBy("order_id").agg(
        F.count("*").alias("basket_size")
    )
    return materialize(skew_safe_join(members_df, basket_sizes_df, "order_id", "inner"))


def _self_join_on_basket(prefix: DataFrame) -> DataFrame:
    """Self-join `prefix` by basket into pairs where `a.product_id < b.product_id`. Large baskets are salted."""
    num_shards = F.least(
        F.ceil(F.col("basket_size") / PRODUCTS_PER_SHARD), F.lit(MAX_SHARDS)
    )
    product_struct = F.struct("product_id", "orders", "largest")
    left_df = prefix.select(
        "order_id",
        F.pmod(F.xxhash64("product_id"), num_shards).alias("shard"),
        product_struct.alias("a"),
    )
    right_df = prefix.select(
        "order_id",
        F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
        product_struct.alias("b"),
    )
    return left_df.join(right_df, ["order_id", "shard"]).filter(
        "a.product_id < b.product_id"
    )


def find_frequent_pairs(members_df: DataFrame) -> DataFrame:
    """Return product pairs that share at least two baskets, with `pair_orders`, `orders_a` and `orders_b`.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). The smaller of two shared baskets cannot
    be either product's largest, so each product's largest basket is excluded from candidate generation.
    The largest basket overall and products sold only once generate no candidates, and a bulk order only
    compares products that also occur in a larger one. A single lookup then completes each pair's count.
    """
    multi_product_df = members_df.filter("basket_size > 1")
    product_stats_df = materialize(
        members_df.groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.max(F.struct("basket_size", "order_id")).alias("largest"),
        )
        .filter("orders > 1")
    )
    prefix = multi_product_df.join(product_stats_df, "product_id").filter(
        "order_id != largest.order_id"
    )
    # The only shared basket the prefix filter can exclude is the smaller of the two products' largest baskets.
    lookup_key = F.expr("""IF(a.largest <= b.largest,
              struct(a.largest.order_id, b.product_id),
              struct(b.largest.order_id, a.product_id))""")
    candidates_df = (
        _self_join_on_basket(prefix)
        .groupBy(
            F.expr("a.product_id AS product_a"),
            F.expr("b.product_id AS product_b"),
            F.expr("a.orders AS orders_a"),
            F.expr("b.orders AS orders_b"),
            lookup_key["order_id"].alias("order_id"),
            lookup_key["product_id"].alias("product_id"),
        )
        .agg(F.count("*").alias("seen"))
    )
    pair_counts_df = skew_safe_join(
        candidates_df, multi_product_df, ["order_id", "product_id"]
    ).selectExpr(
        "product_a",
        "product_b",
        "seen + IF(basket_size IS NULL, 0, 1) AS pair_orders",
        "orders_a",
        "orders_b",
    )
    return pair_counts_df.filter("pair_orders > 1")


def compute_pair_lift(items: DataFrame) -> DataFrame:
    """Return `find_frequent_pairs` with `lift`: observed co-occurrence divided by that expected under independence."""
    members_df = build_basket_members(items)
    basket_count = members_df.agg(F.count_distinct("order_id").cast("double")).scalar()
    denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return find_frequent_pairs(members_df).withColumn(
        "lift", safe_divide(F.col("pair_orders") * basket_count, denominator)
    )
