"""Generate top-k product recommendations for each customer.

The model is a mixture. With probability `category_weight` a customer buys from a category they have bought
from before, and otherwise from the whole catalogue. Within either scope (the `shelf` column), products are
weighted by buyer count. A customer's best products therefore rank near the top of a few scopes, so only
those candidates are scored, avoiding a cross join of customers and products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.orders import CUSTOMER_UNIQUE_ID
from ordermart.models.intermediate import CATEGORY
from ordermart.operators.frames import broadcast_if_small, skew_safe_join
from ordermart.operators.ordered import CumulativeSum, prefix_scan, assign_range_slices
from ordermart.scratch import materialize

GLOBAL_SCOPE = "all"

# Products per page of a scope's popularity ranking. Most customers need only the first page.
PAGE_SIZE = 64
# A page takes about 5 KB.
MAX_BROADCAST_PAGES = 10_000


def build_purchase_history(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct customer-product pairs in `orders`, with each product's category scope as `shelf`."""
    purchases = (
        items.join(orders, "order_id")
        .select(CUSTOMER_UNIQUE_ID, "product_id")
        .dropna()
        .distinct()
    )
    scope = F.concat_ws(":", F.lit("category"), CATEGORY).alias("shelf")
    return purchases.join(products, "product_id", "left").select(
        CUSTOMER_UNIQUE_ID, "product_id", scope
    )


def _add_global_scope(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", F.explode(F.array("shelf", F.lit(GLOBAL_SCOPE))))


def _build_popularity_pages(history: DataFrame) -> DataFrame:
    """Rank each scope's `products` by descending buyer count, one row per `page`, with its total `shelf_buyers`."""
    products = _add_global_scope(
        history.groupBy("shelf", "product_id").agg(F.count("*").alias("buyers"))
    )
    sort_cols = ["fewer_buyers", "product_id"]
    sliced = assign_range_slices(
        products.withColumn("fewer_buyers", -F.col("buyers")), ["shelf"], sort_cols
    )
    totals = {
        "rank": CumulativeSum(F.lit(1)),
        "shelf_buyers": CumulativeSum(F.col("buyers"), running=False),
    }
    return (
        prefix_scan(sliced, ["shelf"], sort_cols, totals)
        .groupBy("shelf", "shelf_buyers", F.expr(f"(rank - 1) div {PAGE_SIZE} AS page"))
        .agg(F.collect_list(F.struct("rank", "product_id", "buyers")).alias("products"))
    )


def _select_candidate_pages(history: DataFrame, top_k: int) -> DataFrame:
    """Select pages per customer and scope, down to a rank (`depth`) that covers `top_k` unpurchased products."""
    purchase_counts = (
        _add_global_scope(history)
        .groupBy(CUSTOMER_UNIQUE_ID, "shelf")
        .agg(F.count("*").alias("owned"))
    )
    return (
        purchase_counts.withColumn(
            "taste",
            F.col("owned")
            / F.max("owned").over(Window.partitionBy(CUSTOMER_UNIQUE_ID)),
        )
        .withColumn("depth", F.col("owned") + top_k)
        .withColumn(
            "page", F.expr(f"explode(sequence(0, (depth - 1) div {PAGE_SIZE}))")
        )
    )


def recommend(
    history: DataFrame, top_k: int = 10, category_weight: float = 0.5
) -> DataFrame:
    """Return each customer's `top_k` highest-scoring products among those purchased only by other customers."""
    history = materialize(history)
    global_score = (1 - category_weight) * F.col("buyers") / max(history.count(), 1)
    category_score = (
        category_weight * F.col("taste") * F.col("buyers") / F.col("shelf_buyers")
    )
    score = global_score + F.when(
        F.col("shelf") != GLOBAL_SCOPE, category_score
    ).otherwise(0.0)
    candidate_pages = _select_candidate_pages(history, top_k)
    pages = materialize(_build_popularity_pages(history))
    join_keys = ["shelf", "page"]
    # Every customer needs the first global page, so broadcast first pages when they fit to avoid a skewed shuffle.
    first_pages = broadcast_if_small(pages.filter("page = 0"), MAX_BROADCAST_PAGES)
    candidates = (
        skew_safe_join(
            candidate_pages.filter("page = 0"), first_pages, join_keys, "inner"
        )
        .unionByName(
            skew_safe_join(
                candidate_pages.filter("page > 0"), pages, join_keys, "inner"
            )
        )
        .select(
            CUSTOMER_UNIQUE_ID,
            "shelf",
            "shelf_buyers",
            "taste",
            "depth",
            F.inline("products"),
        )
        .filter("rank <= depth")
        .groupBy(CUSTOMER_UNIQUE_ID, "product_id")
        .agg(F.max(score).alias("score"))
        .join(history, [CUSTOMER_UNIQUE_ID, "product_id"], "left_anti")
    )
    position = F.row_number().over(
        Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(F.desc("score"), "product_id")
    )
    ranked = candidates.select(
        CUSTOMER_UNIQUE_ID, position.alias("position"), "product_id", "score"
    )
    return ranked.filter(F.col("position") <= top_k)
