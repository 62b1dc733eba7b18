"""Connected components and PageRank on the product co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.baskets.links import CopurchaseGraph
from ordermart.baskets.pairs import build_basket_members
from ordermart.functions.money import coalesce_zero
from ordermart.operators.frames import skew_safe_join
from ordermart.operators.graph import connected_components
from ordermart.scratch import materialize

# Iterations within one query plan reuse the basket member shuffles, but longer plans are slow to optimize.
ITERATIONS_PER_CHECKPOINT = 4


def find_connected_components(items: DataFrame) -> DataFrame:
    """Group products into connected components, linking products that share at least two orders."""
    members_df = build_basket_members(items)
    graph = CopurchaseGraph(members_df)
    components_df = materialize(
        connected_components(materialize(graph.spanning_edges()))
    ).toDF("product_id", "component")
    component_stats_df = components_df.groupBy("component").agg(
        F.min("product_id").alias("smallest"), F.count("*").alias("size")
    )
    return (
        members_df.select("product_id")
        .distinct()
        .join(
            skew_safe_join(components_df, component_stats_df, "component"),
            "product_id",
            "left",
        )
        .join(graph.link_counts(), "product_id", "left")
        .select(
            "product_id",
            F.coalesce("smallest", "product_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            coalesce_zero("link_count").alias("link_count"),
        )
    )


def _assign_numeric_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Materialize `df` with unique non-negative IDs, which are much cheaper to shuffle and sort than string IDs."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()))


def _build_transition_weights(
    multi_product_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Build the weighted bipartite edges between products (`node`) and intermediate nodes (`pot`).

    Each basket is an intermediate node: a product contributes a fraction of its score (`pays`) and receives
    the basket's full total (`draws` = 1). To cancel its own contributions, each product also has a private
    intermediate node with a negative ID, whose total is subtracted once per basket.
    """
    linked_df = products_df.filter("weight > 0").withColumn("pays", 1 / F.col("weight"))
    indexed_members_df = multi_product_df.join(
        _assign_numeric_ids(multi_product_df.select("order_id").distinct(), "pot"),
        "order_id",
    )
    basket_edges_df = indexed_members_df.join(linked_df, "product_id").selectExpr(
        "node", "pot", "pays", "1L AS draws"
    )
    return basket_edges_df.union(
        linked_df.selectExpr("node", "-1 - node", "pays", "-baskets")
    )


def _propagate_scores(
    scores_df: DataFrame, transitions_df: DataFrame, base_score: float, damping: float
) -> DataFrame:
    totals_df = (
        skew_safe_join(transitions_df, scores_df, "node", "inner")
        .groupBy("pot")
        .agg(F.expr("sum(score * pays) AS content"))
    )
    incoming_score = F.expr("sum(content * draws)")
    return (
        skew_safe_join(transitions_df, totals_df, "pot", "inner")
        .groupBy("node")
        .agg((base_score + damping * incoming_score).alias("score"))
    )


def compute_product_pagerank(
    items: DataFrame, damping: float = 0.85, num_iterations: int = 10
) -> DataFrame:
    """Compute weighted PageRank, where an edge's weight is the number of orders containing both products.

    Scores propagate through baskets rather than product pairs, so each iteration is linear in the number of items.
    Products without edges (dangling nodes) distribute their score uniformly and all receive the same score.
    """
    members_df = build_basket_members(items)
    multi_product_df = members_df.filter("basket_size > 1").select(
        "order_id", "product_id"
    )
    degree_aggs = F.expr("sum(basket_size - 1) AS weight"), F.expr(
        "count_if(basket_size > 1) AS baskets"
    )
    products_df = _assign_numeric_ids(
        members_df.groupBy("product_id").agg(*degree_aggs), "node"
    )
    product_count, dangling_count = products_df.agg(
        F.count("*"), F.expr("count_if(weight = 0)")
    ).first()
    transitions_df = materialize(
        _build_transition_weights(multi_product_df, products_df)
    )
    base_score = uniform_score = 1 / max(product_count, 1)
    scores_df = products_df.select("node", F.lit(base_score).alias("score"))
    for iteration in range(1, num_iterations + 1):
        base_score = (
            1 - damping + damping * dangling_count * base_score
        ) * uniform_score
        scores_df = _propagate_scores(scores_df, transitions_df, base_score, damping)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df)
    product_stats_df = products_df.join(
        CopurchaseGraph(members_df).neighbour_counts(), "product_id", "left"
    )
    return product_stats_df.join(scores_df, "node", "left").select(
        "product_id",
        coalesce_zero("neighbour_count").alias("neighbour_count"),
        F.coalesce("score", F.lit(base_score)).alias("score"),
    )
