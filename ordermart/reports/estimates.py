"""Approximate aggregations using mergeable sketches, whose size is fixed regardless of row count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import explode_periods, seconds_between
from ordermart.functions.orders import DELIVERED, PURCHASED_AT, is_delivered

# 2^14 HyperLogLog registers give a standard error of 0.8% in about 8 KB.
REACH_SKETCH_BITS = 14

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
MAX_TRACKED_IDS = 10_000

# Tracking this many IDs keeps the frequent-items sketch's count error below 0.05% of all rows.
TRACKED_IDS = 6_000
SKETCH_MERGE_GROUPS = 256


def daily_reach(orders: DataFrame) -> DataFrame:
    """Return the delivered order count and a HyperLogLog sketch of customers for each purchase date."""
    delivered_orders = orders.filter(is_delivered()).dropna(
        subset=["customer_unique_id", "order_purchase_date"]
    )
    # Hash first so that empty-string IDs are counted; the sketch would otherwise skip them.
    customer_sketch = F.hll_sketch_agg(
        F.xxhash64("customer_unique_id"), REACH_SKETCH_BITS
    )
    return delivered_orders.groupBy("order_purchase_date").agg(
        F.count("*").alias("order_count"), customer_sketch.alias("buyers")
    )


def customer_reach(
    daily_sketches: DataFrame,
    grains: tuple[str, ...] = ("day", "week", "month", "year"),
) -> DataFrame:
    """Roll up `daily_reach` to orders and approximate customers per period. Exact distinct counts are not additive."""
    return (
        daily_sketches.select("*", explode_periods("order_purchase_date", grains))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def delivery_percentiles(
    orders: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of purchase-to-delivery time in seconds for each customer state."""
    delivered_orders = orders.filter(is_delivered()).dropna(
        subset=[PURCHASED_AT, DELIVERED]
    )
    probabilities = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(
        seconds_between(PURCHASED_AT, DELIVERED), probabilities, MAX_TRACKED_IDS
    )
    return delivered_orders.groupBy("customer_state").agg(
        F.count("*").alias("order_count"),
        *[
            quantiles[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(percents)
        ],
    )


def best_sellers(items: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return products and sellers estimated to account for at least `min_share` of all units.

    The default includes every ID with at least 0.5% of units and none with less than 0.4%. Only sketches are
    shuffled: each task sketches its own partition, and the results are merged in two stages.
    """
    entity_ids = items.selectExpr(
        "product_id AS product", "seller_id AS seller"
    ).unpivot([], None, "kind", "id")
    sketches = (
        entity_ids.withColumn(
            "merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS
        )
        .groupBy("kind", "merge_group")
        .agg(
            F.count("*").alias("units"),
            F.expr(f"approx_top_k_accumulate(id, {TRACKED_IDS}) AS sketch"),
        )
        .groupBy("kind")
        .agg(
            F.sum("units").alias("units"),
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_IDS}) AS sketch"),
        )
    )
    top_k = sketches.selectExpr(
        "kind",
        "units",
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
    )
    heavy_hitters = top_k.filter(
        F.col("item").isNotNull() & (F.col("count") >= min_share * F.col("units"))
    )
    return heavy_hitters.selectExpr(
        "kind", "item AS entity_id", "count AS approx_item_count"
    )
