"""Frequent itemset mining over the product categories in each order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.models.intermediate import CATEGORY
from ordermart.scratch import materialize


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return all category sets, of any size, that meet both the `min_orders` and `min_support` thresholds."""
    categorized_df = items.join(
        products.filter(F.col(CATEGORY).isNotNull()), "product_id"
    )
    # Basket size is bounded by the number of categories, regardless of how many items an order has.
    baskets_df = materialize(
        categorized_df.groupBy("order_id")
        .agg(F.collect_set(CATEGORY).alias("items"))
        .select("items")
    )
    basket_count = baskets_df.count()
    min_count = max(min_orders, math.ceil(min_support * basket_count))
    # FP-growth rounds minSupport up to a count, so subtract half an order to guard against floating-point error.
    support_threshold = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    itemsets_df = FPGrowth(minSupport=support_threshold).fit(baskets_df).freqItemsets
    return itemsets_df.filter(F.col("freq") >= min_count).select(
        F.sort_array("items").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )
