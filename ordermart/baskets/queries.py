"""Market basket queries over a directory of exports."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.baskets import itemsets, network, pairs
from ordermart.models.warehouse import Warehouse
from ordermart.sources.exports import read_source


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share at least two orders, with their lift."""
    return pairs.compute_pair_lift(read_source(spark, data_dir, "order_items"))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all category sets that are frequently bought in the same order."""
    warehouse = Warehouse.from_exports(spark, data_dir)
    return itemsets.find_frequent_category_sets(
        *warehouse.pick("stg_order_items", "stg_products")
    )


def copurchase_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of products that are repeatedly bought together."""
    return network.find_connected_components(
        read_source(spark, data_dir, "order_items")
    )


def copurchase_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return network.compute_product_pagerank(read_source(spark, data_dir, "order_items"))
