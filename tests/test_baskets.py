"""Test market basket analysis against brute-force pair enumeration, including overlapping bulk orders."""

import random
from collections import Counter
from itertools import combinations

import pytest

from ordermart.baskets import links, network, pairs
from ordermart.baskets.itemsets import find_frequent_category_sets
from ordermart.operators.frames import create_literal_df
from tests.comparison import assert_rows_equal
from tests.metrics import measured

ITEMS_SCHEMA = "order_id string, product_id string"


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(2)
    catalogue = [f"p{i}" for i in range(90)]
    sizes = [60, 45, 45, *[rng.randint(1, 7) for _ in range(150)]]
    return {f"o{n}": rng.sample(catalogue, size) for n, size in enumerate(sizes)} | {
        "alone": ["rare"]
    }


@pytest.fixture(scope="module")
def together(baskets):
    return Counter(
        pair
        for products in baskets.values()
        for pair in combinations(sorted(products), 2)
    )


@pytest.fixture(scope="module")
def members(spark, baskets):
    items = [
        (order, product)
        for order, products in baskets.items()
        for product in [*products, products[0], None]
    ]
    return pairs.build_basket_members(create_literal_df(spark, items, ITEMS_SCHEMA))


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(pairs, "PRODUCTS_PER_SHARD", 5)


def test_frequent_pairs_match_brute_force(members, baskets, together, small_shards):
    order_counts = Counter(
        product for products in baskets.values() for product in products
    )
    expected = [
        (a, b, count, order_counts[a], order_counts[b])
        for (a, b), count in together.items()
        if count > 1
    ]
    assert_rows_equal(pairs.find_frequent_pairs(members), expected)


@pytest.mark.parametrize("bulk_size", [4, 40, 100])
def test_neighbour_and_link_counts(
    members, together, small_shards, monkeypatch, bulk_size
):
    monkeypatch.setattr(links, "BULK_SIZE", bulk_size)
    graph = links.CopurchaseGraph(members)
    assert_rows_equal(
        graph.neighbour_counts(),
        Counter(product for pair in together for product in pair).items(),
    )
    expected_link_counts = Counter(
        product for pair, count in together.items() if count > 1 for product in pair
    )
    assert_rows_equal(
        graph.link_counts().filter("link_count > 0"), expected_link_counts.items()
    )


def test_shuffle_is_linear_for_overlapping_bulk_orders(spark):
    bulk_orders_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS order_id", "string(id div 2) AS product_id"
    )
    extra_rows = [
        ("0", "once"),
        *((order, product) for order in "ab" for product in ("7", "outsider")),
    ]
    items_df = bulk_orders_df.union(create_literal_df(spark, extra_rows, ITEMS_SCHEMA))
    with measured(spark) as metrics:
        components = (
            network.find_connected_components(items_df)
            .groupBy("group_id", "group_size", "link_count")
            .count()
            .toArrow()
        )
        neighbours_df = links.CopurchaseGraph(
            pairs.build_basket_members(items_df)
        ).neighbour_counts()
        degree_counts = neighbours_df.groupBy("neighbour_count").count().toArrow()
    expected_connected = [
        ("0", 100_001, *rest) for rest in [(99_999, 99_999), (100_000, 1), (1, 1)]
    ]
    assert_rows_equal(components, [*expected_connected, ("once", 1, 0, 1)])
    assert_rows_equal(degree_counts, [(100_000, 100_000), (100_001, 1), (1, 1)])
    assert 0 < metrics["rows_shuffled"] < 40 * 200_000


def test_bulk_order_is_not_exploded_into_all_pairs(spark):
    bulk_order_df = spark.range(100_000).selectExpr(
        "'giant' AS order_id", "string(id) AS product_id"
    )
    small_order_df = create_literal_df(
        spark, [("small", "1"), ("small", "2"), ("small", "outsider")], ITEMS_SCHEMA
    )
    members_df = pairs.build_basket_members(bulk_order_df.union(small_order_df))
    assert_rows_equal(pairs.find_frequent_pairs(members_df), [("1", "2", 2, 2, 2)])
    degree_counts_df = (
        links.CopurchaseGraph(members_df)
        .neighbour_counts()
        .groupBy("neighbour_count")
        .count()
    )
    assert_rows_equal(degree_counts_df, [(99_999, 99_998), (100_000, 2), (2, 1)])


@pytest.mark.parametrize("orders, expected", [(0, 0), (4, 0), (5, 3)])
def test_category_sets_require_min_support_of_five_orders(spark, orders, expected):
    items_df = create_literal_df(
        spark,
        [(f"o{n}", product) for n in range(orders) for product in "ab"],
        ITEMS_SCHEMA,
    )
    products_df = create_literal_df(
        spark,
        [("a", "toys"), ("b", "")],
        "product_id string, product_category_name string",
    )
    assert find_frequent_category_sets(items_df, products_df).count() == expected
