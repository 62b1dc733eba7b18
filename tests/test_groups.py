"""Tests that distinct counts per order are exact for any order size and shuffle few rows for small orders."""

import pytest

from ordermart.models.intermediate import CATEGORY, int_order_items_aggregated
from ordermart.operators import groups
from ordermart.operators.frames import create_literal_df
from tests.comparison import assert_rows_equal
from tests.metrics import measured


@pytest.mark.parametrize("max_held_rows", [0, 2, 100])
def test_distinct_counts_are_exact_for_small_and_large_groups(
    spark, monkeypatch, max_held_rows
):
    monkeypatch.setattr(groups, "MAX_HELD_ROWS", max_held_rows)
    rows = [
        ("large", 1),
        ("large", 1),
        ("large", 2),
        ("large", None),
        ("blank", None),
        (None, 1),
        (None, 2),
    ]
    counts_df = groups.aggregate_groups(
        create_literal_df(spark, rows, "key string, n int"),
        "key",
        lambda count_distinct: [count_distinct("n")],
    )
    assert [dtype for _, dtype in counts_df.dtypes] == ["string", "bigint"]
    assert_rows_equal(counts_df, [("large", 2), ("blank", 0), (None, 2)])


def test_items_are_partially_aggregated_before_shuffle(spark):
    id_exprs = (
        "string(id DIV 10) AS order_id",
        "string(id % 5) AS product_id",
        "string(id % 2) AS seller_id",
    )
    items_df = spark.range(8_000).selectExpr(
        *id_exprs, "2.00 AS price", "1.00 AS freight_value"
    )
    products_df = create_literal_df(spark, [], f"product_id string, {CATEGORY} string")
    with measured(spark) as metrics:
        totals_df = int_order_items_aggregated(
            items_df, products_df, products_df.select(CATEGORY)
        )
        assert_rows_equal(
            totals_df,
            [(str(order_id), 10, 5, 2, 20, 10, 30) for order_id in range(800)],
        )
    assert metrics["rows_shuffled"] < 2_000
