"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ordermart.definitions import load_sql_definition
from ordermart.reports import estimates, queries
from tests.comparison import to_sorted_rows, run_sql


@pytest.fixture(params=["messy", "large"])
def data_dir(request, messy_dir, samples):
    return messy_dir if request.param == "messy" else str(samples / "sf0.1")


def _query_delivered_orders(sql, data_dir):
    return to_sorted_rows(
        run_sql(
            f"WITH delivered AS ({load_sql_definition('delivered_orders')}) {sql}",
            data_dir,
        )
    )


def test_approx_customer_reach_is_within_error_bounds(spark, data_dir):
    exact_rows = _query_delivered_orders(
        """SELECT grain, date_trunc(grain, order_purchase_date)::DATE, count(), count(DISTINCT customer_unique_id)
           FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM delivered)
           WHERE customer_unique_id IS NOT NULL AND order_purchase_date IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    for estimated, exact in zip(
        to_sorted_rows(queries.approx_customer_reach(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:3] == exact[:3] and estimated[3] == pytest.approx(
            exact[3], rel=0.05, abs=2
        )


def test_approx_delivery_percentiles_are_within_error_bounds(spark, data_dir):
    exact_rows = _query_delivered_orders(
        """SELECT customer_state, list(floor(epoch(order_delivered_customer_date - order_purchase_timestamp))::BIGINT)
           FROM delivered WHERE delivery_days IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimated_rows = to_sorted_rows(
        queries.approx_delivery_percentiles(spark, data_dir)
    )
    for (state, count, *quantiles), (expected_state, durations) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        durations.sort()
        assert (state, count) == (expected_state, len(durations)) and set(
            quantiles
        ) <= set(durations)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(durations, value) / count - 0.002
                <= probability
                <= bisect_right(durations, value) / count + 0.002
            )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    total_units = 200_000
    product_expr = """CASE WHEN id % 3 = 0 THEN NULL WHEN id < 1500 THEN 'early' WHEN id % 150 = 1 THEN 'steady'
                      WHEN id > 198820 THEN 'just too rare' ELSE string(id) END AS product_id"""
    items_df = spark.range(0, total_units, numPartitions=7).selectExpr(
        product_expr, "IF(id % 3 = 1, '', string(id)) AS seller_id"
    )
    exact = {
        ("product", "early"): 1000,
        ("product", "steady"): 1324,
        ("seller", ""): 66_667,
    }
    estimated = {
        (kind, entity_id): count
        for kind, entity_id, count in to_sorted_rows(estimates.best_sellers(items_df))
    }
    assert estimated == pytest.approx(exact, abs=total_units / 1000)


def test_approx_best_sellers_are_within_error_bounds(spark, data_dir):
    sql = """SELECT kind, id, count() FROM (SELECT product_id AS product, seller_id AS seller FROM order_items)
             UNPIVOT INCLUDE NULLS (id FOR kind IN (product, seller)) GROUP BY ALL"""
    exact = {
        (kind, entity_id): count
        for kind, entity_id, count in to_sorted_rows(run_sql(sql, data_dir))
    }
    total_units = sum(exact.values()) / 2
    estimated = {
        (kind, entity_id): count
        for kind, entity_id, count in to_sorted_rows(
            queries.approx_best_sellers(spark, data_dir)
        )
    }
    assert {
        key
        for key, count in exact.items()
        if key[1] is not None and count >= 0.005 * total_units
    } <= set(estimated)
    for key, count in estimated.items():
        assert (
            key[1] is not None
            and exact[key] >= 0.004 * total_units
            and abs(count - exact[key]) <= 0.001 * total_units
        )
