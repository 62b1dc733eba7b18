"""Tests that the models avoid unnecessary and repeated joins."""

from ordermart.models.warehouse import Warehouse
from ordermart.operators.dimensions import join_dimension
from ordermart.operators.frames import create_literal_df
from ordermart.plans.build import write_marts
from ordermart.sources.exports import Exports
from ordermart.sources.store import TableStore
from tests.comparison import assert_rows_equal
from tests.metrics import measured
from tests.sessions import setting


def test_join_dimension_matches_left_join_with_duplicate_and_null_keys(spark):
    fact_df = create_literal_df(
        spark,
        [("once", 1), ("thrice", 2), ("absent", 3), (None, 4)],
        "key string, n int",
    )
    dim_rows = [
        ("once", "a"),
        ("thrice", "b"),
        ("thrice", "b"),
        ("thrice", None),
        (None, "c"),
        (None, "d"),
    ]
    dim_df = create_literal_df(spark, dim_rows, "key string, name string")
    actual_df = join_dimension(fact_df, dim_df, "key", ["name"])
    expected_df = fact_df.join(dim_df, "key", "left")
    assert_rows_equal(actual_df, expected_df)
    assert_rows_equal(actual_df.select("n"), expected_df.select("n"))


def test_items_are_not_shuffled_for_unused_dimension_columns(spark, tidy_dir):
    raw = dict(Exports(spark, tidy_dir))
    raw["order_items"] = (
        raw["order_items"]
        .limit(1)
        .selectExpr("*", "explode(sequence(1, 5000)) AS copy")
        .drop("copy")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), measured(
        spark
    ) as metrics:
        assert Warehouse(raw)["int_order_items_enriched"].count() == 5_000
    assert metrics["rows_shuffled"] < 6_000


def test_views_reuse_orders_customers_join_from_build(spark, tidy_dir, tmp_path):
    raw = Exports(spark, tidy_dir)
    models = write_marts(
        raw, TableStore(spark, str(tmp_path)), ["fct_orders", "fct_order_items"]
    )
    for view in ("int_orders_enriched", "int_order_items_enriched"):
        assert not [
            file for file in models[view].inputFiles() if "/customers.parquet" in file
        ]
        assert_rows_equal(models[view], Warehouse(raw)[view])
