"""Tests that the preview reports exactly the changed keys and shuffles each of their rows roughly once."""

from ordermart.operators.frames import create_literal_df
from ordermart.plans.preview import MART_KEYS, preview_changes
from ordermart.sources.store import TableStore
from tests.comparison import assert_rows_equal
from tests.metrics import measured


def build_marts_with_orders(orders_df):
    empty_marts = {
        mart: create_literal_df(orders_df.sparkSession, [], f"{key} string")
        for mart, key in MART_KEYS.items()
    }
    return {**empty_marts, "fct_orders": orders_df}


def test_wide_rows_are_not_unpivoted_before_shuffle(spark, tmp_path):
    published_df = spark.range(1_000).selectExpr(
        "string(id) AS order_id", *[f"id + {n} AS c{n}" for n in range(20)]
    )
    candidate_df = published_df.withColumn("c7", published_df.c7 + 1)
    with measured(spark) as metrics:
        changes_df = preview_changes(
            build_marts_with_orders(published_df),
            build_marts_with_orders(candidate_df),
            TableStore(spark, str(tmp_path)),
        )
    assert_rows_equal(
        changes_df,
        [("fct_orders", str(key), "update", 1, 1, "c7") for key in range(1_000)],
    )
    assert metrics["rows_shuffled"] < 10_000


def test_handles_duplicate_keys_null_keys_and_rounding(spark, tmp_path):
    schema = "order_id string, status string, mean double"
    store = TableStore(spark, str(tmp_path))
    before_rows = [
        (None, "a", 1.0),
        ("gone", "a", 1.0),
        ("doubled", "a", 1.0),
        *[("set", s, 1.0) for s in "abz"],
    ]
    after_rows = [
        (None, "a", None),
        *[("new", "a", 1.0), ("doubled", "a", 1.0)] * 2,
        *[("set", s, 1.0) for s in "acz"],
    ]
    published_df = create_literal_df(
        spark, [*before_rows, ("same", None, None), ("rounded", "a", 1.0)], schema
    )
    candidate_df = create_literal_df(
        spark, [*after_rows, ("same", None, None), ("rounded", "a", 1.0000001)], schema
    )
    assert_rows_equal(
        preview_changes(
            build_marts_with_orders(published_df),
            build_marts_with_orders(candidate_df),
            store,
        ).drop("mart"),
        [
            (None, "update", 1, 1, "mean"),
            ("gone", "delete", 1, 0, None),
            ("new", "insert", 0, 2, None),
            ("doubled", "update", 1, 2, ""),
            ("set", "update", 3, 3, "status"),
        ],
    )
    expected_rows = [(*row, "published") for row in before_rows] + [
        (*row, "candidate") for row in after_rows
    ]
    assert_rows_equal(store["fct_orders"], expected_rows)
