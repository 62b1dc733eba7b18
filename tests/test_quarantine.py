"""Tests that quarantine checks validate rows without unnecessary shuffles."""

from ordermart.quality.quarantine import with_quarantine_reason
from tests.comparison import assert_rows_equal
from tests.metrics import measured
from tests.sessions import setting


def test_orphan_detection_avoids_shuffle_per_parent_table(spark):
    join_keys = {
        "shop_orders": "order_id",
        "products": "product_id",
        "sellers": "seller_id",
    }
    valid_parents = {
        parent: spark.range(1, 1_000).selectExpr(f"string(id) AS {column}")
        for parent, column in join_keys.items()
    }
    items_df = spark.range(20_000).selectExpr(
        *[f"string(id % 10) AS {column}" for column in join_keys.values()],
        "int(id) AS order_item_id",
        "TIMESTAMP_NTZ '2022-01-01' AS shipping_limit_date",
        "1.00 AS price",
        "1.00 AS freight_value",
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "4k"), measured(
        spark
    ) as metrics:
        reason_counts_df = (
            with_quarantine_reason(items_df, "order_items", valid_parents)
            .groupBy("reason")
            .count()
        )
        assert_rows_equal(reason_counts_df, [(None, 18_000), ("orphan", 2_000)])
    assert metrics["rows_shuffled"] < 30_000
