"""Tests that each type of invalid data fails the expected quality checks and valid data passes them all."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.models.warehouse import Warehouse
from ordermart.operators.frames import create_literal_df, union_all
from ordermart.quality.catalogue import ALL_RULES, STAGING_RULES
from ordermart.quality.quarantine import Quarantine
from ordermart.quality.reconciliation import reconcile_payments
from ordermart.quality.rules import AcceptedValues, NoRows, NotNull, Unique, run_checks
from ordermart.quality.source_checks import validate_source
from ordermart.sources.exports import Exports
from ordermart.sources.schemas import SOURCES
from tests.comparison import assert_rows_equal
from tests.metrics import measured
from tests.shops import order, row, build_clean_shop, write_exports


def test_catalogue_size():
    expected_counts = {
        "not_null": 74,
        "unique": 22,
        "relationships": 11,
        "accepted_values": 2,
        "reconciles": 1,
    }
    assert (
        Counter(rule.label or rule.name for rule in set(ALL_RULES)) == expected_counts
        and len(ALL_RULES) == 110
    )


def test_invalid_data_fails_expected_checks(spark, tmp_path):
    shop = build_clean_shop()
    shop["order_items"] += [
        row("order_items", "o9", 1, "p9", "s9", None, "-1", "-1"),
        row("order_items", "o2", 2, None, "s1", None, "5", "0"),
    ]
    shop["order_payments"].append(row("order_payments", "o9", 1, "voucher", 1, "-5"))
    shop["order_reviews"] += [
        row("order_reviews", 8, "r8", "o9", 6),
        row("order_reviews", 9, "r9", "o2", None),
    ]
    shop["shop_orders"].append(order("o6", "c9", "lost", "2022-01-03"))
    shop["product_category_translation"].append(
        row("product_category_translation", "BELEZA", "cosmetics")
    )
    raw_tables = Exports(spark, write_exports(tmp_path, shop))

    assert [tuple(check) for check in validate_source(raw_tables).collect()] == [
        ("invalid_review_scores", 1),
        ("items_without_order", 1),
        ("items_without_product", 2),
        ("items_without_seller", 1),
        ("negative_item_prices", 1),
        ("negative_payment_values", 1),
        ("orders_without_customer", 1),
        ("payments_without_order", 1),
        ("reviews_without_order", 1),
    ]
    assert_rows_equal(
        run_checks(Warehouse(raw_tables), STAGING_RULES).filter("failures > 0"),
        [
            ("stg_orders", "customer_id", "relationships", 1),
            ("stg_orders", "order_status", "accepted_values", 1),
            ("stg_order_items", "order_id", "relationships", 1),
            ("stg_order_items", "product_id", "not_null", 1),
            ("stg_order_items", "product_id", "relationships", 1),
            ("stg_order_items", "seller_id", "relationships", 1),
            ("stg_order_payments", "order_id", "relationships", 1),
            ("stg_order_reviews", "order_id", "relationships", 1),
            ("stg_order_reviews", "review_score", "not_null", 1),
            ("stg_order_reviews", "review_score", "accepted_values", 1),
            ("stg_product_category_translation", "product_category_name", "unique", 1),
        ],
    )


def test_custom_rules_run_on_arbitrary_tables(spark):
    stock_df = create_literal_df(
        spark,
        [("it's", 1), ("a\\b", -1), ("other", -2), ("other", 0)],
        "label string, units int",
    )
    rules = [
        AcceptedValues("stock", "label", ("it's", "a\\b")),
        NoRows(
            "stock",
            "units",
            lambda models: models["stock"].filter("units < 0"),
            label="not_negative",
        ),
    ]
    assert_rows_equal(
        run_checks({"stock": stock_df}, rules),
        [
            ("stock", "label", "accepted_values", 1),
            ("stock", "units", "not_negative", 2),
        ],
    )


def test_reconciliation_tolerance_is_one_cent(spark):
    amount = Decimal("10.00")
    payments = [
        ("cent", amount),
        ("two cents", amount),
        ("missing", amount),
        ("blank", None),
        ("nulled", amount),
    ]
    order_totals = [
        ("cent", Decimal("10.01")),
        ("two cents", Decimal("9.98")),
        ("blank", amount),
        ("nulled", None),
        ("x", amount),
    ]
    mismatches_df = reconcile_payments(
        create_literal_df(
            spark, payments, "order_id string, payment_value decimal(12,2)"
        ),
        create_literal_df(
            spark, order_totals, "order_id string, total_payment_value decimal(22,2)"
        ),
    )
    assert_rows_equal(
        mismatches_df,
        [
            ("two cents", Decimal("9.98"), amount),
            ("missing", None, amount),
            ("nulled", None, amount),
        ],
    )


def test_quarantine_separates_invalid_rows_without_data_loss(
    spark, messy_dir, tmp_path
):
    raw_tables = Exports(spark, messy_dir)
    Quarantine(spark, str(tmp_path)).sort(raw_tables)
    quarantine = Quarantine(spark, str(tmp_path))

    def union_as_json(tables):
        return union_all(
            tables[name].select(
                F.to_json(F.struct(*SOURCES[name].columns)).alias("row")
            )
            for name in raw_tables
        )

    assert all(
        quarantine.kept[name].dtypes == raw_tables[name].dtypes for name in raw_tables
    )
    assert_rows_equal(
        union_as_json(quarantine.kept).union(union_as_json(quarantine.held)),
        union_as_json(raw_tables),
    )
    assert {
        check.failed_rows for check in validate_source(quarantine.kept).collect()
    } == {0}


def test_checks_do_not_reshuffle_model_grouped_by_key(spark):
    totals_df = (
        spark.range(5_000)
        .selectExpr("string(nullif(id, 7)) AS key")
        .groupBy("key")
        .count()
    )
    with measured(spark) as metrics:
        report_df = run_checks(
            {"totals": totals_df}, [NotNull("totals", "key"), Unique("totals", "key")]
        )
        assert_rows_equal(
            report_df,
            [("totals", "key", "not_null", 1), ("totals", "key", "unique", 0)],
        )
    assert metrics["rows_shuffled"] < 6_000
