"""Tests of the models against hand-computed results, to catch bugs that the reference SQL might share."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermart.definitions import load_sql_definition
from ordermart.models import intermediate
from ordermart.models.warehouse import MARTS, MODELS, VIEWS, Warehouse, upstream_of
from ordermart.plans.build import write_marts
from ordermart.reports import catalog, customers, sales
from ordermart.reports.dashboard import MEASURES, compute_dashboard_measure
from ordermart.sources.exports import Exports, read_source
from ordermart.sources.store import TableStore
from tests.comparison import assert_equals_sql, assert_rows_equal

FIRST, SECOND = date(2022, 1, 1), date(2022, 1, 2)


@pytest.fixture(scope="module")
def marts(spark, tidy_dir):
    store = TableStore.open(spark)
    write_marts(Exports(spark, tidy_dir), store)
    return store


def test_delivery_days_use_dates_and_late_flag_uses_timestamps(marts):
    assert_rows_equal(
        marts["fct_orders"].select(
            "order_id", "delivery_days", "delivery_delay_days", "is_late_delivery"
        ),
        [
            ("o1", 2, -7, False),
            ("o2", 4, 0, True),
            ("o3", None, None, None),
            ("o4", None, None, None),
            ("o5", 6, None, False),
        ],
    )


def test_missing_items_and_payments_default_to_zero_and_reviews_to_null(marts):
    columns = (
        "order_id",
        "item_count",
        "distinct_product_count",
        "total_order_item_value",
        "payment_type_count",
        "max_payment_installments",
        "total_payment_value",
        "review_count",
        "average_review_score",
    )
    assert_rows_equal(
        marts["fct_orders"].select(*columns),
        [
            ("o1", 3, 2, 275, 2, 3, 275, 2, 4.5),
            ("o2", 1, 1, Decimal("22.5"), 1, 1, Decimal("22.5"), 1, 1.0),
            ("o3", 1, 1, 88, 0, 0, 0, None, None),
            ("o4", 0, 0, 0, 1, 2, 60, 1, 2.0),
            ("o5", 1, 1, 44, 1, 1, 44, None, None),
        ],
    )


def test_daily_sales(marts):
    assert_rows_equal(
        marts["mart_daily_sales"],
        [
            (FIRST, 2, 1, 4, Decimal("297.5"), 148.75, Decimal("27.5"), 3.0, 2.75, 1),
            (SECOND, 2, 1, 2, 44, 22.0, 12, 6.0, None, 0),
        ],
    )


def test_customer_summary_revenue_includes_only_delivered_orders(marts):
    assert_rows_equal(
        marts["mart_customer_summary"],
        [
            ("u1", FIRST, FIRST, 2, 2, Decimal("297.5"), 148.75, 2.75, 1),
            ("u2", SECOND, SECOND, 2, 2, 44, 22.0, None, 0),
            ("u3", SECOND, SECOND, 1, 0, 0, None, 2.0, 0),
        ],
    )


def test_category_performance(marts):
    assert_rows_equal(
        marts["mart_product_category_performance"],
        [
            ("beauty", 3, 2, 1, 2, 280, 28, 308, 280 / 3),
            ("unknown", 3, 3, 2, 2, 110, Decimal("11.5"), Decimal("121.5"), 110 / 3),
        ],
    )


@pytest.mark.parametrize("measure", MEASURES)
def test_dashboard_depends_only_on_stored_marts(measure, marts, tidy_dir):
    assert_equals_sql(
        compute_dashboard_measure(marts, measure).toArrow(),
        load_sql_definition(measure),
        tidy_dir,
    )


def test_reports_accept_periods_segment_bounds_and_limits(marts):
    orders_df = marts["fct_orders"]
    customers_df = marts["mart_customer_summary"]
    assert_rows_equal(
        sales.sales_overview(orders_df, start=SECOND),
        [(44, 2, 2, 22.0, 6.0, 0.0, None)],
    )
    assert_rows_equal(
        sales.sales_overview(orders_df, end=date(2021, 1, 1)),
        [(0, 0, 0, None, None, None, None)],
    )
    segments_df = customers.customer_segments(customers_df, lower_bounds=(1, 2))
    assert_rows_equal(
        segments_df.select("segment", "customer_count"), [("1", 1), ("2+", 2)]
    )
    assert_rows_equal(
        customers.customer_acquisition(customers_df, "day"),
        [(FIRST, 1, 1), (SECOND, 2, 3)],
    )
    top_category_df = catalog.category_comparison(
        marts["mart_product_category_performance"], top=1
    )
    assert_rows_equal(
        top_category_df.select("product_category_name_english"), [("beauty",)]
    )


def test_lineage_includes_bypassed_upstream_models():
    assert (len(MODELS), len(VIEWS), len(MARTS)) == (23, 15, 8)
    assert {"stg_sellers", "int_order_items_enriched"} <= upstream_of(
        "mart_daily_sales"
    )
    assert upstream_of("dim_sellers") == {"stg_sellers"}


def test_fct_orders_does_not_scan_products_sellers_or_comments_for_clean_catalog(
    spark, tidy_dir, capsys
):
    Warehouse.from_exports(spark, tidy_dir)["fct_orders"].explain("formatted")
    plan = capsys.readouterr().out
    assert not any(
        name in plan
        for name in ("products.parquet", "sellers.parquet", "review_comment_message")
    )


def test_item_fan_out_is_preserved_when_ambiguous_categories_exceed_inline_limit(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(intermediate, "MAX_INLINED_CATEGORIES", 1)
    totals_df = Warehouse.from_exports(spark, messy_dir)["int_order_items_aggregated"]
    assert_equals_sql(
        totals_df.toArrow(),
        load_sql_definition("int_order_items_aggregated"),
        messy_dir,
    )


def test_read_source_ignores_extra_columns_and_raises_on_missing_columns(
    spark, tmp_path
):
    table = "product_category_translation"
    path = tmp_path / "product_category_translation.parquet"
    columns = {
        "note": ["x"],
        "product_category_name_english": ["toys"],
        "product_category_name": ["jogos"],
    }
    pq.write_table(pa.table(columns), path)
    assert_rows_equal(read_source(spark, str(tmp_path), table), [("jogos", "toys")])
    pq.write_table(
        pa.table(columns).drop_columns("product_category_name_english"), path
    )
    with pytest.raises(
        ValueError, match="lacks the columns product_category_name_english"
    ):
        read_source(spark, str(tmp_path), table)
