"""Test reports against hand-calculated results, using the clean shop dataset with optional table overrides."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ordermart.cli import discover_queries
from tests.comparison import assert_rows_equal
from tests.shops import change, order, row, build_clean_shop, write_exports

QUERIES = discover_queries()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *args, **table_overrides):
        return QUERIES[name](
            spark,
            write_exports(tmp_path / name, build_clean_shop() | table_overrides),
            *args
        )

    return run_query


def _item(order_id: str, item_id: int, product_id: str, price: str | None) -> dict:
    return row("order_items", order_id, item_id, product_id, "s1", None, price, "0")


def _payment(order_id: str, value: str) -> dict:
    return row("order_payments", order_id, 1, "cash", 1, value)


def test_seller_performance(run):
    expected = [
        ("s1", "VA", 3, 2, 3, 170, 0, 1, (4.5 + 1) / 2),
        ("s2", "PO", 3, 3, 2, 220, 0, 0, 4.5),
    ]
    assert_rows_equal(run("seller_performance"), expected)


def test_customer_rfm_scores(run):
    assert_rows_equal(
        run("customer_rfm_scores"),
        [("u1", 1, 2, Decimal("297.5"), 1, 1, 3), ("u2", 0, 2, 44, 3, 1, 1)],
    )


def test_product_rank(run):
    # The isolated product's score converges to 3/43; the other two split the remainder equally.
    isolated_score = 3 / 43 + (1 / 3 - 3 / 43) * (0.85 / 3) ** 10
    expected = [
        ("p1", 1, (1 - isolated_score) / 2),
        ("p2", 1, (1 - isolated_score) / 2),
        ("p3", 0, isolated_score),
    ]
    assert_rows_equal(run("copurchase_product_rank"), expected)


def test_open_order_backlog(run):
    orders = [
        order(
            "slow",
            "c1",
            "delivered",
            "2022-01-01",
            "2022-01-04 10:00",
            "2022-01-02",
            "2022-01-02 09:00",
        ),
        order("fresh", "c1", "approved", "2022-01-04", None, "2022-01-09"),
        order("dropped", "c1", "canceled", "2022-01-02"),
    ]
    counts_by_day = {1: (1, 0, 1), 2: (1, 0, 0), 3: (1, 1, 0), 4: (1, 0, 1)}
    expected = [(date(2022, 1, day), *counts) for day, counts in counts_by_day.items()]
    assert_rows_equal(run("open_order_backlog", shop_orders=orders), expected)


def test_stage_times_and_timeline_faults(run):
    orders = [
        order(
            "a",
            "c1",
            "delivered",
            "2022-01-01",
            "2022-01-03",
            "2022-01-09",
            "2022-01-01 12:00",
        ),
        order(
            "b",
            "c1",
            "delivered",
            "2022-01-02",
            "2022-01-02 06:00",
            "2022-01-01",
            "2022-01-03",
        ),
        order("c", "c1", "canceled", "2022-01-02", "2022-01-05"),
    ]
    stages = [
        ("approval", 2, 0.0, 0.0),
        ("handling", 2, 18.0, 24.0),
        ("transit", 1, 36.0, 36.0),
    ]
    assert_rows_equal(
        run("fulfilment_stage_times", shop_orders=orders),
        [(date(2022, 1, 1), *s) for s in stages],
    )
    assert_rows_equal(
        run("order_timeline_faults", shop_orders=orders).drop("order_status"),
        [
            ("b", "delivery_before_handover"),
            ("b", "estimate_before_purchase"),
            ("c", "arrived_with_other_status"),
        ],
    )


def test_status_and_customer_histories(run):
    jan_2 = datetime(2024, 1, 2)
    jan_3 = datetime(2024, 1, 3)
    status_changes = [
        change(3, "delete", "shop_orders", {"order_id": "o1"}, "2024-01-03"),
        change(
            1,
            "update",
            "shop_orders",
            order("o1", "c1", "DELIVERED", None),
            "2024-01-01",
        ),
        change(
            2,
            "update",
            "shop_orders",
            order("o1", "c1", "canceled", None),
            "2024-01-02",
        ),
    ]
    assert_rows_equal(
        run("order_status_history", order_changes=status_changes).filter(
            "order_id = 'o1'"
        ),
        [
            ("o1", 1, "delivered", None, jan_2, False),
            ("o1", 2, "canceled", jan_2, jan_3, False),
        ],
    )
    address_changes = [
        change(
            1,
            "update",
            "customers",
            row("customers", "c1", "u1", 200, "porto", "po"),
            "2024-01-02",
        )
    ]
    assert_rows_equal(
        run("customer_record_history", detail_changes=address_changes)
        .filter("customer_id = 'c1'")
        .drop("customer_id"),
        [
            (1, "u1", 100, "vila alta", "VA", None, jan_2, False),
            (2, "u1", 200, "porto", "PO", jan_2, None, True),
        ],
    )


def test_mart_reconciliation_detects_double_counted_items(run):
    # Duplicate translations cause join fan-out: p1's three items become six in the facts and twelve in the category mart.
    duplicate_translations = [
        row("product_category_translation", name, "beauty")
        for name in ("beleza", "Beleza")
    ]
    reconciliation_df = run(
        "reconcile_marts", product_category_translation=duplicate_translations
    ).drop("mart")
    matches = [
        ("delivered_revenue", Decimal("341.5"), Decimal("341.5"), True),
        ("delivered_orders", 4, 4, True),
    ] * 2
    mismatches = [
        ("delivered_items", 9, 15, False),
        ("delivered_product_value", 670, 1230, False),
    ]
    assert_rows_equal(
        reconciliation_df, [*matches, ("delivered_items", 9, 9, True), *mismatches]
    )


def test_payments_are_allocated_to_the_cent(run):
    order_prices = {
        "a": ["1", "1", "1", "-5"],
        "b": ["1", "2"],
        "c": [None, "0"],
        "unpaid": ["3"],
    }
    items = [
        _item(order_id, i, "p1", price)
        for order_id, prices in order_prices.items()
        for i, price in enumerate(prices)
    ]
    payments = [
        _payment("a", "1"),
        _payment("b", "-0.1"),
        _payment("c", "0.03"),
        _payment("empty", "7"),
    ]
    cents = {"a": [34, 33, 33, 0], "b": [-3, -7], "c": [2, 1], "unpaid": [0]}
    expected = [
        (order_id, i, Decimal(share) / 100)
        for order_id, shares in cents.items()
        for i, share in enumerate(shares)
    ]
    allocated_df = run(
        "allocate_payments_to_items", order_items=items, order_payments=payments
    )
    assert_rows_equal(
        allocated_df.drop("product_id", "seller_id"), [*expected, ("empty", None, 7)]
    )


def test_revenue_bridge(run):
    orders = [
        order(order_id, "c1", "delivered", day)
        for order_id, day in (("a", "2022-01-31"), ("b", "2022-02-01"))
    ]
    sales = [
        ("a", "kept", "10"),
        ("a", "kept", "10.01"),
        ("a", "lost", "5"),
        ("b", "kept", "12"),
        ("b", None, "7"),
    ]
    items = [
        _item(order_id, i, product_id, price)
        for i, (order_id, product_id, price) in enumerate(sales)
    ]
    expected = (
        None,
        date(2022, 2, 1),
        *map(Decimal, ["25.01", "-10.01", "2", "7", "5", "19"]),
    )
    assert_rows_equal(
        run("category_revenue_bridge", shop_orders=orders, order_items=items),
        [expected],
    )


def test_restatements_ignore_late_arriving_stale_change(run):
    order_changes = [
        change(
            2,
            "update",
            "shop_orders",
            order("o2", "c2", "delivered", "2022-01-02"),
            "2024-01-01",
            0,
        ),
        change(1, "delete", "shop_orders", {"order_id": "o2"}, "2024-01-02", 0),
    ]
    payment_changes = [
        change(1, "update", "order_payments", _payment("o2", "30.5"), "2024-01-03", 0)
    ]
    assert_rows_equal(
        run(
            "sales_restatements",
            order_changes=order_changes,
            detail_changes=payment_changes,
        ),
        [
            (date(2022, 1, 1), datetime(2024, 1, 1), 1, 275, -1, Decimal("-22.5")),
            (
                date(2022, 1, 2),
                datetime(2024, 1, 1),
                3,
                Decimal("66.5"),
                1,
                Decimal("22.5"),
            ),
            (date(2022, 1, 2), datetime(2024, 1, 3), 3, Decimal("74.5"), 0, 8),
        ],
    )


def test_address_repair(run):
    addresses = {
        "a": (1, " "),
        "b": (1, "SAO BENTO"),
        "c": (1, "São Bento "),
        "d": (1, "porto"),
        "e": (2, "Serra"),
    }
    sellers = [
        row("sellers", seller_id, *address, "va")
        for seller_id, address in addresses.items()
    ]
    locations = [row("geolocation", 1, 1, 0.0, 0.0, "são bento", "VA")]
    repaired_df = run(
        "repair_addresses", sellers=sellers, customers=[], geolocation=locations
    )
    standardized = [
        ("a", "são bento", "filled"),
        ("b", "são bento", "respelled"),
        ("c", "são bento", "confirmed"),
    ]
    unresolved = [("d", "porto", "conflict"), ("e", "serra", "unchecked")]
    assert_rows_equal(
        repaired_df.select("row_key", "city", "city_finding"), standardized + unresolved
    )
