"""Small shop datasets for tests. All ids, locations, comments and corrupt records are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermart.sources.schemas import (
    DECLARED_COLUMNS,
    DETAIL_STRUCTS,
    LOGS,
    MONEY,
    SOURCES,
    TIME,
)

Shop = dict[str, list[dict]]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    MONEY: pa.decimal128(12, 2),
    TIME: pa.timestamp("us"),
}
PARSERS = {MONEY: Decimal, TIME: datetime.fromisoformat}
ROW_COLUMNS = {
    struct: SOURCES[table].exported_columns for table, struct in DETAIL_STRUCTS.items()
}


def _to_arrow_fields(columns) -> list[tuple[str, pa.DataType]]:
    return [
        (
            name,
            (
                pa.struct(_to_arrow_fields(ROW_COLUMNS[name]))
                if name in ROW_COLUMNS
                else ARROW_TYPES[data_type]
            ),
        )
        for name, data_type in columns.items()
    ]


def row(table: str, *values) -> dict:
    """Build a row from values in schema order, parsing money and timestamp strings. Omitted columns are written as null."""
    return {
        name: (
            PARSERS[data_type](value)
            if data_type in PARSERS and value is not None
            else value
        )
        for (name, data_type), value in zip(DECLARED_COLUMNS[table].items(), values)
    }


def order(
    order_id,
    customer_id,
    status,
    purchased_at,
    delivered_at=None,
    estimated_delivery=None,
    shipped_at=None,
) -> dict:
    return row(
        "shop_orders",
        order_id,
        customer_id,
        status,
        purchased_at,
        purchased_at,
        shipped_at,
        delivered_at,
        estimated_delivery,
    )


def change(
    change_id: int,
    operation: str,
    table: str,
    payload: dict | None,
    timestamp="2024-01-10",
    lag_seconds=60.0,
) -> dict:
    """Build a CDC log entry with `payload` as the changed row."""
    changed_at = datetime.fromisoformat(timestamp)
    synced_at = changed_at + timedelta(seconds=lag_seconds)
    header = {
        "change_id": change_id,
        "changed_at": changed_at,
        "synced_at": synced_at,
        "operation": operation,
    }
    if table == "shop_orders":
        return {**header, **payload}
    key = {"review_row_id": (payload or {}).get("review_row_id")}
    return {
        **header,
        "table_name": table,
        **key,
        DETAIL_STRUCTS.get(table, "item_row"): payload,
    }


def write_table(folder: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table's export folder as a new Parquet file."""
    table_path = Path(folder, f"{table}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        rows, pa.schema(_to_arrow_fields(DECLARED_COLUMNS[table]))
    )
    pq.write_table(
        arrow_table, table_path / f"{len(list(table_path.iterdir())):04d}.parquet"
    )


def write_exports(folder: Path, shop: Shop) -> str:
    for table in DECLARED_COLUMNS:
        write_table(folder, table, shop.get(table, []))
    return str(folder)


def append_changes(folder: Path, changes: list[dict]) -> None:
    """Append changes to the order and detail CDC logs, writing one new file per log."""
    for log in LOGS:
        write_table(
            folder,
            log,
            [
                entry
                for entry in changes
                if ("table_name" in entry) == (log == "detail_changes")
            ],
        )


def read_shop(folder: Path) -> Shop:
    return {
        table: pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()
        for table in DECLARED_COLUMNS
    }


def _rows(table: str, *rows: tuple) -> list[dict]:
    return [row(table, *values) for values in rows]


def build_clean_shop() -> Shop:
    """Build a five-order dataset that passes every data quality rule and is small enough to verify the marts by hand."""
    return {
        "customers": _rows(
            "customers",
            ("c1", "u1", 100, " vila alta ", "va"),
            ("c2", "u1", 100, "vila alta", "VA"),
            ("c3", "u2", 200, "porto", "po"),
            ("c4", "u3", 300, "serra", "SE"),
            ("c5", "u2", 200, "porto", "PO"),
        ),
        "geolocation": _rows(
            "geolocation",
            (1, 100, -10.0, -40.0, "vila alta", "VA"),
            (2, 100, -11.0, -41.0, " Vila Alta", "va"),
        ),
        "products": _rows(
            "products", ("p1", " Beleza "), ("p2", None), ("p3", "jogos")
        ),
        "sellers": _rows(
            "sellers", ("s1", 100, "vila alta", "VA"), ("s2", 200, "porto", "PO")
        ),
        "product_category_translation": _rows(
            "product_category_translation", ("beleza", " Beauty ")
        ),
        "shop_orders": [
            order(
                "o1",
                "c1",
                " Delivered ",
                "2022-01-01 23:00",
                "2022-01-03 01:00",
                "2022-01-10",
            ),
            order(
                "o2",
                "c2",
                "delivered",
                "2022-01-01 08:00",
                "2022-01-05 14:00",
                "2022-01-05",
            ),
            order("o3", "c3", "delivered", "2022-01-02 10:00", None, "2022-01-09"),
            order("o4", "c4", "canceled", "2022-01-02 11:00", None, "2022-01-12"),
            order(
                "o5", "c5", "delivered", "2022-01-02 12:00", "2022-01-08 09:00", None
            ),
        ],
        "order_items": _rows(
            "order_items",
            ("o1", 1, "p1", "s1", None, "100", "10"),
            ("o1", 2, "p1", "s2", None, "100", "10"),
            ("o1", 3, "p2", "s1", None, "50", "5"),
            ("o2", 1, "p3", "s1", None, "20", "2.5"),
            ("o3", 1, "p1", "s2", None, "80", "8"),
            ("o5", 1, "p2", "s2", None, "40", "4"),
        ),
        "order_payments": _rows(
            "order_payments",
            ("o1", 1, "CREDIT_CARD", 3, "200"),
            ("o1", 2, " voucher", 1, "50"),
            ("o1", 3, "voucher", 1, "25"),
            ("o2", 1, "bank_slip", 1, "22.5"),
            ("o4", 1, "credit_card", 2, "60"),
            ("o5", 1, "debit_card", 1, "44"),
        ),
        "order_reviews": _rows(
            "order_reviews",
            (1, "r1", "o1", 5),
            (2, "r2", "o1", 4),
            (3, "r3", "o2", 1),
            (4, "r3", "o4", 2),
        ),
    }


def _build_edge_case_sources() -> Shop:
    return {
        "customers": _rows(
            "customers",
            ("xc1", "xu", 1, "\tSerra ", " x"),
            ("xc2", "xu"),
            ("XC1", "", 2, "  ", ""),
        ),
        "geolocation": _rows(
            "geolocation",
            (-1, 1, 90.0, 180.0, "b", None),
            (-2, 1, -0.0, 0.0, " A", None),
            (-3, 1, float("nan"), 5.0, "b", "zz"),
            (-4, 2, -45.0, -90.0),
            (-5, None, 1.0, 1.0),
        ),
        "products": _rows(
            "products",
            ("xp1", " TRIPLE"),
            ("xp2", "", 0, 0, 0, -1),
            ("xp3", "nameless"),
            ("é", None),
        ),
        "sellers": _rows("sellers", ("xs1", 2, None, "x "), ("xs2",)),
        "product_category_translation": _rows(
            "product_category_translation",
            ("triple", "Same"),
            ("Triple ", "same "),
            (" triple", None),
            ("nameless", None),
            ("", "blank"),
        ),
        "shop_orders": [
            order(
                "x1",
                "xc1",
                "DELIVERED ",
                "2023-09-24 02:30:00.5",
                "2023-09-23 23:00",
                "2023-09-01",
                "2023-09-30",
            ),
            order("x2", "xc2", "delivered", None, "2023-04-02 02:30", "2023-04-02"),
            order("x3", "nobody", "delivered", "2021-12-31 23:59:59"),
            order(
                "x4",
                "XC1",
                "delivered",
                "2023-04-02 02:30",
                "2023-04-02 02:30",
                "2023-04-02 02:30",
            ),
            order(
                "x5",
                "xc1",
                "delivered\t",
                "2023-01-01",
                None,
                "2022-12-01",
                "2022-11-01",
            ),
            order("x-", "xc1", None, "2023-01-01 12:00"),
            order("x", "xc1", "", "2024-02-29"),
        ],
        "order_items": _rows(
            "order_items",
            ("x1", 1, "xp1", "xs1", "2023-09-25", "9999999999.99", "9999999999.99"),
            ("x1", 2, "é", "xs2", None, "-1", "-1"),
            ("x2", 1, "xp1", None, None, None, "3"),
            ("x2", 2, "é", "gone", None, "0", None),
            ("x3", 1, None, "xs1"),
            ("x4", 1, "xp2", "xs1", None, "5", "1"),
            ("x4", 2, "unlisted", "xs1", None, "5", "1"),
            ("x-", 1, "xp3", "xs1", None, "1", "1"),
            ("x", -1, "xp3", "xs1", None, "1", "1"),
            ("lost", 1, "xp1", "xs1", None, "7", "1"),
        ),
        "order_payments": _rows(
            "order_payments",
            ("x1", 7, "", 0, "-5"),
            ("x1", 8, " ", None, "5"),
            ("x2", 1),
            ("x4", 1, "Voucher", 1, "12.01"),
            ("lost", 1),
        ),
        "order_reviews": _rows(
            "order_reviews",
            (-1, "xr", "x1", -3, " ", "  Ótimo\r\n", "2023-10-01"),
            (-2, "xr", "x1", -3, " ", "  Ótimo\r\n", "2023-10-01"),
            (-3, None, None, 2, None, "!!!", "2023-10-01"),
            (-4, "xr", "x2", None),
        ),
    }


def _build_edge_case_changes() -> Shop:
    def build_payment_insert(
        change_id: int, timestamp: str, sequence: int | None, value: str | None
    ) -> dict:
        return change(
            change_id,
            "insert",
            "order_payments",
            row("order_payments", "x6", sequence, "v", 1, value),
            timestamp,
        )

    order_insert = change(
        1,
        "insert",
        "shop_orders",
        order("x6", "xc2", "delivered", "2024-01-10"),
        lag_seconds=-0.5,
    )
    return {
        "order_changes": [
            order_insert,
            change(
                3,
                "insert",
                "shop_orders",
                order("x6", None, "Delivered", None),
                "2024-01-11",
            ),
            change(2, "delete", "shop_orders", {"order_id": "x6"}, lag_seconds=21600.5),
            change(4, "DELETE", "shop_orders", {"order_id": "x5"}, lag_seconds=21601),
            change(5, "delete", "shop_orders", {"order_id": "never there"}),
            change(6, "delete", "shop_orders", {"order_id": "x3"}),
            change(7, "update", "shop_orders", order("x-", "XC1", None, "2023-01-01")),
            order_insert,
        ],
        "detail_changes": [
            build_payment_insert(1, "2024-01-09 23:59:59", 1, "1"),
            build_payment_insert(2, "2024-01-10", 2, "2"),
            build_payment_insert(3, "2024-01-12", 3, None),
            build_payment_insert(4, "2024-01-12 00:00:01", None, "8"),
            change(
                6,
                "delete",
                "order_payments",
                row("order_payments", "x1", 7),
                "2024-02-02",
            ),
            change(
                5,
                "update",
                "order_payments",
                row("order_payments", "x1", 7, "late", 1, "99"),
            ),
            change(7, "insert", "order_items", None),
            change(8, "insert", "order_items", row("order_items", None, None)),
            change(
                9,
                "insert",
                "Order_Items",
                row("order_items", "x1", 9, "xp1", "xs1", None, "1", "1"),
            ),
            change(
                10, "update", "order_reviews", row("order_reviews", -1, "xr", "x4", 1)
            ),
            change(11, "update", "products", row("products", "xp3", "triple")),
            change(12, "delete", "products", row("products", "xp1")),
            change(13, "update", "customers", row("customers", "xc2", None)),
            change(14, "delete", "customers", row("customers", "XC1")),
            build_payment_insert(2, "2024-01-10", 2, "2"),
        ],
    }


def _build_edge_case_csv_records() -> list[dict]:
    records_by_load = {
        1: [("shop_orders", 'same,c,"",,,,,'), ("shop_orders", "emptied,c,,,,,,")],
        3: [
            ("shop_orders", '"same","c","",,,,,'),
            ("shop_orders", 'emptied,c,"",,,,,'),
        ],
        7: [
            ("order_reviews", '"r,""1""",o,-7,"","ends in \\",2023-09-24 02:30:00,'),
            (
                "order_reviews",
                'r2,o,+05," ","one\r\n\ntwo ""\n"" 🙂' + "é," * 20_000 + '",,',
            ),
            ("order_reviews", ",,,,,,"),
            ("geolocation", '01024,-.5,1000.," x ",ab  '),
            ("stock", 'not one of ours,"'),
        ],
        8: [
            ("order_items", "o,1,p,s,,9999999999.994,0"),
            ("order_items", '"o",01,p,s,,1,1'),
            ("order_items", "o,2,p,s,,9999999999.995,x"),
            ("order_items", "o,2147483648,p,s,,1,1"),
            ("order_items", "o,3,p,s,2023-02-29 00:00:00,1,1"),
            ("order_items", 'o,"",p,s,,1,1'),
            ("order_items", "o,,p,s,,1,1"),
            ("order_items", "o,,p,s,,1,1"),
            ("geolocation", "1,NaN,1,a,b"),
            ("customers", '"",,1,a,abc'),
            ("customers", '"",u,1,a,é🙂'),
            ("sellers", 's,1,"cut off'),
            ("sellers", "s,1,a,b,"),
            ("sellers", ""),
        ],
    }
    records = [
        (load_id, table, text)
        for load_id, entries in records_by_load.items()
        for table, text in entries
    ]
    return [
        row(
            "csv_records",
            -number,
            load_id,
            table,
            f"odd/{'Zaé'[number % 3]}.csv",
            number,
            text,
        )
        for number, (load_id, table, text) in enumerate(records, start=1)
    ]


def build_edge_case_shop(sample_path: Path) -> Shop:
    """Extend a sample export with edge cases: nulls, blanks, ties, key collisions and unmatched CDC events."""
    edge_cases = {
        **_build_edge_case_sources(),
        **_build_edge_case_changes(),
        "csv_records": _build_edge_case_csv_records(),
    }
    return {
        table: rows + edge_cases[table]
        for table, rows in read_shop(sample_path).items()
    }
