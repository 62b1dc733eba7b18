"""Tests for CSV loading, including files split across tasks. All data is synthetic, and some is deliberately malformed."""

import gzip
import random

import pytest

from ordermart.cli import main
from ordermart.ingest.constraints import check_constraints
from ordermart.ingest.deliveries import Delivery, load_deliveries
from ordermart.operators.frames import create_literal_df
from ordermart.plans.publish import Destination
from ordermart.sources.csv_files import CsvFolder, load_csv
from ordermart.sources.schemas import SELLERS, SOURCES, to_ddl
from ordermart.sources.store import TableStore
from tests.comparison import assert_rows_equal
from tests.sessions import setting


@pytest.fixture
def small_splits(spark):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        yield


def _write(base_dir, files: dict[str, str]) -> str:
    for name, records in files.items():
        path = base_dir / name
        content = f"header\n{records}".encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return str(base_dir)


def test_multiline_comments_are_preserved_across_splits(spark, tmp_path, small_splits):
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "\0",
        "é",
        "🙂",
        "word",
    ]
    comments = [
        None,
        "",
        "line\n" * 300,
        *("".join(rng.choices(tokens, k=12)) for _ in range(80)),
    ]
    fields = [
        "" if text is None else '"' + text.replace('"', '""') + '"' for text in comments
    ]
    records = [f"r,o,{index},,{field},,\n" for index, field in enumerate(fields)]
    files = {
        "order_reviews/a.csv": "".join(records[:60]),
        "order_reviews/b.csv": "".join(records[60:]),
    }
    delivery = Delivery(spark, _write(tmp_path, files), allow_missing=True)
    assert delivery.is_acceptable
    assert_rows_equal(
        delivery.table("order_reviews").select(
            "review_row_id", "review_score", "review_comment_message"
        ),
        [(index + 1, index, text) for index, text in enumerate(comments)],
    )


def test_oversized_record_is_reported_with_line_range(spark, tmp_path):
    text = (
        'a,"stray\n'
        + "b,c\n" * 50
        + 'd,"stray\n'
        + 'e,1,"two\nlines",\n'
        + 'f,"cut off\nhere'
    )
    records_df = CsvFolder(spark, _write(tmp_path, {"sellers.csv": text})).records(
        max_record_bytes=100
    )
    assert_rows_equal(
        records_df.selectExpr("line_number", "last_line_number", "reason", "fields[2]"),
        [
            (2, 53, "too_long", None),
            (54, 55, None, "two\nlines"),
            (56, 57, "open_quote", None),
        ],
    )


def test_deliveries_load_in_order_and_header_only_file_truncates_table(spark, tmp_path):
    header_only = {f"{name}.csv": "" for name in SOURCES}
    loads = [
        header_only | {"sellers.csv": "s1,,,\n"},
        {"sellers.csv": ""},
        header_only | {"sellers.csv": "x\n"},
        header_only,
    ]
    folders = {
        number: _write(tmp_path / str(number), files)
        for number, files in enumerate(loads, start=1)
    }
    report_df = load_deliveries(folders, TableStore(spark, str(tmp_path / "raw")))
    assert_rows_equal(
        report_df.filter("table_name = 'sellers'").select(
            "load_number", "unreadable_count", "outcome", "rows_after"
        ),
        [
            (1, 0, "accepted", 1),
            (2, None, "missing_file", 1),
            (3, 1, "bad_records", 1),
            (4, 0, "accepted", 0),
        ],
    )


def test_load_replaces_all_tables_atomically(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    open_raw_store = Destination(spark, warehouse_dir).raw
    initial_files = {
        "sellers.csv": 's1,01037,"",VA\r\n',
        "customers.csv.gz": "c1,u1,,,\n",
        "notes.txt": "not a table\n",
    }
    assert (
        main(
            [
                "load",
                warehouse_dir,
                _write(tmp_path / "first", initial_files),
                "--empty-missing",
            ]
        )
        == 0
    )
    assert "notes.txt" in capsys.readouterr().out
    assert (
        set(open_raw_store()) == set(SOURCES)
        and open_raw_store()["customers"].count() == 1
    )
    assert_rows_equal(open_raw_store()["sellers"], [("s1", 1037, "", "VA")])

    initial_tables = open_raw_store().tables
    invalid_files = {
        "sellers/1.csv": "s2,1,a,VA\n",
        "sellers/2.csv": "s2,1,a,VA\n",
        "order_payments.csv": "o,1,cash,1,ten\n",
    }
    assert (
        main(
            [
                "load",
                warehouse_dir,
                _write(tmp_path / "broken", invalid_files),
                "--empty-missing",
            ]
        )
        == 1
    )
    stdout = capsys.readouterr().out
    assert (
        open_raw_store().tables == initial_tables
        and stdout.count("primary_key") == 2
        and "payment_value" in stdout
    )

    partial_dir = _write(tmp_path / "last", {"sellers.csv": "s3,,,\n"})
    assert main(["load", warehouse_dir, partial_dir]) == 1
    assert (
        open_raw_store().tables == initial_tables
        and "no file for customers, geolocation" in capsys.readouterr().out
    )
    assert main(["load", warehouse_dir, partial_dir, "--empty-missing"]) == 0
    assert open_raw_store()["customers"].isEmpty()
    assert_rows_equal(open_raw_store()["sellers"], [("s3", None, None, None)])


def test_files_are_matched_to_tables_by_relative_path(spark, tmp_path):
    table_by_path = {
        "my_shop_order_items_dataset.csv": "order_items",
        "my_shop_orders_dataset.csv": "shop_orders",
        "product_category_name_translation.csv": "product_category_translation",
        "table=products/part-0.txt": "products",
        "sellers.csv": "sellers",
        "sellers/2024/part-0.csv": "sellers",
        "customers_1.csv": "customers",
    }
    files = {name: name for name in [*table_by_path, "old_customers.csv"]}
    folder = CsvFolder(spark, _write(tmp_path / "sent in" / "orders", files))
    assert_rows_equal(
        folder.records().selectExpr("fields[0]", "table_name"), table_by_path.items()
    )
    assert [path.rpartition("/")[2] for path in folder.unmatched_files] == [
        "old_customers.csv"
    ]


def test_plain_file_line_numbers_are_continuous_across_splits(
    spark, tmp_path, small_splits
):
    text = "".join(f"s,{line},a,\n" for line in range(2, 300))
    records_df = CsvFolder(
        spark, _write(tmp_path, {"sellers/a.csv": text, "sellers/b.csv": text})
    ).records()
    assert_rows_equal(
        records_df.selectExpr("line_number", "int(fields[1])"),
        [(line, line) for line in range(2, 300)] * 2,
    )


def test_load_csv_parses_valid_file_and_reports_invalid_line(spark, tmp_path):
    _write(
        tmp_path, {"good.csv": "s1,007,a,\n", "bad.csv": 's1,7,"a\nb",\ns2,seven,a,\n'}
    )
    assert_rows_equal(
        load_csv(spark, str(tmp_path / "good.csv"), SELLERS), [("s1", 7, "a", None)]
    )
    with pytest.raises(ValueError, match="line 4: bad_value in seller_zip_code_prefix"):
        load_csv(spark, str(tmp_path / "bad.csv"), SELLERS)


def test_check_constraints_reports_violations_in_typed_rows(spark):
    sellers = [
        ("a", 1, "", "VA  "),
        ("a", 2, "", "VAL"),
        (None, 3, "", None),
        (None, 4, "", ""),
        ("A", 5, "", "é🙂"),
    ]
    violations_df = check_constraints(
        create_literal_df(spark, sellers, to_ddl(SELLERS.columns)), SELLERS
    )
    assert_rows_equal(
        violations_df.select("seller_zip_code_prefix", "violation"),
        [
            (1, "primary_key"),
            (2, "primary_key"),
            (2, "state_length"),
            (3, "required"),
            (4, "required"),
        ],
    )
