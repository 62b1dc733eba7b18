"""Atomically load a full CSV delivery of the nine source tables."""

import logging
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from ordermart.ingest.constraints import check_record_constraints
from ordermart.operators.frames import sum_by_key, count_rows, create_literal_df
from ordermart.operators.ordered import add_row_number
from ordermart.scratch import materialize
from ordermart.session import run_concurrently
from ordermart.sources.csv_files import CsvFolder
from ordermart.sources.csv_text import to_typed_rows
from ordermart.sources.schemas import SOURCES
from ordermart.sources.store import TableStore

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
MISSING_FILE = "missing_file"
BAD_RECORDS = "bad_records"
POSITION_COLUMNS = ("file_name", "line_number")
SUMMARY_SCHEMA = "table_name string, file_count bigint, record_count bigint, unreadable_count bigint, violating_count bigint"
REPORT_SCHEMA = f"load_number int, {SUMMARY_SCHEMA}, outcome string, rows_after bigint"


class Delivery:
    """The CSV files under `folder`, parsed and validated once.

    `faults` lists each record that is unreadable or violates a constraint. Orphan records and negative amounts
    are not faults: they are loaded, and the source checks report them afterwards. `missing_tables` lists tables
    with no file, not even a header-only one. A missing file is treated as a broken export unless
    `allow_missing` is set, in which case loading truncates those tables.
    """

    def __init__(self, spark: SparkSession, folder: str, allow_missing: bool = False):
        self.files = CsvFolder(spark, folder)
        self._allow_missing = allow_missing
        self.missing_tables = [
            name for name in SOURCES if not self.files.file_counts[name]
        ]
        if self.missing_tables:
            log.warning("%s has no file for %s", folder, ", ".join(self.missing_tables))
        for file in self.files.unmatched_files:
            log.warning("%s belongs to no table and is not loaded", file)

    @cached_property
    def _records(self) -> DataFrame:
        return self.files.records()

    @cached_property
    def faults(self) -> DataFrame:
        location_cols = ("table_name", *POSITION_COLUMNS, "last_line_number")
        unreadable = self._records.filter("reason IS NOT NULL").select(
            *location_cols, "reason", "column_name"
        )
        violations = check_record_constraints(
            self._records, location_cols, scope=["table_name"], stored=True
        )
        return materialize(unreadable.unionByName(violations, allowMissingColumns=True))

    @cached_property
    def outcome(self) -> str:
        """The validation outcome of this delivery. Missing files are detected without parsing any records."""
        if self.missing_tables and not self._allow_missing:
            return MISSING_FILE
        return ACCEPTED if self.faults.isEmpty() else BAD_RECORDS

    @property
    def is_acceptable(self) -> bool:
        return self.outcome == ACCEPTED

    def summary(self) -> DataFrame:
        """Count the files, records, unreadable records and constraint-violating records of each source table.

        Records are not counted if the delivery is rejected for a missing file.
        """
        file_counts = [
            (name, self.files.file_counts[name], None, None, None) for name in SOURCES
        ]
        tables = create_literal_df(self.files.spark, file_counts, SUMMARY_SCHEMA)
        if self.outcome == MISSING_FILE:
            return tables
        records = self._records.selectExpr(
            "table_name",
            "1 AS record_count",
            "int(reason IS NOT NULL) AS unreadable_count",
        )
        violating = (
            self.faults.filter("violation IS NOT NULL")
            .select("table_name", *POSITION_COLUMNS)
            .distinct()
        )
        return sum_by_key(
            [
                tables,
                records,
                violating.selectExpr("table_name", "1 AS violating_count"),
            ],
            "table_name",
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's readable records as typed rows, numbered in file order if it has no natural key."""
        table = SOURCES[name]
        if not table.identity:
            return to_typed_rows(self._records, table)
        numbered = add_row_number(
            to_typed_rows(self._records, table, *POSITION_COLUMNS),
            table.identity,
            POSITION_COLUMNS,
        )
        return numbered.select(*table.columns)


def full_refresh(delivery: Delivery, store: TableStore) -> bool:
    """Atomically replace all nine tables if the delivery passes validation. Return whether it was accepted.

    A table without records is truncated. A rejected or interrupted load leaves the store unchanged.
    """
    if delivery.is_acceptable:
        store.commit(
            run_concurrently(
                store.spark,
                lambda name: store.stage(name, delivery.table(name)),
                SOURCES,
            )
        )
    return delivery.is_acceptable


def load_deliveries(
    folders: Mapping[int, str], store: TableStore, allow_missing: bool = False
) -> DataFrame:
    """Load numbered deliveries in ascending order and return one report row per load and table.

    Each row has the `summary` counts, the load's `outcome` and the stored row count after the load (`rows_after`).
    """

    def validate_delivery(load_number: int) -> tuple[Delivery, list[Row]]:
        delivery = Delivery(store.spark, folders[load_number], allow_missing)
        return delivery, delivery.summary().collect()

    def count_stored_rows() -> dict[str, int]:
        return (
            dict(count_rows(store, "table_name", "row_count").collect())
            if store.tables
            else {}
        )

    # Validate deliveries concurrently; only the commits must happen in order.
    report, rows_after = [], count_stored_rows()
    for load_number, (delivery, summary) in run_concurrently(
        store.spark, validate_delivery, sorted(folders)
    ).items():
        if full_refresh(delivery, store):
            rows_after = count_stored_rows()
        report += [
            (load_number, *row, delivery.outcome, rows_after.get(row.table_name, 0))
            for row in summary
        ]
    return create_literal_df(store.spark, report, REPORT_SCHEMA)
