"""Jobs on the CSV delivery archive, a single table containing the records of many numbered loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.ingest.constraints import check_record_constraints
from ordermart.operators.changes import diff_snapshots, latest_per_key
from ordermart.operators.checks import has_any_null
from ordermart.operators.ordered import add_row_number
from ordermart.scratch import materialize
from ordermart.sources.csv_text import parse_records, to_typed_rows
from ordermart.sources.schemas import SourceTable


def _inspect_data_records(archive_df: DataFrame) -> DataFrame:
    return parse_records(archive_df.filter("record_number != 0"))


def find_unreadable_records(archive_df: DataFrame) -> DataFrame:
    """Return the malformed records that abort their load, with file, position and reason."""
    malformed_df = _inspect_data_records(archive_df).filter("reason IS NOT NULL")
    return malformed_df.select(
        "record_id",
        "load_number",
        "table_name",
        "file_name",
        "record_number",
        "reason",
        "column_name",
    )


def find_constraint_violations(archive_df: DataFrame) -> DataFrame:
    """Check constraints on the parseable records within each load, returning one row per violation."""
    scope_columns = ("load_number", "table_name")
    violations_df = check_record_constraints(
        _inspect_data_records(archive_df), ("record_id", *scope_columns), scope_columns
    )
    return violations_df.select("record_id", "violation", *scope_columns)


def parse_loads_with_row_numbers(
    archive_df: DataFrame, table: SourceTable
) -> DataFrame:
    """Return typed rows for a table with no natural key, numbered from 1 in file order within each load.

    A load is excluded entirely if any of its records for this table is malformed.
    """
    records_df = materialize(
        _inspect_data_records(archive_df.filter(F.col("table_name") == table.name))
    )
    # Collect to avoid a skewed join: loads are few and large, so joining on load_number would send each to one task.
    failed_loads = [
        load_number
        for (load_number,) in records_df.filter("reason IS NOT NULL")
        .select("load_number")
        .distinct()
        .collect()
    ]
    sort_columns = ("file_name", "record_number", "record_id")
    typed_df = to_typed_rows(
        records_df.filter(~F.col("load_number").isin(failed_loads)),
        table,
        "load_number",
        *sort_columns
    )
    return add_row_number(
        typed_df, table.identity, sort_columns, keys=["load_number"]
    ).select("load_number", *table.columns)


def diff_loads(
    archive_df: DataFrame, table: SourceTable, old_load: int, new_load: int
) -> DataFrame:
    """Diff two snapshots of a table, for replicating a source that has no change log.

    Malformed records and records with null keys are skipped. Duplicate keys resolve to the latest record.
    """

    def build_snapshot(load_number: int) -> DataFrame:
        records_df = _inspect_data_records(
            archive_df.filter(
                (F.col("load_number") == load_number)
                & (F.col("table_name") == table.name)
            )
        )
        valid_df = to_typed_rows(records_df, table, "record_id").filter(
            ~has_any_null(table.primary_key)
        )
        return latest_per_key(valid_df, table.primary_key, "record_id").drop(
            "record_id"
        )

    return diff_snapshots(
        build_snapshot(old_load), build_snapshot(new_load), table.primary_key
    )
