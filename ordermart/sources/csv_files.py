"""Parallel reader for folders of CSV files, with support for multiline quoted fields.

Spark's multiline reader processes each file in a single task. This reader splits files as plain text and parses
most of them directly from that scan. Only files with quoted line breaks are shuffled, so that a running count of
quote characters can identify record boundaries.
"""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.files import HadoopFiles
from ordermart.operators.frames import broadcast_if_small, skew_safe_join, union_all
from ordermart.operators.ordered import SLICE_ID, CumulativeSum, prefix_scan
from ordermart.scratch import materialize
from ordermart.sources.csv_text import has_open_quote, parse_records, to_typed_rows
from ordermart.sources.schemas import SOURCES, SourceTable

# Alternative table names used in exports, mapped to their canonical names.
TABLE_ALIASES = {
    "orders": "shop_orders",
    "product_category_name_translation": "product_category_translation",
}
_TABLE_NAMES_PATTERN = "|".join([*SOURCES, *TABLE_ALIASES])

# Within a delivery, table files are named `<table>.csv`, `<table>_<number>.csv` or `<shop>_<table>_dataset.csv`.
# Other files take their table from the nearest ancestor folder named `<table>` or `<label>=<table>`.
TABLE_FILE_PATTERN = rf"/(?:\w+_(?=\w+_dataset\.))?({_TABLE_NAMES_PATTERN})(?:_dataset|[-_]\d[-_\d]*)?\.(?i:csv)(?:\.\w+)?$"
TABLE_FOLDER_PATTERN = rf".*[/=]({_TABLE_NAMES_PATTERN})/"
URI_PREFIX_PATTERN = "^[^:/]+:(//[^/]*)?"
UNKNOWN_TABLE = "unknown"

# Each record must fit in memory. Larger records, usually caused by a stray quote, are reported instead of parsed.
MAX_RECORD_BYTES = 256 * 1024 * 1024

SPLIT_KEYS = ["file_name", SLICE_ID]
PARSE_RESULT_COLUMNS = ("fields", "reason", "column_name")


def _infer_table_name(spark: SparkSession, folder: str) -> Column:
    """Infer each file's table name using only its path relative to `folder`."""
    depth = (
        re.sub(URI_PREFIX_PATTERN, "", HadoopFiles(spark).absolute(folder))
        .rstrip("/")
        .count("/")
    )
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"{URI_PREFIX_PATTERN}(/[^/]+){{{depth}}}", ""
    )
    matches = [
        F.nullif(F.regexp_extract(relative_path, pattern, 1), F.lit(""))
        for pattern in (TABLE_FILE_PATTERN, TABLE_FOLDER_PATTERN)
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN_TABLE))


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_number` by applying a per-split offset (`shift`) to the consecutive positions in each split.

    `lines` must be materialized: Spark sizes splits based on the currently available cores, so two scans may
    split the same file differently.
    """
    last_line = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy(SLICE_ID)
    )
    offsets = lines.groupBy(SPLIT_KEYS).agg(
        (last_line - F.max("position")).alias("shift")
    )
    # Materialize the offsets so Spark knows their size when deciding whether to broadcast them.
    return lines.join(materialize(offsets), SPLIT_KEYS).withColumn(
        "line_number", F.col("position") + F.col("shift")
    )


def _merge_multiline_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble multiline records. Unterminated records keep only their first line; oversized ones get null text."""
    record_keys = ["table_name", "file_name", "span"]
    lines = lines.withColumn("span", F.expr("(toggled + 1) div 2"))
    span_stats = lines.groupBy(record_keys).agg(
        F.expr("sum(toggles) = 2 AS is_closed"),
        F.expr(f"sum(octet_length(record_text) + 1) <= {max_record_bytes} AS fits"),
        F.max("line_number").alias("last_line_number"),
    )
    record_lines = skew_safe_join(lines, span_stats, record_keys).filter(
        "(is_closed AND fits) OR (toggles = 1 AND toggled % 2 = 1)"
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_number", "record_text")))[
            "record_text"
        ],
        "\n",
    )
    return record_lines.groupBy(*record_keys, "last_line_number").agg(
        F.min("line_number").alias("line_number"),
        F.when(F.expr("bool_and(fits OR NOT is_closed)"), merged_text).alias(
            "record_text"
        ),
    )


class CsvFolder:
    """Recursive reader for the non-empty CSV files under `folder`, which may also be a single file.

    If `table` is provided, all files are assigned to it. `file_counts` holds the number of files per table, and
    `unmatched_files` lists the files that match no table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: SourceTable | None = None
    ):
        self.spark = spark
        self._text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        files = self._text.groupBy(F.struct("_metadata.file_path").alias("_metadata"))
        files = files.agg(
            F.bool_or(has_open_quote("value")).alias("spans_lines")
        ).select(
            F.col("_metadata.file_path").alias("file_name"),
            (F.lit(table.name) if table else _infer_table_name(spark, folder)).alias(
                "table_name"
            ),
            "spans_lines",
        )
        self._files = materialize(files.replace(TABLE_ALIASES, subset="table_name"))
        # Safe to collect: one row per file is smaller than Spark's own file listing.
        file_rows = self._files.collect()
        self.file_counts = Counter(file.table_name for file in file_rows)
        self.unmatched_files = sorted(
            file.file_name for file in file_rows if file.table_name == UNKNOWN_TABLE
        )
        self._spanning = [file.file_name for file in file_rows if file.spans_lines]

    def _lines(self, spanning: bool) -> DataFrame:
        lines = self._text.filter(
            F.col("_metadata.file_path").isin(self._spanning) == spanning
        ).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias(SLICE_ID),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("record_text"),
        )
        return lines.join(
            broadcast_if_small(self._files.drop("spans_lines")), "file_name"
        )

    def records(self, max_record_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
        """Return the materialized `parse_records` output with file names and line ranges, excluding headers."""

        def parse_and_materialize(records: DataFrame) -> DataFrame:
            trimmed_records = records.withColumn(
                "record_text", F.expr(r"trim(TRAILING '\r' FROM record_text)")
            )
            return materialize(parse_records(trimmed_records), "table_name")

        parsed_dfs = [
            _with_line_numbers(parse_and_materialize(self._lines(spanning=False)))
        ]
        if self._spanning:
            lines = self._lines(spanning=True).withColumn(
                "toggles", has_open_quote("record_text").cast("int")
            )
            lines = _with_line_numbers(materialize(lines))
            lines = prefix_scan(
                lines,
                ["file_name"],
                ["position"],
                {"toggled": CumulativeSum(F.col("toggles"))},
            )
            is_single_line = F.expr("toggles = 0 AND toggled % 2 = 0")
            single_line_records = lines.filter(is_single_line).select(
                "table_name", "file_name", "line_number", "record_text"
            )
            parsed_dfs.append(
                parse_and_materialize(
                    union_all(
                        [
                            single_line_records,
                            _merge_multiline_records(
                                lines.filter(~is_single_line), max_record_bytes
                            ),
                        ]
                    )
                )
            )
        last_line = F.coalesce(
            *(["last_line_number"] if self._spanning else []), "line_number"
        )
        return (
            union_all(parsed_dfs)
            .filter("line_number > 1")
            .select(
                "table_name",
                "file_name",
                "line_number",
                last_line.alias("last_line_number"),
                *PARSE_RESULT_COLUMNS,
            )
        )


def load_csv(spark: SparkSession, path: str, table: SourceTable) -> DataFrame:
    """Load a CSV file or folder as typed rows of `table`. Raise ValueError if any record is malformed."""
    records = CsvFolder(spark, path, table).records()
    if bad_record := records.filter("reason IS NOT NULL").drop("fields").first():
        column_suffix = (
            f" in {bad_record.column_name}" if bad_record.column_name else ""
        )
        raise ValueError(
            f"{bad_record.file_name}, line {bad_record.line_number}: {bad_record.reason}{column_suffix}"
        )
    return to_typed_rows(records, table)
