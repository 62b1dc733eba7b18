"""Readers for the two replication (CDC) logs: one for orders, and one for six other source tables.

Changes may be redelivered as exact duplicates, and may arrive days after newer changes to the same row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.files import HadoopFiles
from ordermart.operators.changes import DELETED, SEQUENCE
from ordermart.operators.checks import has_any_null
from ordermart.sources.schemas import (
    CHANGE_HEADER,
    DETAIL_STRUCTS,
    LOGS,
    ORDERS,
    SOURCES,
    to_ddl,
)

# The struct column holding each replicated table's row, after both logs are normalized to the detail log format.
ROW_STRUCTS = {ORDERS.name: "order_row", **DETAIL_STRUCTS}
REPLICATED_TABLES = tuple(ROW_STRUCTS)


def stream_log(
    spark: SparkSession, root: str, log_name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream `<log_name>.parquet` under `root`, which may be a single file or a folder of incoming files."""
    if not HadoopFiles(spark).exists(f"{root}/{log_name}.parquet"):
        raise FileNotFoundError(f"there is no {log_name}.parquet under {root}")
    # Raise maxFileAge: by default, Spark skips incoming files with a modification time more than a week old.
    reader = spark.readStream.schema(to_ddl(LOGS[log_name])).options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )
    # Spark can only stream a single file through a glob pattern, hence the braces.
    return reader.parquet(f"{root}/{{{log_name}.parquet}}")


def as_detail_log(order_log: DataFrame) -> DataFrame:
    """Convert the order log to the detail log format, with a `table_name` column and a row struct."""
    row_struct = F.struct(*ORDERS.columns).alias(ROW_STRUCTS[ORDERS.name])
    return order_log.select(
        *CHANGE_HEADER, F.lit(ORDERS.name).alias("table_name"), row_struct
    )


def stream_both_logs(spark: SparkSession, root: str) -> DataFrame:
    """Union both logs into one stream. Change IDs are assigned per log, so `log_name` is part of a change's key."""
    orders = as_detail_log(stream_log(spark, root, "order_changes")).withColumn(
        "log_name", F.lit("order_changes")
    )
    details = stream_log(spark, root, "detail_changes").withColumn(
        "log_name", F.lit("detail_changes")
    )
    return orders.unionByName(details, allowMissingColumns=True)


def extract_table_changes(
    change_log: DataFrame, table: str, *passthrough_columns: str
) -> DataFrame:
    """Extract a table's changes with `passthrough_columns`, dropping those with a null row or any null key column."""
    source = SOURCES[table]
    struct_column = ROW_STRUCTS[table]
    changes = change_log.filter(
        f"table_name = '{table}' AND {struct_column} IS NOT NULL"
    ).selectExpr(
        *[
            column if column == source.identity else f"{struct_column}.{column}"
            for column in source.columns
        ],
        f"change_id AS {SEQUENCE}",
        f"operation = 'delete' AS {DELETED}",
        *passthrough_columns,
    )
    return changes.filter(~has_any_null(source.primary_key))
