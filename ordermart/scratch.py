"""Scratch storage in the shared folder set by `spark.checkpoint.dir`, which survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from ordermart.files import HadoopFiles

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that exists for the lifetime of the application."""
    parent = get_shared_folder(spark)
    return HadoopFiles(spark).create_temporary_folder(parent, "ordermart")


def materialize(
    rows: DataFrame, *partition_by: str, session: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back, using `session` if provided.

    Truncates lineage like a checkpoint, and also gives downstream steps column pruning and accurate size statistics.
    """
    path = f"{create_work_folder(rows.sparkSession)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows`. Unlike writing a table, this preserves partitions and their order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()
