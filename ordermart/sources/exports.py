"""Read a folder of Parquet exports, where each table is a file or folder named `<table>.parquet`."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermart.files import HadoopFiles
from ordermart.session import run_concurrently
from ordermart.sources.schemas import DECLARED_COLUMNS, SOURCES, to_ddl
from ordermart.sources.store import StoredTable, TableStore


def export_path(root: str, table: str) -> str:
    return f"{root}/{table}.parquet"


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table and cast it to its declared schema. Extra columns are dropped; missing ones raise ValueError."""
    df = spark.read.parquet(export_path(root, table))
    declared_columns = DECLARED_COLUMNS[table]
    if df.dtypes == list(declared_columns.items()):
        return df
    missing_columns = [
        column for column in declared_columns if column not in df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"{export_path(root, table)} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in declared_columns.items()
        ]
    )


class Exports(Mapping[str, DataFrame]):
    """Lazily loaded mapping from table name to DataFrame for the nine source tables in an export folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = {}

    def open(self, tables: Iterable[str] = SOURCES) -> "Exports":
        """Open and validate tables concurrently, since each blocks on storage I/O."""
        run_concurrently(
            self.spark,
            self.__getitem__,
            [table for table in tables if table not in self._opened],
        )
        return self

    def stamp(self) -> dict[str, list[int]]:
        """Return the size and modification time of each existing export, used to detect replaced exports."""
        files = HadoopFiles(self.spark)
        paths = [files.absolute(export_path(self.root, table)) for table in SOURCES]
        return {
            path: [files.size(path), files.modified_at(path)]
            for path in paths
            if files.exists(path)
        }

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = read_source(
                self.spark, self.root, SOURCES[table].name
            )
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCES)

    def __len__(self) -> int:
        return len(SOURCES)


def register_exports(
    store: TableStore, root: str, tables: Iterable[str] = SOURCES
) -> TableStore:
    """Register exports for tables missing from `store`. No data is copied, so the exports must not be modified."""
    files = HadoopFiles(store.spark)

    def build_table_metadata(table: str) -> StoredTable:
        columns = dict(read_source(store.spark, root, table).dtypes)
        return StoredTable(to_ddl(columns), (files.absolute(export_path(root, table)),))

    new_tables = run_concurrently(
        store.spark,
        build_table_metadata,
        [table for table in tables if table not in store],
    )
    if new_tables:
        store.commit(new_tables)
    return store
