"""Versioned Parquet tables supporting overwrite, append and merge with snapshot isolation for readers.

Each write is staged in a new folder. A commit then adds a small, numbered manifest listing the folders that
make up each table. As a result, multi-table commits are atomic, output from interrupted jobs is never
visible, and existing files are never overwritten. A store supports one writer at a time.
"""

import json
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.files import HadoopFiles
from ordermart.operators.changes import (
    DELETED,
    SEQUENCE,
    latest_per_key,
    anti_join_keys,
)
from ordermart.operators.frames import create_literal_df
from ordermart.operators.keys import KeySet
from ordermart.scratch import create_work_folder
from ordermart.session import run_concurrently
from ordermart.sources.schemas import to_ddl

# Compact a table when the read cost of its pending batches relative to its size, or their count, exceeds these limits.
REWRITE_RATIO_THRESHOLD = 0.25
REWRITE_BATCH_THRESHOLD = 32

# Tables consist mostly of high-cardinality IDs, which only compress with a codec that uses entropy coding.
COMPRESSION = "zstd"

# Parquet skips pages whose key range has no requested key, so a point lookup in a sorted table reads this many rows.
SORTED_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "128",
    "parquet.page.size.row.check.min": "128",
}


@dataclass(frozen=True)
class ChangeBatch:
    """Metadata for the changes written by one merge (one per key), including their change ID range."""

    folder: str
    lowest_id: int
    highest_id: int
    rows: int
    size: int


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table consisting of base data in `folders` plus change batches.

    The first `rewritten` batches are already compacted into the base data. If `sorted_by` is set, files and
    pages are clustered by ranges of those columns, and compaction preserves that layout.
    """

    schema: str
    folders: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    batches: tuple[ChangeBatch, ...] = ()
    rewritten: int = 0
    merged_onto: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @classmethod
    def from_json(cls, fields: Mapping[str, Any]) -> "StoredTable":
        tuple_fields = {
            name: tuple(fields.get(name, ()))
            for name in ("folders", "keys", "merged_onto", "sorted_by")
        }
        return cls(
            **{
                **fields,
                **tuple_fields,
                "batches": tuple(ChangeBatch(**b) for b in fields["batches"]),
            }
        )

    @property
    def origin(self) -> tuple[str, ...]:
        """The folders from the last full write, unaffected by merges."""
        return self.merged_onto if self.batches else self.folders

    @property
    def pending(self) -> tuple[ChangeBatch, ...]:
        """The uncompacted batches that must be applied at read time."""
        return self.batches[self.rewritten :]

    def with_columns(self, columns: Mapping[str, str]) -> "StoredTable":
        """Return a view of the same files projected to `columns`."""
        return replace(self, schema=to_ddl(columns))

    def read(self, spark: SparkSession, key_filter: KeySet | None = None) -> DataFrame:
        """Read the current rows, applying the optional `key_filter` before merging in pending changes."""

        def apply_key_filter(df: DataFrame) -> DataFrame:
            return key_filter.restrict(df) if key_filter else df

        base_df = apply_key_filter(_read_folders(spark, self.schema, self.folders))
        if not self.pending:
            return base_df
        # A pending change may have arrived late, so compare it against all newer changes, including deletes,
        # even if they are already compacted into `folders`.
        min_pending_id = min(batch.lowest_id for batch in self.pending)
        candidate_batches = [
            batch for batch in self.batches if batch.highest_id >= min_pending_id
        ]
        changes = self.read_batches(spark, candidate_batches).filter(
            f"{SEQUENCE} >= {min_pending_id}"
        )
        latest_changes = (
            latest_per_key(changes, self.keys)
            if len(candidate_batches) > 1
            else changes
        )
        upserts = apply_key_filter(
            latest_changes.filter(f"NOT {DELETED}").drop(SEQUENCE, DELETED)
        )
        if key_filter:
            return anti_join_keys(base_df, changes, self.keys).unionByName(upserts)
        changed_keys = KeySet(
            changes.select(*self.keys), sum(batch.rows for batch in candidate_batches)
        )
        return changed_keys.exclude(base_df).unionByName(upserts)

    def read_batches(
        self, spark: SparkSession, batches: Sequence[ChangeBatch]
    ) -> DataFrame:
        """Read the change records in the given batches."""
        schema = f"{self.schema}, {SEQUENCE} bigint, {DELETED} boolean"
        return _read_folders(spark, schema, [batch.folder for batch in batches])


def _read_folders(
    spark: SparkSession, schema: str, folders: Sequence[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_literal_df(spark, [], schema)
    )


def _schema_ddl(df: DataFrame) -> str:
    return to_ddl(dict(df.dtypes))


class TableStore(Mapping[str, DataFrame]):
    """Mapping from name to DataFrame for the tables under `root`, as of the latest commit or a given `version`.

    An instance only advances through its own commits, so it always provides a consistent snapshot.
    `notes` holds small metadata values, such as job progress, that are committed atomically with the data.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self._files = HadoopFiles(spark)
        self._lock = threading.Lock()
        self.root = self._files.absolute(root)
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._files.read_text(self._version_file(self.version)))
            if self.version
            else {}
        )
        self.tables = {
            name: StoredTable.from_json(table)
            for name, table in manifest.get("tables", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "TableStore":
        """Open the store at `root`, or create an empty one for the application's lifetime if `root` is omitted."""
        return cls(spark, root or create_work_folder(spark))

    def at(self, version: int) -> "TableStore":
        """Return a snapshot of this store as of `version`."""
        return TableStore(self.spark, self.root, version)

    def read(self, name: str, key_filter: KeySet | None = None) -> DataFrame:
        """Read a table's current rows, optionally restricted to those matching `key_filter`."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return self.tables[name].read(self.spark, key_filter)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def commit(
        self, tables: Mapping[str, StoredTable], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit the staged `tables` and `notes`, leaving all others unchanged.

        Raises FileExistsError if another writer has committed since this store was opened. This is a best-effort
        conflict check, not a lock: see `Files.create_text` for the behavior of simultaneous commits.
        """
        with self._lock:
            tables, notes = {**self.tables, **tables}, {**self.notes, **(notes or {})}
            manifest = {
                "tables": {name: asdict(table) for name, table in tables.items()},
                "notes": notes,
            }
            self._files.create_text(
                self._version_file(self.version + 1), json.dumps(manifest, indent=1)
            )
            self.version, self.tables, self.notes = self.version + 1, tables, notes

    def declare(self, name: str, columns: Mapping[str, str]) -> None:
        """Create an empty table if it does not already exist."""
        if name not in self:
            self.commit({name: StoredTable(to_ddl(columns))})

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its committed contents."""
        self.commit({name: self.stage(name, df)})
        return self[name]

    def stage(
        self, name: str, df: DataFrame, sorted_by: Sequence[str] = ()
    ) -> StoredTable:
        """Write a table's new contents without committing them."""
        return StoredTable(
            _schema_ddl(df),
            (self._write(name, df, sorted_by),),
            sorted_by=tuple(sorted_by),
        )

    def extended(self, name: str, staged_table: StoredTable) -> StoredTable:
        """Return a table's metadata with `staged_table` appended. The table does not need to exist yet."""
        table = self.tables.get(name, StoredTable(staged_table.schema))
        return replace(table, folders=table.folders + staged_table.folders)

    def stage_partitioned(self, name: str, df: DataFrame, column: str) -> StoredTable:
        """Stage `df` in `<column>=<value>` partition folders, excluding the partition column from the schema."""
        folder = self._write(name, df, partition_by=[column])
        partitions = sorted(
            f"{folder}/{entry}"
            for entry in self._files.names_in(folder)
            if entry.startswith(f"{column}=")
        )
        return StoredTable(_schema_ddl(df.drop(column)), tuple(partitions))

    def stage_split(
        self, name: str, df: DataFrame, flag_column: str
    ) -> tuple[StoredTable, StoredTable]:
        """Stage two tables in one pass: rows where `flag_column` is true, and rows where it is false."""
        table = self.stage_partitioned(name, df, flag_column)
        true_folders, false_folders = (
            tuple(folder for folder in table.folders if folder.endswith(suffix))
            for suffix in ("=true", "=false")
        )
        return replace(table, folders=true_folders), replace(
            table, folders=false_folders
        )

    def stage_merge(
        self, name: str, changes: DataFrame, keys: Sequence[str], rewrite: bool = False
    ) -> StoredTable:
        """Stage upserts and deletes by key. The highest change ID wins, regardless of batch or arrival order.

        Only the changes are written until a compaction threshold is exceeded or `rewrite` forces compaction.
        The cost of frequent merges therefore scales with change volume rather than table size.
        """
        table = self.tables.get(name) or StoredTable(
            _schema_ddl(changes.drop(SEQUENCE, DELETED))
        )
        folder = self._write(name, latest_per_key(changes, keys))
        change_ids = _read_folders(self.spark, f"{SEQUENCE} bigint", [folder])
        min_id, max_id, row_count = change_ids.agg(
            F.min(SEQUENCE), F.max(SEQUENCE), F.count("*")
        ).first()
        if row_count:
            batches = (
                *table.batches,
                ChangeBatch(
                    folder, min_id, max_id, row_count, self._files.size(folder)
                ),
            )
            table = replace(
                table, keys=tuple(keys), batches=batches, merged_onto=table.origin
            )
        return (
            self._rewritten(name, table)
            if table.pending and (rewrite or self._worth_rewriting(table))
            else table
        )

    def compact(self, scans: int | None = None) -> None:
        """Compact tables with pending changes.

        If `scans` is provided, only compact tables where the cost is amortized over that many scans.
        """
        pending = {name: table for name, table in self.tables.items() if table.pending}
        self._rewrite(
            {
                name: t
                for name, t in pending.items()
                if scans is None or self._worth_rewriting(t, scans)
            }
        )

    def sort(self, sort_keys: Mapping[str, tuple[str, ...]]) -> None:
        """Rewrite each table in `sort_keys` that is not already sorted by the given columns."""
        tables = {
            name: replace(self.tables[name], sorted_by=keys)
            for name, keys in sort_keys.items()
            if name in self
        }
        self._rewrite(
            {
                name: table
                for name, table in tables.items()
                if table != self.tables[name]
            }
        )

    def folders_in_use(self) -> set[str]:
        """Return the data folders referenced by this version."""
        return {
            folder
            for table in self.tables.values()
            for folder in (*table.folders, *(batch.folder for batch in table.batches))
        }

    def written_folders(self) -> list[str]:
        """List all data folders under the root, whether current, superseded or uncommitted."""
        table_paths = [
            f"{self.root}/{name}"
            for name in self._files.names_in(self.root)
            if not name.startswith("_")
        ]
        return [
            f"{table_path}/{folder}"
            for table_path in table_paths
            for folder in self._files.names_in(table_path)
        ]

    def _rewrite(self, tables: Mapping[str, StoredTable]) -> None:
        if tables:
            self.commit(
                run_concurrently(
                    self.spark, lambda name: self._rewritten(name, tables[name]), tables
                )
            )

    def _rewritten(self, name: str, table: StoredTable) -> StoredTable:
        folder = self._write(name, table.read(self.spark), table.sorted_by)
        return replace(table, folders=(folder,), rewritten=len(table.batches))

    def _worth_rewriting(self, table: StoredTable, scans: int = 1) -> bool:
        if len(table.pending) * scans < 2:
            return False
        if len(table.pending) > REWRITE_BATCH_THRESHOLD:
            return True
        base_size = sum(self._files.size(folder) for folder in table.folders)
        return (
            scans * sum(batch.size for batch in table.pending)
            > REWRITE_RATIO_THRESHOLD * base_size
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> str:
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        writer = df.write
        if sort_by:
            writer = (
                df.repartitionByRange(*sort_by)
                .sortWithinPartitions(*sort_by)
                .write.options(**SORTED_PAGE_OPTIONS)
            )
        writer.partitionBy(*partition_by).parquet(folder, compression=COMPRESSION)
        return folder

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        names = self._files.names_in(f"{self.root}/_versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )
