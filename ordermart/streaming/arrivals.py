"""Deduplicate changes across micro-batches, at a cost that scales with the batch rather than the full history.

Duplicates can arrive at any time, so a streaming `dropDuplicates` could never expire its state, and it would shuffle
all duplicates of a change to one task. Instead, seen changes are stored in a table partitioned by the day of their
`changed_at`. Duplicates share the same day, so a batch only reads the partitions for the days it contains.
"""

from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.sources.store import StoredTable, TableStore

# Each batch adds one folder per day it contains. Days with more folders than this are compacted into one.
MAX_FOLDERS_PER_DAY = 16


def change_day() -> Column:
    """Return `changed_at` as days since the Unix epoch, or 0 if it is null."""
    return F.expr("coalesce(unix_date(to_date(changed_at)), 0)")


def _parse_partition_day(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def select_day_partitions(table: StoredTable, days: Container[int]) -> StoredTable:
    """Prune a table of received changes to the partitions for the given days."""
    return replace(
        table,
        folders=tuple(
            folder for folder in table.folders if _parse_partition_day(folder) in days
        ),
    )


@dataclass(frozen=True)
class Arrivals:
    """A batch's `new` changes, their partition `days`, and the staged table of all changes `received` so far."""

    new: DataFrame
    days: set[int]
    received: StoredTable


def _stage_by_day(store: TableStore, name: str, changes: DataFrame) -> StoredTable:
    return store.stage_partitioned(
        name, changes.withColumn("day", change_day()).hint("rebalance", "day"), "day"
    )


def _compact_partitions(
    store: TableStore, name: str, table: StoredTable
) -> StoredTable:
    days_to_compact = {
        day
        for day, folder_count in Counter(
            map(_parse_partition_day, table.folders)
        ).items()
        if folder_count > MAX_FOLDERS_PER_DAY
    }
    if not days_to_compact:
        return table
    compacted = _stage_by_day(
        store, name, select_day_partitions(table, days_to_compact).read(store.spark)
    )
    unchanged_folders = tuple(
        folder
        for folder in table.folders
        if _parse_partition_day(folder) not in days_to_compact
    )
    return replace(table, folders=unchanged_folders + compacted.folders)


def stage_new_changes(
    batch: DataFrame,
    store: TableStore,
    name: str,
    identity: Sequence[str] = ("change_id",),
) -> Arrivals:
    """Deduplicate a batch against table `name` on the `identity` columns, and stage an append of the new changes."""
    changes = batch.distinct()
    if name in store:
        days = {day for (day,) in batch.select(change_day()).distinct().collect()}
        existing_keys = (
            select_day_partitions(store.tables[name], days)
            .read(store.spark)
            .select(*identity)
        )
        changes = changes.join(existing_keys, list(identity), "left_anti").select(
            batch.columns
        )
    staged_changes = _stage_by_day(store, name, changes)
    received = _compact_partitions(store, name, store.extended(name, staged_changes))
    return Arrivals(
        staged_changes.read(store.spark),
        set(map(_parse_partition_day, staged_changes.folders)),
        received,
    )
