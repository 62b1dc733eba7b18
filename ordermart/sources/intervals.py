"""Track the changes merged between two versions of a table store."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermart.operators.keys import KeySet
from ordermart.sources.store import ChangeBatch, TableStore


@dataclass(frozen=True)
class VersionInterval:
    """Snapshots of the same store at an earlier and a later version."""

    before: TableStore
    after: TableStore

    def is_unchanged(self, tables: Iterable[str]) -> bool:
        return all(
            self.before.tables[name] == self.after.tables[name] for name in tables
        )

    def has_only_merges(self, tables: Iterable[str]) -> bool:
        """Return False if any table was fully overwritten, which the methods below cannot detect."""
        return all(
            self.before.tables[name].origin == self.after.tables[name].origin
            for name in tables
        )

    def changes(self, name: str) -> DataFrame:
        """Return the changes merged into a table, including every inserted or updated row."""
        return self.after.tables[name].read_batches(
            self.after.spark, self._batches(name)
        )

    def changed_keys(self, name: str, *key_columns: str) -> KeySet:
        """Return the keys of the rows in `changes`."""
        return KeySet(
            self.changes(name).select(*key_columns),
            sum(batch.rows for batch in self._batches(name)),
        )

    def earlier_rows(self, name: str, *key_columns: str) -> DataFrame:
        """Return the rows in the earlier snapshot that match the changed keys."""
        return self.before.read(name, self.changed_keys(name, *key_columns))

    def _batches(self, name: str) -> tuple[ChangeBatch, ...]:
        return self.after.tables[name].batches[len(self.before.tables[name].batches) :]
