"""Filter a large table by a set of keys without shuffling the whole table."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import sql_literal
from ordermart.operators.changes import semi_join_keys, anti_join_keys
from ordermart.operators.frames import union_all, unique_column_name
from ordermart.scratch import materialize

# Up to this many keys are pushed down to the scan, which enables data skipping on a table sorted by them.
MAX_PUSHED_KEYS = 256

# Up to about this many keys, Spark broadcasts the keys themselves, so a Bloom filter would gain nothing.
FILTER_FROM_KEYS = 100_000

# The Bloom filter is capped at 2^22 64-bit words. At 32 keys per word it still rejects half of the
# non-matching rows; beyond that it isn't worth building, and only the join is used.
MAX_FILTER_WORDS = 2**22
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32


class KeySet:
    """A key set backed by `keys`, a DataFrame of at most `size` rows that is cheap to scan. Null is a valid key."""

    def __init__(self, keys: DataFrame, size: int):
        self.keys = keys
        self.size = size

    @classmethod
    def of(cls, dfs: Iterable[DataFrame], *columns: str) -> "KeySet":
        """Build a key set by materializing the distinct values of `columns` across `dfs`."""
        keys = materialize(union_all(df.select(*columns) for df in dfs).distinct())
        return cls(keys, keys.count())

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set. A Bloom filter drops most others before the shuffle."""
        if self.size == 0:
            return rows.filter(F.lit(False))
        if self.size <= MAX_PUSHED_KEYS:
            rows = rows.filter(self._listed)
        candidates = self.possible(rows) if self._is_worth_filtering else rows
        return semi_join_keys(candidates, self.keys, self.keys.columns)

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the set. Rows the Bloom filter rejects bypass the join."""
        if not self._is_worth_filtering:
            return anti_join_keys(rows, self.keys, self.keys.columns)
        false_positives = anti_join_keys(
            self.possible(rows), self.keys, self.keys.columns
        )
        return self.ruled_out(rows).unionByName(false_positives)

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key passes the Bloom filter, including false positives, without shuffling `rows`."""
        return self._sift(rows, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows that the Bloom filter rejects: the complement of `possible`."""
        return self._sift(rows, "left_anti")

    @cached_property
    def _listed(self) -> Column:
        """Pushdown predicate on the first key column. Uses OR, as Parquet would only use an IN list's min and max."""
        name, dtype = self.keys.dtypes[0]
        if dtype not in ("string", "int", "bigint"):
            return F.lit(True)
        values = {value for (value,) in self.keys.select(name).collect()}
        predicates = [
            f"{name} IS NULL" if value is None else f"{name} = {sql_literal(value)}"
            for value in values
        ]
        return F.expr(" OR ".join(sorted(predicates)) or "FALSE")

    @property
    def _is_worth_filtering(self) -> bool:
        return FILTER_FROM_KEYS < self.size <= MAX_FILTER_WORDS * MAX_KEYS_PER_WORD

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        """Join with a blocked Bloom filter, in which each key sets three bits of one word."""
        columns = ", ".join(self.keys.columns)
        word_index = F.expr(
            f"pmod(xxhash64({columns}), {min(self.size // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)})"
        )
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, shiftright(hash({columns}), {shift}) & 63)"
                for shift in (0, 6, 12)
            )
        )
        index_col = unique_column_name(rows, "_word")
        bits_col = unique_column_name(rows, "_bits")
        bloom_filter = self.keys.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(mask).alias(bits_col)
        )
        return rows.join(
            F.broadcast(bloom_filter),
            (word_index == F.col(index_col))
            & (F.col(bits_col).bitwiseAND(mask) == mask),
            how,
        )
