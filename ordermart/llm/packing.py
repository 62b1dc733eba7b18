"""Tokenize documents and pack them into training sequences using first-fit decreasing bin packing."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    parse_arrow_schema,
    blocks,
    map_batches,
    build_record_batch,
    text_or_empty,
)
from ordermart.llm.encoding import Encoder
from ordermart.llm.texts import sizes_to_offsets, expand_group_indices, mix64

BLOCK_BYTES = 8 << 20
# Each task caches encoded words, so small partitions are coalesced to roughly this many bytes of text.
TASK_BYTES = 160 << 20
# A sequence ID stores the group ID in its high bits and the index within the group in this many low bits.
SEQUENCE_BITS = 32


class BinTree:
    """Tournament tree over equal-sized bins. Each internal node stores the maximum free capacity in its subtree."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1
        self.room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in O(log n) time. Return the bin index and offset."""
        if self.room[1] < size:
            self._double()
        free, node = self.room, 1
        while node < self.leaves:
            node = 2 * node + (free[2 * node] < size)
        placement = node - self.leaves, self.capacity - free[node]
        free[node] -= size
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self.room[self.leaves :] + [self.capacity] * self.leaves
        self.leaves, self.room = len(bins), [0] * len(bins) + bins
        for node in reversed(range(1, self.leaves)):
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])


def _salt_duplicate_keys(keys: np.ndarray, key_counts: Counter) -> np.ndarray:
    """Salt duplicate keys so that heavily duplicated rows do not skew a single group."""
    salts = np.zeros(len(keys), np.int64)
    for row, key in enumerate(keys.tolist()):
        if key_counts[key]:
            salts[row] = TaskContext.get().partitionId() << 32 | key_counts[key]
        key_counts[key] += 1
    return mix64(keys + salts)


def _chunk_documents(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    capacity: int,
    n_groups: int,
    seed: int,
) -> DataFrame:
    """Tokenize each document into full-length chunks and at most one shorter chunk, each with a random `group`."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, token_ids binary, group long"
    arrow_schema = parse_arrow_schema(schema)

    def build_chunks(
        doc_ids: pa.Array, keys: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        ids_with_eos = np.insert(ids, bounds[1:], eos_id).astype("<u4")
        doc_tokens = np.diff(bounds) + 1
        doc_idx, chunk_idx = expand_group_indices(-(-doc_tokens // capacity))
        lengths = np.minimum(doc_tokens[doc_idx] - chunk_idx * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer(4 * sizes_to_offsets(lengths)),
            pa.py_buffer(ids_with_eos),
        ]
        token_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers)
        group = (mix64(keys[doc_idx] + mix64(chunk_idx)) % n_groups).astype(np.int64)
        return build_record_batch(
            [
                pc.take(doc_ids, doc_idx),
                chunk_idx * capacity,
                lengths,
                doc_tokens[doc_idx],
                token_ids,
                group,
            ],
            arrow_schema,
        )

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        key_counts = Counter()
        for block in blocks(batches, BLOCK_BYTES):
            keys = _salt_duplicate_keys(block["key"].to_numpy(), key_counts)
            for rows, ids, bounds in encoder.encode(block["text"]):
                yield build_chunks(block["doc_id"][rows], keys[rows], ids, bounds)

    key = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    return map_batches(
        docs.select("doc_id", text_or_empty().alias("text"), key.alias("key")),
        chunk_partition,
        schema,
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    pieces_per_group: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most `capacity` tokens.

    Each document is tokenized and terminated with `eos_id`, so null or empty text yields only that token. Only
    documents longer than `capacity` are split. Chunks are randomly assigned to groups of roughly
    `pieces_per_group`. Each group is packed independently using first-fit decreasing, with length ties
    broken by `doc_id`. Duplicate rows are packed once per occurrence.

    Output columns are `doc_id`, `start` (token offset within the document), `length`, `doc_tokens`,
    `token_ids` (little-endian uint32), `sequence_id` and `offset`. Sequence IDs are not consecutive.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    # Three bytes per token is a rough estimate, but it only affects group size.
    text_bytes = F.octet_length(text_or_empty())
    stats = docs.agg(
        F.sum(text_bytes), F.sum(F.ceil((text_bytes / 3 + 1) / capacity))
    ).first()
    total_bytes, estimated_chunks = (value or 1 for value in stats)
    n_partitions = max(
        math.ceil(total_bytes / TASK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_groups = math.ceil(estimated_chunks / pieces_per_group)
    chunks = _chunk_documents(
        docs.coalesce(n_partitions),
        Path(tokenizer_path).read_text("utf-8"),
        eos_id,
        capacity,
        n_groups,
        seed,
    )
    schema = (
        chunks.drop("group").schema.add("sequence_id", "long").add("offset", "long")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist(), strict=True
            ):
                if group != current_group:
                    current_group, bins = group, BinTree(capacity)
                bin_idx, offset = bins.place(length)
                sequence_ids.append(group << SEQUENCE_BITS | bin_idx)
                offsets.append(offset)
            packed = batch.drop_columns("group").append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed.append_column("offset", pa.array(offsets, pa.int64()))

    # Spark sorts by decreasing length, so each task holds at most one batch and one tree in memory.
    sort_cols = [
        "group",
        F.desc("length"),
        "doc_id",
        "start",
        "doc_tokens",
        "token_ids",
    ]
    return map_batches(
        chunks.repartition("group").sortWithinPartitions(*sort_cols),
        pack_partition,
        schema,
    )
