"""Vectorized word splitting and hashing over a batch of texts stored in a single byte buffer."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def build_byte_mask_table(byte_values: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


WHITESPACE = b" \t\n\x0b\x0c\r"
NON_WHITESPACE = build_byte_mask_table(set(range(256)) - set(WHITESPACE))
# All non-ASCII bytes are treated as letters.
LETTER_OR_DIGIT = build_byte_mask_table(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
PUNCTUATION = build_byte_mask_table(string.punctuation.encode())

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and its index within that group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of `values` delimited by `bounds`. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    group_idx, block_idx = expand_group_indices((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[group_idx]
    offsets = starts[span_idx] + 8 * (block_idx + 1)
    np.add.at(
        hashes,
        span_idx,
        mix64(
            (blocks[offsets] & LOW_BYTE_MASKS[np.minimum(ends[span_idx] - offsets, 8)])
            + mix64(block_idx)
        ),
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, in order of start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


class Spans(NamedTuple):
    """Byte ranges, such as words, in a batch of texts. The slice `bounds[i]:bounds[i + 1]` selects text `i`'s spans."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text())

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


class TextBuffer:
    """Buffer of newline-terminated UTF-8 texts. Nulls are treated as empty; `lower` only affects ASCII letters."""

    def __init__(self, column: pa.Array, lower: bool = False):
        values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"\n".join([*values, b""])
        self.data = data.lower() if lower else data
        self.bounds = sizes_to_offsets(
            np.fromiter(map(len, values), np.int64, len(values)) + 1
        )

    def _among(self, mask_table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(mask_table), np.bool_)

    def count(self, mask_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match `mask_table` (see `build_byte_mask_table`)."""
        return segment_sums(self._among(mask_table), self.bounds)

    def runs(self, mask_table: bytes = NON_WHITESPACE) -> Spans:
        """Return maximal runs of bytes matching `mask_table` (words by default). The table must exclude newlines."""
        edges = np.flatnonzero(np.diff(self._among(mask_table), prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> tuple[pa.Array, np.ndarray]:
        """Return all words as an Arrow array, and the word count of each text."""
        spans = self.runs()
        offsets = sizes_to_offsets(spans.ends - spans.starts).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data.translate(None, WHITESPACE)),
        ]
        return (
            pa.Array.from_buffers(pa.binary(), len(spans.starts), buffers),
            spans.per_text(),
        )

    def lines(self, words: Spans) -> tuple[Spans, np.ndarray]:
        """Return all line spans, excluding newlines, and each line's offset into `words`."""
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        starts = np.concatenate([[0], ends + 1])
        lines = Spans(
            self.data, starts[:-1], ends, np.searchsorted(starts, self.bounds)
        )
        return lines, np.searchsorted(words.starts, starts)
