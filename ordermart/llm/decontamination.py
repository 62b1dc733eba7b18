"""Detect test set contamination in training documents, allowing for word substitutions, insertions and deletions.

If an item is split into k + 1 pieces, any passage within k edits of it contains at least one piece unchanged.
Pieces are therefore matched exactly, and edit distance is computed only for the words around each hit.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import text_or_empty, with_kernel_columns
from ordermart.llm.texts import (
    LETTER_OR_DIGIT,
    TextBuffer,
    expand_group_indices,
    hash_windows,
)
from ordermart.scratch import materialize

FILTER_BITS = 23


def _normalize_texts(texts: pa.Array) -> TextBuffer:
    """Lowercase the texts and replace non-ASCII punctuation with spaces, preserving code point offsets."""
    return TextBuffer(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " "))
    )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the first such match's end.

    Uses Myers' bit-vector algorithm (1999): each column of the distance matrix is stored as two bitmasks marking
    the rows that are one more (`v_plus`) or one less (`v_minus`) than the previous row.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    row_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    v_plus = row_mask
    v_minus = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, start=1):
        eq_mask = symbol_masks.get(symbol, 0) | v_minus
        diag_zero = (((eq_mask & v_plus) + v_plus) ^ v_plus) | eq_mask
        h_plus = v_minus | ~(diag_zero | v_plus)
        h_minus = v_plus & diag_zero
        distance += bool(h_plus & last_row_bit) - bool(h_minus & last_row_bit)
        v_plus = (h_minus << 1 | ~(diag_zero | h_plus << 1)) & row_mask
        v_minus = h_plus << 1 & diag_zero & row_mask
        if distance < best_match[0]:
            best_match = distance, end
    return best_match


class PieceIndex:
    """A hash index of test items, each split into k + 1 pieces, where k is its maximum allowed edit distance."""

    def __init__(
        self, item_ids: list, texts: pa.Array, error_rate: float, min_fuzzy_words: int
    ):
        words = _normalize_texts(texts).runs(LETTER_OR_DIGIT)
        word_counts = words.per_text()
        self.item_ids = item_ids
        self.words = words.hashes()
        self.bounds = words.bounds
        self.budgets = np.where(
            word_counts < min_fuzzy_words, 0, word_counts * error_rate + 1e-9
        ).astype(np.int64)
        item, piece_idx = expand_group_indices(
            np.minimum(self.budgets + 1, word_counts)
        )
        offsets = piece_idx * word_counts[item] // (self.budgets[item] + 1)
        widths = (piece_idx + 1) * word_counts[item] // (
            self.budgets[item] + 1
        ) - offsets
        self.widths = np.unique(widths).tolist()
        hashes = np.zeros(len(item), np.uint64)
        for width in self.widths:
            hashes[widths == width] = hash_windows(self.words, width)[
                (self.bounds[item] + offsets)[widths == width]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = item[order]
        self.offsets = offsets[order]
        self.filter = np.zeros(1 << FILTER_BITS, np.bool_)
        self.filter[hashes >> (64 - FILTER_BITS)] = True

    def _hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and piece index of every exact piece match in `words`."""
        positions = [np.zeros(0, np.int64)]
        pieces = [np.zeros(0, np.int64)]
        for width in self.widths:
            windows = hash_windows(words, width)
            candidates = np.flatnonzero(
                self.filter[(windows >> (64 - FILTER_BITS)).view(np.int64)]
            )
            starts = np.searchsorted(self.hashes, windows[candidates])
            hit_idx, offsets = expand_group_indices(
                np.searchsorted(self.hashes, windows[candidates], "right") - starts
            )
            positions.append(candidates[hit_idx])
            pieces.append(starts[hit_idx] + offsets)
        return np.concatenate(positions), np.concatenate(pieces)

    def _surroundings(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield candidate word spans around the hits as [document index, item index, start, end], merging overlaps."""
        positions, pieces = self._hits(words)
        item = self.items[pieces]
        doc = np.searchsorted(bounds, positions, "right") - 1
        item_start = positions - self.offsets[pieces]
        start = np.maximum(item_start - self.budgets[item], bounds[doc])
        end = np.minimum(
            item_start + self.bounds[item + 1] - self.bounds[item] + self.budgets[item],
            bounds[doc + 1],
        )
        merged_span = None
        for span in np.unique(
            np.column_stack([doc, item, start, end]), axis=0
        ).tolist():
            if (
                merged_span
                and span[:2] == merged_span[:2]
                and span[2] <= merged_span[3]
            ):
                merged_span[3] = max(merged_span[3], span[3])
                continue
            if merged_span:
                yield merged_span
            merged_span = span
        if merged_span:
            yield merged_span

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, return the best match for every item found within its allowed edit distance."""
        buffer = _normalize_texts(texts)
        spans = buffer.runs(LETTER_OR_DIGIT)
        words, best_matches = spans.hashes(), {}
        for doc, item, start, end in self._surroundings(words, spans.bounds):
            pattern = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
            passage = words[start:end].tolist()
            edits, stop = find_best_match(pattern, passage)
            if edits < best_matches.get((doc, item), [self.budgets[item] + 1])[0]:
                _, match_length = find_best_match(pattern[::-1], passage[:stop][::-1])
                best_matches[doc, item] = (
                    edits,
                    spans.starts[start + stop - match_length],
                    spans.ends[start + stop - 1],
                )
        matches = [[] for _ in range(len(texts))]
        for (doc, item), (edits, *byte_offsets) in best_matches.items():
            start, end = (
                len(buffer.data[buffer.bounds[doc] : offset].decode())
                for offset in byte_offsets
            )
            matches[doc].append(
                {
                    "item_id": self.item_ids[item],
                    "edits": edits,
                    "start": start,
                    "end": end,
                }
            )
        return matches


def _add_matches(index: PieceIndex, texts: pa.Array, earlier: pa.Array) -> list[list]:
    return [
        [
            old + new
            for old, new in zip(earlier.to_pylist(), index.search(texts), strict=True)
        ]
    ]


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_fuzzy_words: int = 8,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add `leaks`, an array of `(item_id, edits, start, end)` per matched test item, and a `contaminated` flag.

    `items` must have `item_id` and `text`. Words are sequences of letters and digits; case, punctuation and
    whitespace are ignored. An item of n words matches a passage within `error_rate * n` word edits, but items
    shorter than `min_fuzzy_words` must match exactly. Ties resolve to the first passage. Offsets are in code
    points, with `end` exclusive. Items and texts that are null, empty or contain no words never match.
    Items are deduplicated, while duplicate documents are each reported.

    The documents are never shuffled. They are scanned once per block of roughly `block_bytes` of items, which
    limits the size of the index sent to each task.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = items.select("item_id", text_or_empty().alias("text")).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    leaks_type = f"array<struct<item_id: {id_type}, edits: int, start: int, end: int>>"
    df = docs.withColumn("leaks", F.array().cast(leaks_type))
    for block_idx in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        ).toArrow()
        index = PieceIndex(
            block["item_id"].to_pylist(),
            block["text"].combine_chunks(),
            error_rate,
            min_fuzzy_words,
        )
        df = materialize(df) if block_idx else df
        df = with_kernel_columns(
            df,
            [text_or_empty(), "leaks"],
            partial(_add_matches, index),
            f"leaks {leaks_type}",
        )
    return df.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )
