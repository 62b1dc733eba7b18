"""Greedy WordPiece token counting in linear time, based on Song et al., "Fast WordPiece Tokenization" (2021)."""

import base64
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm.batches import encode, text_or_empty, with_kernel_columns
from ordermart.llm.texts import TextBuffer, sizes_to_offsets, segment_sums

# Reserved automaton states: the dead state (no valid tokenization), the start of a word, and a piece boundary.
STUCK, WORD_START, PIECE_START = 0, 1, 2
# Words are deduplicated within text blocks of this size, so each is tokenized once per block.
BLOCK_BYTES = 8 << 20
# Below this many words, a scalar loop is faster than a vectorized step.
MIN_VECTORIZED_WORDS = 24


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, encoded as UTF-8."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def of(cls, pieces: Iterable[str]) -> "Vocabulary":
        """Build a vocabulary from standard WordPiece notation, where continuation pieces start with `##`."""
        encoded = {piece.encode() for piece in pieces if piece}
        prefixed = {
            piece for piece in encoded if piece.startswith(b"##") and len(piece) > 2
        }
        return cls(
            frozenset(encoded - prefixed), frozenset(piece[2:] for piece in prefixed)
        )

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary from a file with one piece per line, or from a `.tiktoken` file of byte-level ranks.

        In a `.tiktoken` file, tokens with a leading space are word-initial and single bytes are valid anywhere.
        """
        lines = Path(path).read_bytes().splitlines()
        if Path(path).suffix != ".tiktoken":
            return cls.of(line.decode() for line in lines)
        tokens = {base64.b64decode(line.split()[0]) for line in lines} - {b""}
        initial = {
            token.removeprefix(b" ")
            for token in tokens
            if token.startswith(b" ") or len(token) == 1
        }
        return cls(
            frozenset(initial - {b""}),
            frozenset(token for token in tokens if not token.startswith(b" ")),
        )


class WordPieceAutomaton:
    """A vocabulary trie with failure links, which are followed when the next byte has no edge.

    Following a link completes `popped[state]` pieces and moves to `failure[state]`, the state for the remaining
    bytes. Matching never backtracks or materializes a piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        pieces = {(WORD_START, piece) for piece in vocabulary.initial}
        pieces |= {(PIECE_START, piece) for piece in vocabulary.continuing}
        prefixes = {
            (length, root, piece[:length])
            for root, piece in pieces
            for length in range(1, len(piece) + 1)
        }
        states = {(WORD_START, b""): WORD_START, (PIECE_START, b""): PIECE_START}
        edges = {}
        failure = [STUCK] * 3
        pop_counts = [0] * 3
        # Build breadth-first, so failure links only point to finished states and siblings get consecutive IDs.
        for _, root, prefix in sorted(prefixes):
            states[root, prefix] = edges[states[root, prefix[:-1]], prefix[-1]] = (
                len(states) + 1
            )
        for (parent, byte), node in zip(edges, list(states)[2:], strict=True):
            link, count = PIECE_START, 1
            if node not in pieces:
                link, count = failure[parent], pop_counts[parent]
                while link != STUCK and (link, byte) not in edges:
                    link, count = failure[link], count + pop_counts[link]
                link = edges.get((link, byte), STUCK)
            failure.append(link)
            pop_counts.append(count)
        self.failure = np.array(failure, np.int32)
        self.popped = np.array(pop_counts, np.int32)
        self._index_edges(edges)

    def _index_edges(self, edges: dict[tuple[int, int], int]) -> None:
        """Store each state's edge labels as four 64-bit bitmaps, each with the ID of its first child."""
        parents, labels = np.array(list(edges), np.int64).reshape(-1, 2).T
        slots = 4 * parents + labels // 64
        self.labels = np.zeros(4 * len(self.failure), np.uint64)
        self.first_child = np.full(len(self.labels), len(self.failure), np.int32)
        np.bitwise_or.at(
            self.labels, slots, np.uint64(1) << (labels % 64).astype(np.uint64)
        )
        np.minimum.at(self.first_child, slots, np.array(list(edges.values()), np.int32))

    def piece_counts(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each word, or 0 for a word that can't be tokenized."""
        spans = TextBuffer(words).runs()
        data = np.frombuffer(spans.data, np.uint8)
        counts = np.zeros(len(words), np.int64)
        last_states = np.zeros(len(words), np.int32)
        word_ids = np.arange(len(words))
        pos = spans.starts
        state = np.full(len(words), WORD_START, np.int32)
        while len(word_ids) >= MIN_VECTORIZED_WORDS:
            byte = data[pos]
            slot = 4 * state + byte // 64
            bit = np.uint64(1) << (byte % 64)
            bitmap = self.labels[slot]
            has_edge = bitmap & bit != 0
            counts[word_ids] += np.where(has_edge, 0, self.popped[state])
            child = self.first_child[slot] + np.bitwise_count(bitmap & (bit - 1))
            last_states[word_ids] = state = np.where(
                has_edge, child, self.failure[state]
            )
            pos = pos + has_edge
            active = np.flatnonzero((pos < spans.ends[word_ids]) & (state != STUCK))
            word_ids = word_ids[active]
            pos = pos[active]
            state = state[active]
        for word_id, start, current_state in zip(
            word_ids.tolist(), pos.tolist(), state.tolist(), strict=True
        ):
            last_states[word_id], extra_pieces = self._walk(
                current_state, spans.data[start : spans.ends[word_id]]
            )
            counts[word_id] += extra_pieces
        while len(unfinished := np.flatnonzero(last_states > PIECE_START)):
            counts[unfinished] += self.popped[last_states[unfinished]]
            last_states[unfinished] = self.failure[last_states[unfinished]]
        return np.where(last_states == PIECE_START, counts, 0)

    def _walk(self, state: int, suffix: bytes) -> tuple[int, int]:
        """Consume one word's remaining bytes and return the resulting state and the number of completed pieces."""
        count = 0
        for byte in suffix:
            slot_offset, bit = byte // 64, 1 << byte % 64
            while not (bitmap := self.labels.item(4 * state + slot_offset)) & bit:
                if state == STUCK:
                    return STUCK, 0
                state, count = self.failure.item(state), count + self.popped.item(state)
            state = (
                self.first_child.item(4 * state + slot_offset)
                + (bitmap & (bit - 1)).bit_count()
            )
        return state, count


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, lower: bool = False
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` to `docs` in a single scan, without a shuffle.

    Words are separated by ASCII whitespace and may be of any length. Each is tokenized by greedy longest match,
    and a word that can't be tokenized counts as one unknown token. Null and empty texts count as 0, and duplicate
    rows are counted separately. `lower` lowercases ASCII letters for uncased vocabularies.
    """
    automaton = WordPieceAutomaton(vocabulary)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words, word_counts = TextBuffer(texts, lower).words()
        distinct_words, word_ids = encode([words])
        n_pieces = automaton.piece_counts(distinct_words)[word_ids]
        offsets = sizes_to_offsets(word_counts)
        return [
            word_counts,
            segment_sums(np.maximum(n_pieces, 1), offsets),
            segment_sums(n_pieces == 0, offsets),
        ]

    return with_kernel_columns(
        docs,
        [text_or_empty()],
        count_batch,
        "n_words long, n_tokens long, n_unknown long",
        BLOCK_BYTES,
    )
