"""Hashed contexts and next-bit counts for predicting the bytes of text units (see `units`)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm.mixing import NUM_INPUTS, NUM_PREDICTORS, select_gates, log_odds
from ordermart.llm.texts import (
    sizes_to_offsets,
    expand_group_indices,
    mix64,
    segment_sums,
)
from ordermart.llm.units import HEAD, BOUNDARY_BYTES, SPACE, UNIT_BYTES, to_byte_buffer

# Contexts of the last 1 to 4 bytes are shared across pages. The fifth predictor uses the unit's full prefix.
SHORT_ORDERS = range(1, NUM_PREDICTORS)
# Each byte is coded as two nibbles. A line (hash bucket) counts how often each nibble followed a hashed context.
LINE_BITS, LINE_WIDTH = 18, 16

BIT_SHIFTS = np.arange(3, -1, -1)[:, None, None]
# The 16 nibble values are the leaves of a binary tree, where node n has children 2n (bit 0) and 2n + 1 (bit 1).
# Multiplying a bucket's counts by this matrix gives the visit count of each node numbered below 32.
NODE_COUNTS = np.array(
    [
        [
            node > 1 and (16 + nibble) >> (5 - node.bit_length()) == node
            for node in range(32)
        ]
        for nibble in range(16)
    ],
    np.float32,
)


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative position per distinct key, and the integer code of every input key."""
    unique_keys, codes = np.unique(keys.ravel(), return_inverse=True)
    positions = np.empty(len(unique_keys), np.int64)
    positions[codes] = np.arange(len(codes))
    return positions, codes.reshape(keys.shape)


def _nibble_keys(contexts: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Return the bucket keys for both nibbles of each byte. The low nibble's context includes the high nibble."""
    return np.stack([contexts, mix64(contexts + (next_bytes >> 4))], axis=-2)


def _split_nibbles(next_bytes: np.ndarray) -> np.ndarray:
    return np.stack([next_bytes >> 4, next_bytes & 15]).astype(np.int64)


def _unpack_boundary_events(
    boundary_events: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    prefixes, next_bytes, counts = (
        field.to_numpy() for field in boundary_events.flatten()
    )
    return prefixes.view(np.uint64), next_bytes.astype(np.uint8), counts


def build_logit_table(short_counts: np.ndarray, leave_one_out: bool) -> np.ndarray:
    """Compute, for each bucket and tree node, the log-odds of a 1 bit at the decision leading to that node.

    The 16 MB table is shared by all tasks. With `leave_one_out`, one occurrence of that decision is excluded.
    """
    logits = np.empty((len(short_counts), LINE_WIDTH, 2), np.float16)
    zeros, ones = (short_counts @ NODE_COUNTS[:, bit::2] for bit in (0, 1))
    logits[:, :, 0] = log_odds(np.maximum(zeros - leave_one_out, 0), ones)
    logits[:, :, 1] = log_odds(zeros, np.maximum(ones - leave_one_out, 0))
    return logits.ravel()


class EventPage:
    """The distinct events in a page of sorted units. An event is a (prefix, next byte) pair with a training count."""

    def __init__(self, units: pa.Array, counts: np.ndarray):
        data, offsets = to_byte_buffer(pc.binary_slice(units, 0, UNIT_BYTES))
        unit_idx, prefix_lengths = expand_group_indices(np.diff(offsets))
        hash_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(prefix_lengths << 8 | data))]
        )
        context_lengths = np.where(
            data[offsets[:-1]] == SPACE, BOUNDARY_BYTES - HEAD, HEAD
        )
        positions = np.flatnonzero(prefix_lengths >= context_lengths[unit_idx])
        unit_idx = unit_idx[positions]
        prefix_lengths = prefix_lengths[positions]
        prefixes = mix64(hash_sums[positions] - hash_sums[positions - prefix_lengths])
        unique_idx, self._event_of_byte = _factorize_keys(prefixes + data[positions])
        self._unit_bounds = sizes_to_offsets(np.diff(offsets) - context_lengths)
        self.prefixes = prefixes[unique_idx]
        self.following = data[positions[unique_idx]]
        self.counts = np.bincount(
            self._event_of_byte, counts[unit_idx], len(unique_idx)
        )
        self._data = data
        self._at = positions[unique_idx]
        self._place = prefix_lengths[unique_idx]
        # Only prefixes of the first and last units can also occur on other pages.
        self.on_border = np.isin(
            self.prefixes, prefixes[(unit_idx == 0) | (unit_idx == len(units) - 1)]
        )

    def _short_lines(self, events: np.ndarray | slice) -> np.ndarray:
        """Return the shared table's bucket index for each short context order, nibble and selected event."""
        positions = self._at[events]
        lengths = self._place[events]
        history = np.int64(0)
        contexts = []
        for order in SHORT_ORDERS:
            history = history << 8 | np.where(
                lengths >= order, self._data.take(positions - order, mode="clip"), SPACE
            )
            contexts.append(history << 8 | order)
        return (
            _nibble_keys(mix64(np.stack(contexts)), self.following[events])
            >> (64 - LINE_BITS)
        ).view(np.int64)

    def add_short_counts(self, table: np.ndarray) -> None:
        flat_idx = self._short_lines(slice(None)) * LINE_WIDTH + _split_nibbles(
            self.following
        )
        np.add.at(
            table.ravel(), flat_idx.ravel(), np.tile(self.counts, 2 * len(SHORT_ORDERS))
        )

    def batch_counts(
        self, boundary_events: pa.StructArray, start: float, end: float
    ) -> np.ndarray:
        """Count each event's occurrences between `start` and `end`, given as fractions of the training stream.

        Occurrences are evenly spaced with a pseudorandom phase, and are consistent across pages that share an event.
        """
        keys = self.prefixes + self.following
        totals = self.counts.copy()
        prefixes, next_bytes, counts = _unpack_boundary_events(boundary_events)
        shared = np.flatnonzero(self.on_border)
        _, left, right = np.intersect1d(
            keys[shared], prefixes + next_bytes, assume_unique=True, return_indices=True
        )
        totals[shared[left]], phase = counts[right], (mix64(keys) >> 40) / 2**24
        return (
            (np.floor(totals * end + phase) - np.floor(totals * start + phase))
            * self.counts
            / np.maximum(totals, 1)
        )

    def decisions(
        self,
        short_table: np.ndarray,
        boundary_events: pa.StructArray,
        batches: list[np.ndarray],
        leave_one_out: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each batch of events, yield the mixer inputs, gates and target bits of each event's eight decisions.

        `boundary_events` holds the corpus-wide `prefix`, `following` and `count` for this page's boundary prefixes.
        `short_table` must come from `build_logit_table` with the same `leave_one_out`. Output is grouped by
        decision, starting with the first decision of every event.
        """
        local = self.prefixes, self.following, self.counts * ~self.on_border
        prefixes, next_bytes, counts = map(
            np.concatenate,
            zip(local, _unpack_boundary_events(boundary_events), strict=True),
        )
        key_positions, buckets = _factorize_keys(_nibble_keys(prefixes, next_bytes))
        long_table = np.zeros((len(key_positions), LINE_WIDTH), np.float32)
        idx = (buckets * LINE_WIDTH + _split_nibbles(next_bytes)).ravel()
        np.add.at(long_table.ravel(), idx, np.tile(counts, 2).astype(np.float32))
        for events in batches:
            nodes = (LINE_WIDTH + _split_nibbles(self.following[events])) >> BIT_SHIFTS
            bits = (nodes & 1).ravel().astype(np.float32)
            visits = long_table.take(buckets[:, events].ravel(), 0) @ NODE_COUNTS
            idx = (
                2 * LINE_WIDTH * np.arange(len(visits)).reshape(2, -1) + (nodes | 1)
            ).ravel()
            zeros = visits.take(idx - 1) - leave_one_out * (1 - bits)
            ones = visits.take(idx) - leave_one_out * bits
            short_logits = short_table.take(
                2 * LINE_WIDTH * self._short_lines(events)[:, None] + nodes
            )
            inputs = np.ones((NUM_INPUTS, len(bits)), np.float32)
            inputs[:-2], inputs[-2] = short_logits.reshape(-1, len(bits)), log_odds(
                zeros, ones
            )
            yield inputs, select_gates(zeros, ones), bits

    def per_unit(self, event_values: np.ndarray) -> np.ndarray:
        return segment_sums(
            event_values[self._event_of_byte], self._unit_bounds, np.float64
        )
