"""Weighted MinHash signatures using DartMinHash (Christiani, 2020), and exact weighted Jaccard similarity.

Each element seeds pseudorandom points ("darts") in a weight-by-rank plane, identical across all sets. A set
hits a dart if the dart's weight is below that element's weight. Each dart maps to one signature coordinate, which
stores the minimum-rank hit. The probability that two sets agree on a coordinate equals their weighted Jaccard
similarity. The plane is divided into regions that double in size, so the lowest-rank darts can be enumerated in
O(elements + darts) time instead of O(elements * darts).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordermart.llm.texts import (
    TextBuffer,
    sizes_to_offsets,
    expand_group_indices,
    hash_windows,
    mix64,
    segment_sums,
)

# Inverse CDF sampling: an area's Poisson(1) dart count is the number of these thresholds below its hash.
POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(15)]) * 2.0**64
).astype(np.uint64)
SETS_PER_BATCH = 64
MAX_RANK = np.iinfo(np.uint64).max


class WeightedSets(NamedTuple):
    """Sets in CSR layout: set `i` has sorted `elements` and positive `weights` in `bounds[i]:bounds[i + 1]`."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def totals(self) -> np.ndarray:
        return segment_sums(self.weights, self.bounds, np.float64)

    def take(self, indices: np.ndarray) -> "WeightedSets":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        set_idx, positions = expand_group_indices(sizes)
        element_idx = self.bounds[indices][set_idx] + positions
        return WeightedSets(
            self.elements[element_idx],
            self.weights[element_idx],
            sizes_to_offsets(sizes),
        )


def build_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Build each text's shingles of `width` words, weighted by frequency. Shorter texts produce a single shingle."""
    words = TextBuffer(texts, lower=True).runs()
    word_counts = words.per_text()
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    doc_idx, positions = expand_group_indices(word_counts)
    padded[padded_offsets[doc_idx] + positions] = words.hashes()
    counts = np.maximum(word_counts - width + 1, 1)
    doc_idx, positions = expand_group_indices(counts)
    hashes = mix64(hash_windows(padded, width)[padded_offsets[doc_idx] + positions])
    offsets = sizes_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    first_idx = np.flatnonzero((positions == 0) | (hashes != np.roll(hashes, 1)))
    return WeightedSets(
        hashes[first_idx],
        np.diff(first_idx, append=len(hashes)),
        np.searchsorted(first_idx, offsets),
    )


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity between corresponding sets in `left` and `right`."""
    intersection = np.zeros(len(left.bounds) - 1)
    for row in range(len(intersection)):
        left_slice = slice(*left.bounds[row : row + 2])
        right_slice = slice(*right.bounds[row : row + 2])
        positions = np.searchsorted(
            right.elements[right_slice][:-1], left.elements[left_slice]
        )
        is_match = right.elements[right_slice][positions] == left.elements[left_slice]
        intersection[row] = np.minimum(
            left.weights[left_slice], right.weights[right_slice][positions]
        )[is_match].sum()
    return intersection / (left.totals() + right.totals() - intersection)


def weighted_jaccard_to_all(
    sets: WeightedSets, query_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each query set's exact weighted Jaccard similarity to every set. Weights must be integers.

    Each set is encoded as its symmetric difference from the majority set. This preserves pairwise distances and
    keeps the inverted index's posting lists short when the sets are similar.
    """
    num_sets = len(sets.bounds) - 1
    totals = sets.totals()
    element_idx, copy_idx = expand_group_indices(sets.weights)
    _, terms, freqs = np.unique(
        sets.elements[element_idx] + mix64(copy_idx),
        return_inverse=True,
        return_counts=True,
    )
    majority_keys = (
        np.flatnonzero(2 * freqs > num_sets)[:, None] * num_sets + np.arange(num_sets)
    ).ravel()
    member_keys = (
        terms * num_sets + expand_group_indices(np.diff(sets.bounds))[0][element_idx]
    )
    terms, postings = np.divmod(
        np.setxor1d(member_keys, majority_keys, assume_unique=True), num_sets
    )
    offsets = np.searchsorted(terms, np.arange(len(freqs) + 1))
    sizes = np.bincount(postings, minlength=num_sets)
    terms_by_set = terms[np.argsort(postings)]
    set_offsets = sizes_to_offsets(sizes)
    for query in query_indices:
        query_terms = terms_by_set[set_offsets[query] : set_offsets[query + 1]]
        term_idx, pos = expand_group_indices(
            offsets[query_terms + 1] - offsets[query_terms]
        )
        distances = (
            sizes
            + sizes[query]
            - 2
            * np.bincount(
                postings[offsets[query_terms][term_idx] + pos], minlength=num_sets
            )
        )
        yield (totals + totals[query] - distances) / (
            totals + totals[query] + distances
        )


def _compute_min_ranks(
    sets: WeightedSets, rank_limits: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the minimum hit rank below each set's limit, per signature coordinate, as a uint64 bit pattern.

    Darts have an average density of one per unit area. Region (v, r) spans weights from 2^v - 1 to 2^(v+1) - 1 and
    ranks from 2^r - 1 to 2^(r+1) - 1. It is divided into a 2^r by 2^v grid of unit areas.
    """
    min_ranks = np.full(len(rank_limits) * num_hashes, MAX_RANK)
    element_to_set = expand_group_indices(np.diff(sets.bounds))[0]
    for v in range(math.ceil(math.log2(sets.weights.max() + 1))):
        active = np.flatnonzero(sets.weights > 2**v - 1)
        for r in range(
            math.ceil(math.log2(rank_limits[element_to_set[active]].max() + 1))
        ):
            active = active[rank_limits[element_to_set[active]] > 2**r - 1]
            set_idx = element_to_set[active]
            width = 2.0 ** (v - r)
            # Convert each element's weight and rank limit to the region's grid coordinates.
            x_max = (sets.weights[active] - (2**v - 1)) / width
            y_max = (rank_limits[set_idx] - (2**r - 1)) * width
            num_cols = np.minimum(np.ceil(x_max), 2**r).astype(np.int64)
            element, area = expand_group_indices(
                num_cols * np.minimum(np.ceil(y_max), 2**v).astype(np.int64)
            )
            y, x = np.divmod(area, num_cols[element])
            seeds = mix64(
                mix64(sets.elements[active] + np.uint64(v << 8 | r))[element]
                + (y << 32 | x).view(np.uint64)
            )
            area, dart_idx = expand_group_indices(np.searchsorted(POISSON_CDF, seeds))
            darts = mix64(seeds[area] + dart_idx.view(np.uint64))
            element = element[area]
            dart_y = y[area] + (darts >> 11).view(np.int64) * 2.0**-53
            hashes = mix64(darts)
            is_hit = (
                x[area] + (hashes >> 32).view(np.int64) * 2.0**-32 < x_max[element]
            ) & (dart_y < y_max[element])
            hit_idx = np.flatnonzero(is_hit)
            coordinates = ((hashes[hit_idx] & 0xFFFFFFFF) * num_hashes >> 32).view(
                np.int64
            )
            # Positive floats have the same sort order as their unsigned integer bit patterns.
            ranks = (2**r - 1 + dart_y[hit_idx] / width).view(np.uint64)
            np.minimum.at(
                min_ranks, set_idx[element[hit_idx]] * num_hashes + coordinates, ranks
            )
    return min_ranks.reshape(-1, num_hashes)


def compute_minhash_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of `size` coordinates per set. Each value is a rank, which uniquely identifies a dart."""
    totals = sets.totals()
    signatures = np.empty((len(totals), size), np.uint64)
    for start in range(0, len(totals), SETS_PER_BATCH):
        pending = np.arange(start, min(start + SETS_PER_BATCH, len(totals)))
        num_darts = size * (math.log(size) + 2)
        while len(pending):
            signatures[pending] = _compute_min_ranks(
                sets.take(pending), num_darts / totals[pending], size
            )
            pending = pending[(signatures[pending] == MAX_RANK).any(axis=1)]
            num_darts = 2 * num_darts
    return signatures
