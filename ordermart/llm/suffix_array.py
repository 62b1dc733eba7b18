"""Find long token sequences shared across pages using a suffix array."""

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start indices in lexicographic order, using prefix doubling that re-sorts only ties."""
    size = len(tokens)
    suffix_array = np.arange(size)
    rank = np.full(size + 1, -1)
    tied = np.arange(size)
    keys = tokens
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied[order]], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = (
            rank[suffix_array[tied]] * (size + 1)
            + rank[np.minimum(suffix_array[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def count_pages_per_ngram(
    tokens: np.ndarray, page_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """For each position, count the distinct pages containing the n-gram of `min_length` tokens that starts there.

    `tokens` holds the concatenated non-negative token IDs of all pages, and `page_ids` maps each token to its page.
    Each page must end with a unique sentinel token so that matches cannot cross page boundaries.
    """
    suffix_array = build_suffix_array(tokens)
    padded = np.concatenate([tokens, np.full(min_length, -1)])
    matches = np.arange(1, len(suffix_array))
    for offset in range(min_length):
        matches = matches[
            padded[suffix_array[matches] + offset]
            == padded[suffix_array[matches - 1] + offset]
        ]
    # Adjacent suffixes sharing a `min_length` prefix form an interval containing all occurrences of one n-gram.
    is_boundary = np.ones(len(suffix_array), np.bool_)
    is_boundary[matches] = False
    ngram_ids = np.cumsum(is_boundary) - 1
    n_pages = page_ids.max(initial=0) + 1
    ngram_page_keys = np.sort(ngram_ids * n_pages + page_ids[suffix_array])
    page_counts = np.empty(len(suffix_array), np.int64)
    page_counts[suffix_array] = np.bincount(
        ngram_page_keys[np.diff(ngram_page_keys, prepend=-1) > 0] // n_pages
    )[ngram_ids]
    return page_counts


def max_covering_count(ngram_counts: np.ndarray, min_length: int) -> np.ndarray:
    """For each token, return the maximum count over the n-grams of `min_length` tokens that cover it."""
    max_counts = ngram_counts.copy()
    for offset in range(1, min_length):
        np.maximum(max_counts[offset:], ngram_counts[:-offset], out=max_counts[offset:])
    return max_counts


def count_sharing_pages(
    tokens: np.ndarray, page_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """For each token, return the maximum distinct page count of any covering n-gram of at least `min_length` tokens."""
    return max_covering_count(
        count_pages_per_ngram(tokens, page_ids, min_length), min_length
    )
