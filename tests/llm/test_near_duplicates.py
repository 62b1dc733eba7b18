"""Test that MinHash signatures estimate weighted Jaccard similarity and clusters match an all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ordermart.llm import near_duplicates
from ordermart.llm.darts import (
    WeightedSets,
    compute_minhash_signatures,
    weighted_jaccard,
)
from ordermart.llm.near_duplicates import NearDuplicates
from ordermart.llm.texts import mix64
from tests.llm.corpora import EDGE_CASE_TEXTS, Writer, documents


def brute_force_clusters(texts: list) -> list[int]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        intersection = sum(
            min(shingle_counts[i][key], shingle_counts[j][key])
            for key in shingle_counts[i].keys() & shingle_counts[j].keys()
        )
        if 5 * intersection >= 4 * (
            shingle_counts[i].total() + shingle_counts[j].total() - intersection
        ):
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 0.01), (40, 5), (20_000, 1), (200, 1_000)]
)
def test_minhash_collision_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    weights = rng.exponential(scale, elements)
    perturbed_weights = weights * rng.uniform(0.3, 1.5, elements)
    keys = np.sort(mix64(np.arange(elements)))
    sets = WeightedSets(
        np.tile(keys, 2),
        np.concatenate([weights, perturbed_weights]),
        elements * np.arange(3),
    )
    expected = (
        np.minimum(weights, perturbed_weights).sum()
        / np.maximum(weights, perturbed_weights).sum()
    )
    left_signature, right_signature = compute_minhash_signatures(sets, 4_000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )
    assert weighted_jaccard(
        sets.take(np.array([0])), sets.take(np.array([1]))
    ) == pytest.approx([expected])
    assert (
        compute_minhash_signatures(sets.take(np.array([1])), 4_000) == right_signature
    ).all()


@pytest.mark.parametrize("tile_shingles", [700, 10**6])
def test_clusters_match_brute_force(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile_shingles)
    generator = Writer()
    original = generator.line(150)
    passage = generator.line(100)
    edit_chain = [generator.line(150)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    variants = [generator.edited(original, i % 6) for i in range(80)]
    shared_prefix_texts = [f"{passage} {generator.line(5 + i % 25)}" for i in range(60)]
    threshold_cases = [
        "a b c d e f g h",
        "A b c d e f g h\ni",
        "p q r s t u v",
        "p q r s t u v w",
    ]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *threshold_cases,
        *EDGE_CASE_TEXTS,
        "same " * 2_900,
        "same " * 900,
        "X",
    ]
    generator.random.shuffle(texts)
    expected = brute_force_clusters(texts)
    actual = NearDuplicates(documents(spark, enumerate(texts))).classes().collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, cluster_id, expected.count(cluster_id))
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_keeps_exactly_one_row_per_cluster(spark):
    generator = Writer()
    text, other_text, null_id_text = (generator.line(100) for _ in range(3))
    rows = [
        (None, text),
        (5, text),
        *[(3, generator.edited(text, 1))] * 3,
        (3, other_text),
        (8, None),
        (9, ""),
    ]
    rows += [(None, null_id_text, "de", None), (None, null_id_text, "de", None)]
    deduplicated = NearDuplicates(documents(spark, rows)).survivors().collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        [rows[2], (3, other_text), (8, None), (None, null_id_text)]
    )
