"""Test that unigram statistics are exact, and that the mixing model is normalized and fitted only on training text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import language_model
from ordermart.llm.contexts import LINE_BITS, LINE_WIDTH, EventPage, build_logit_table
from ordermart.llm.language_model import score_documents
from ordermart.llm.mixing import Mixer
from tests.llm.corpora import Writer, documents, with_edge_case_rows

TEXT_GENERATOR = Writer()
PAIRS = "alpha bravo charlie delta echo foxtrot".split()
RHYMES = "seven north siren south"
ROWS = [
    *with_edge_case_rows(
        f"{TEXT_GENERATOR.text()} {RHYMES} {' '.join(PAIRS)}" for _ in range(200)
    ),
    (1000, "zqxj wvvk qqpz jxxw hjkq " * 4),
    (1010, " ".join(PAIRS)),
    (1020, " ".join(reversed(PAIRS))),
    (1030, RHYMES),
    (1040, "seven south siren north"),
]


def collect_scores(spark, rows) -> list:
    return score_documents(documents(spark, rows), F.col("doc_id") % 10 == 0).collect()


@pytest.fixture(scope="module")
def scored(spark) -> list:
    return collect_scores(spark, ROWS)


def test_unigram_statistics_match_brute_force(scored):
    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in ROWS
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id and doc_id % 10
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter(
        (
            doc_id,
            not doc_id or doc_id % 10 == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            round(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
                5,
            ),
        )
        for doc_id, tokens in tokenized
    )
    assert Counter((*row[:5], round(row.base_score, 5)) for row in scored) == expected


def test_held_out_prose_scores_better_than_gibberish_and_reversed_words(scored):
    by_id = {row.doc_id: row for row in scored}
    assert all(math.isfinite(row.score) and row.score < 0 for row in scored)
    assert max(by_id[doc_id].bits_per_byte for doc_id in range(10, 200, 10)) < 1.5
    assert by_id[1000].bits_per_byte > 6
    assert by_id[1010].score > by_id[1020].score + 5
    assert by_id[1010].bits_per_byte * (len(" ".join(PAIRS)) + 3) == pytest.approx(
        -by_id[1010].score / math.log10(2)
    )


def test_distinguishes_context_words_with_same_two_letter_suffix(scored):
    by_id = {row.doc_id: row for row in scored}
    assert by_id[1030].score > by_id[1040].score + 2


def test_scores_are_independent_of_held_out_texts_and_page_and_block_sizes(
    spark, scored, monkeypatch
):
    monkeypatch.setattr(language_model, "PAGE_BYTES", 2_000)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(language_model, "CELLS_AT_ONCE", 3_000)
    modified_rows = [row for row in ROWS if row[0] and row[0] % 10][::-1] + [
        (2000, Writer(1).text(50))
    ]
    expected = sorted((row.doc_id, row.score) for row in scored if not row.held_out)
    actual = sorted(
        (row.doc_id, row.score)
        for row in collect_scores(spark, modified_rows)
        if not row.held_out
    )
    assert np.allclose(actual, expected, rtol=1e-5)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    (row,) = collect_scores(
        spark,
        [
            (
                10,
                " ".join(
                    [
                        "a few words",
                        *("x" * size for size in (255, 256, 257, 508, 3_000_000)),
                    ]
                ),
            )
        ],
    )
    assert (row.train_tokens, row.n_known, row.bits_per_byte) == (0, 0, 8)


def test_next_byte_probabilities_sum_to_one():
    units = pa.array(
        [b"aaa", *(b"the" + bytes([value]) for value in range(256)), b"zzz"]
    )
    page = EventPage(units, np.arange(258) % 7)
    count_table = np.zeros((1 << LINE_BITS, LINE_WIDTH), np.float32)
    page.add_short_counts(count_table)
    boundary_counts = pa.array(
        [],
        pa.struct(
            {"prefix": pa.int64(), "following": pa.int32(), "count": pa.float64()}
        ),
    )
    prefixes, prefix_counts = np.unique(page.prefixes, return_counts=True)
    next_byte_indices = np.flatnonzero(page.prefixes == prefixes[prefix_counts == 256])
    (decisions,) = page.decisions(
        build_logit_table(count_table, False),
        boundary_counts,
        [next_byte_indices],
        False,
    )
    mixer = Mixer.untrained()
    mixer = mixer._replace(
        corrections=np.random.default_rng(0).normal(size=len(mixer.corrections))
    )
    assert np.exp2(
        -mixer.cost(*decisions).reshape(8, 256).sum(axis=0)
    ).sum() == pytest.approx(1)
