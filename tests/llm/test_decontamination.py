"""Test that segment lookup with bit-parallel verification matches dynamic-programming edit distance exactly."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm.decontamination import find_best_match, detect_contamination
from ordermart.operators.frames import create_literal_df
from tests.llm.corpora import Writer, documents, with_edge_case_rows

ITEMS_SCHEMA = "item_id long, text string"


def edit_distances_by_end(pattern: list, text: list) -> list[int]:
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    distances = edit_distances_by_end(pattern, text)
    assert find_best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize("block_bytes", [600, 1 << 20])
def test_detected_contamination_matches_brute_force(spark, block_bytes):
    generator, texts = Writer(), []
    items = [
        *(generator.line(size) for size in (4, 7, 8, 10, 24, 25, 70)),
        "same " * 12,
        None,
        "",
        "?!",
    ]
    for doc_id in range(120):
        words = items[doc_id % 7].upper().split()
        for _ in range(generator.random.randint(0, len(words) // 3)):
            position = generator.random.randrange(len(words))
            words[position : position + generator.random.randint(0, 1)] = (
                generator.words(generator.random.randint(0, 1))
            )
        texts.append(
            " ".join(
                [
                    *generator.words(doc_id % 3 * 10),
                    "”,\n“".join(words),
                    *generator.words(doc_id % 2 * 10),
                ]
            )
        )
    # A benchmark item split across two adjacent documents must not match either one.
    rows = with_edge_case_rows([*texts, items[5][:90], items[5][90:]])
    benchmark = create_literal_df(
        spark, [*enumerate(items), (4, items[4])], ITEMS_SCHEMA
    )
    actual = detect_contamination(
        documents(spark, rows), benchmark, block_bytes=block_bytes
    ).collect()
    assert (
        len(actual) == len(rows) and 30 < sum(row.contaminated for row in actual) < 110
    )
    for row in actual:
        expected = []
        for item_id, pattern in enumerate(map(words_of, items)):
            edits = min(edit_distances_by_end(pattern, words_of(row.text)))
            if pattern and edits <= (len(pattern) // 5 if len(pattern) >= 8 else 0):
                expected.append((item_id, edits))
        assert [leak[:2] for leak in row.leaks] == expected
        for leak in row.leaks:
            passage = words_of(row.text[leak.start : leak.end])
            assert (
                edit_distances_by_end(words_of(items[leak.item_id]), passage)[-1]
                == leak.edits
            )


def test_empty_benchmark_reports_no_contamination(spark):
    actual = detect_contamination(
        documents(spark, [(1, "some words")]),
        create_literal_df(spark, [], ITEMS_SCHEMA),
    )
    assert actual.select("leaks", "contaminated").collect() == [([], False)]
