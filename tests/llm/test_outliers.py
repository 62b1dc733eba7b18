"""Test exact text metrics and outlier detection per language and source. Low-quality documents are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from ordermart.llm.outliers import (
    NUM_FEATURES,
    fit_min_covariance_determinant,
    reject_outliers,
    fit_robust_estimates,
)
from ordermart.operators.frames import create_literal_df
from tests.llm.corpora import Writer, documents, with_edge_case_rows

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_brute_force(spark):
    generator = Writer()
    fragments = ["a b c d e", "a", "é <#>", "\n", "\n", " ", " ", "\r", "x y"]
    rows = with_edge_case_rows(
        "".join(generator.random.choices(fragments, k=size)) for size in range(1, 120)
    )
    scored_rows = (
        reject_outliers(documents(spark, rows)).select(*COLUMNS, "kept").collect()
    )
    assert Counter(row[:-1] for row in scored_rows) == Counter(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in scored_rows if row.base_failed)


def test_per_source_baseline_is_robust_to_outliers(spark):
    generator = Writer()
    make_prose = generator.text
    make_table = lambda: generator.text().replace(" ", " | ")
    cases = [
        (400, make_prose, "en", "news", True),
        (100, make_table, "en", "news", False),
        (60, make_table, "en", None, True),
        (5, make_prose, "en", None, False),
        (5, make_prose, "en", "small", True),
        (2, lambda: make_prose().upper(), "en", "small", False),
        (3, make_table, None, "alone", True),
    ]
    rows = [
        (make_text(), lang, source, kept)
        for count, make_text, lang, source, kept in cases
        for _ in range(count)
    ]
    scored_rows = sorted(
        reject_outliers(
            documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
        ).collect()
    )
    assert [row.kept for row in scored_rows] == [row[-1] for row in rows]
    assert [row.distance is None for row in scored_rows] == [
        row[1] is None for row in rows
    ]


def test_distributed_fit_converges_to_in_memory_estimate(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6_000, NUM_FEATURES)) @ rng.normal(
        size=(NUM_FEATURES, NUM_FEATURES)
    )
    points[:1_200] = rng.normal(12, 1, (1_200, NUM_FEATURES))
    schema = ", ".join(
        ["group string", "draw double", *(f"x{i} double" for i in range(NUM_FEATURES))]
    )
    features_df = create_literal_df(
        spark, [("g", rng.random(), *point) for point in points.tolist()], schema
    )
    group_sizes_df = create_literal_df(
        spark, [("g", len(points), 0.0)], "group string, size long, least_draw double"
    )
    (estimate,) = fit_robust_estimates(
        features_df, group_sizes_df, support=0.75, start_rows=150
    ).collect()
    log_det, centre, _ = fit_min_covariance_determinant(points, 0.75)
    assert (
        estimate.centre == pytest.approx(centre, abs=0.05)
        and np.abs(centre).max() < 0.2
    )
    assert -2 * np.log(
        np.reshape(estimate.whitening, (NUM_FEATURES, NUM_FEATURES)).diagonal()
    ).sum() == pytest.approx(log_det, abs=0.02)
