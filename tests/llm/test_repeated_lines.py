"""Test that winnowing removes exactly the same lines and words as brute-force deduplication."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from ordermart.llm.repeated_lines import remove_repeated_runs
from tests.llm.corpora import EDGE_CASE_TEXTS, Writer, documents
from tests.metrics import measured
from tests.sessions import setting


def remove_duplicate_line_runs(
    texts: list, min_lines: int, min_words: int, min_documents: float = 10
) -> list:
    seen_runs = set()
    seen_passages = set()
    results = []
    doc_frequency = Counter(
        line
        for text in texts
        for line in set(map(bytes.strip, (text or "").encode().split(b"\n")))
    )
    for text in texts:
        lines = (text or "").encode().split(b"\n")
        nonblank_lines, removed_lines = [
            line_no for line_no, line in enumerate(lines) if line.split()
        ], set()
        for first in range(len(nonblank_lines)):
            for last in range(first, len(nonblank_lines)):
                run = tuple(
                    lines[line_no].strip()
                    for line_no in nonblank_lines[first : last + 1]
                )
                if run in seen_runs and (
                    len(run) >= min_lines or len(b" ".join(run).split()) >= min_words
                ):
                    removed_lines.update(
                        range(nonblank_lines[first], nonblank_lines[last] + 1)
                    )
                if (
                    run in seen_runs
                    and len(run) == 1
                    and doc_frequency[run[0]] >= min_documents
                ):
                    removed_lines.add(nonblank_lines[first])
                seen_runs.add(run)
        words = [
            (line_no, word)
            for line_no in nonblank_lines
            for word in re.findall(rb"\S+\s*", lines[line_no])
        ]
        removed_words = {
            i for i, (line_no, _) in enumerate(words) if line_no in removed_lines
        }
        for i in range(len(words) - min_words + 1):
            passage = tuple(word.strip() for _, word in words[i : i + min_words])
            if passage in seen_passages:
                removed_words.update(range(i, i + min_words))
            seen_passages.add(passage)
        for line_no in {words[i][0] for i in removed_words}:
            remainder = b"".join(
                word
                for i, (line, word) in enumerate(words)
                if line == line_no and i not in removed_words
            )
            lines[line_no] = lines[line_no].replace(
                lines[line_no].strip(), remainder.strip()
            )
            if not remainder:
                removed_lines.add(line_no)
        for left, right in filter(
            removed_words.issuperset, pairwise(range(len(words)))
        ):
            removed_lines.update(range(words[left][0] + 1, words[right][0]))
        results.append(
            text
            and b"\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in removed_lines
            ).decode()
        )
    return results


@pytest.mark.parametrize("min_documents", [10, math.inf])
@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (1, 50), (5, 20)])
def test_matches_brute_force_when_all_lines_are_frequent(
    spark, min_lines, min_words, min_documents
):
    generator = Writer()
    pool = [
        "",
        "  ",
        "short",
        " short\r",
        *(generator.line(size) for size in (2, 3, 5, 8, 9, 19, 30, 49, 50, 70)),
    ]
    texts = [
        "\n".join(generator.random.choices(pool, k=generator.random.randint(1, 14)))
        for _ in range(150)
    ] + EDGE_CASE_TEXTS
    rows = list(enumerate(texts))[::-1]
    cleaned = remove_repeated_runs(
        documents(spark, rows), min_lines, min_words, min_documents
    ).collect()
    assert [row.text for row in sorted(cleaned)] == remove_duplicate_line_runs(
        texts, min_lines, min_words, min_documents
    )


def test_removes_duplicate_passage_regardless_of_line_boundaries(spark):
    words = [f"wörd{number}" for number in range(59)]
    single_line = " ".join(words)
    too_short = " ".join(words[:49])
    wrapped = "\n".join(map(" ".join, (words[:17], words[17:42], words[42:])))
    texts = [
        f"a {wrapped} b",
        f"c {wrapped} d",
        f" e {single_line} f",
        f"g {too_short} h",
        f"{' '.join(words[9:])} i",
    ]
    cleaned = sorted(remove_repeated_runs(documents(spark, enumerate(texts))).collect())
    assert [
        (
            row.text,
            *map(tuple, row.removed_runs),
            row.n_removed_lines,
            row.n_removed_words,
        )
        for row in cleaned
    ] == [
        (texts[0], 0, 0),
        ("c\nd", (0, 2), 1, 59),
        (" e f", (0, 0), 0, 59),
        (texts[3], 0, 0),
        ("i", (0, 0), 0, 50),
    ]


@pytest.mark.parametrize("min_words", [1, 7, 50])
def test_matches_brute_force_for_overlapping_rewrapped_excerpts(spark, min_words):
    generator = Writer()
    source = generator.words(1_500)
    separators = [" "] * 30 + ["\n", "\t ", " \r\n", "\n \n  "]
    texts = []
    for _ in range(60):
        starts = generator.random.choices(range(len(source)), k=3)
        words = [
            word
            for start in starts
            for word in [
                *source[start : start + generator.random.randint(5, 120)],
                f"own{start}",
            ]
        ]
        texts.append(
            "".join(generator.random.choice(separators) + word for word in words[:-1])
        )
    texts += texts[:5]
    cleaned = remove_repeated_runs(
        documents(spark, enumerate(texts)), min_words=min_words
    ).collect()
    assert [row.text for row in sorted(cleaned)] == remove_duplicate_line_runs(
        texts, 3, min_words
    )


def test_removes_short_line_found_in_ten_distinct_documents(spark):
    frequent_rows = [
        (doc_id, f"own {doc_id}\nAll rights reserved.") for doc_id in range(10)
    ]
    rare_rows = [
        (doc_id, f"Thanks.\nown {doc_id}\nThanks.") for doc_id in [*range(10, 19), 18]
    ]
    cleaned = sorted(
        remove_repeated_runs(documents(spark, frequent_rows + rare_rows))
        .select("doc_id", "text")
        .collect()
    )
    assert cleaned == [
        frequent_rows[0],
        *((doc_id, f"own {doc_id}") for doc_id in range(1, 10)),
        *rare_rows,
    ]


def test_lowest_doc_id_keeps_passage_and_duplicate_rows_match(spark):
    passage = "one\ntwo\n\nthree\nfour"
    rows = [
        (None, f"{passage}\nnameless"),
        (7, f"own\n{passage}\nend"),
        (2, passage),
        (2, passage),
        (9, passage),
    ]
    cleaned = remove_repeated_runs(documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.text, *map(tuple, row.removed_runs), row.n_removed_lines)
        for row in cleaned
    ) == {
        (2, passage, 0): 2,
        (7, "own\nend", (1, 5), 5): 1,
        (9, "", (0, 4), 5): 1,
        (None, "nameless", (0, 4), 5): 1,
    }


def test_keeps_passage_once_when_different_texts_share_doc_id(spark):
    rows = [(1, "a\nb\nc\nfirst"), (1, "a\nb\nc\nsecond"), (2, "again\n" * 30_000)]
    cleaned = remove_repeated_runs(documents(spark, rows)).collect()
    assert sorted(row.n_removed_lines for row in cleaned) == [0, 3, 29_999]


def test_texts_without_duplicates_are_not_shuffled(spark):
    rng = Writer().random
    texts = [" ".join(rng.randbytes(8).hex() for _ in range(300)) for _ in range(400)]
    docs_df = documents(spark, enumerate([*texts, texts[0]]))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), measured(
        spark
    ) as metrics:
        cleaned = remove_repeated_runs(docs_df).collect()
    assert [row.text for row in sorted(cleaned)] == [*texts, ""]
    assert (
        metrics["bytes_shuffled"] + metrics["bytes_written"] < sum(map(len, texts)) / 4
    )
