"""Test classification of unlabelled documents and co-training between views. All low-quality text is synthetic."""

from ordermart.llm.cotraining import cotrain
from ordermart.operators.frames import create_literal_df
from tests.llm.corpora import SYLLABLES, Writer, documents, with_edge_case_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_rejects_low_quality_and_toxic_documents_and_keeps_clean_ones(spark):
    generator = Writer()
    corruptions = {
        0: lambda text: text.replace(" ", "### "),
        1: lambda text: text.upper().replace(" ", "!! "),
        2: lambda text: text.replace(
            " ", f" {generator.random.choice(['nitwit', 'dunce'])} ", 1
        ),
    }
    rows = with_edge_case_rows(
        corruptions.get(doc_id % 10, str)(generator.text()) for doc_id in range(800)
    )
    labels = [
        (doc_id, int(doc_id % 10 > 1), int(doc_id % 10 == 2)) for doc_id in range(500)
    ]
    labels += [(None, 0, 1), (3, None, None), labels[4], (5, 1, None), (123_456, 0, 0)]
    docs = documents(spark, rows)
    scored = (
        cotrain(docs, create_literal_df(spark, labels, LABELS_SCHEMA), max_labelled=400)
        .score(docs)
        .collect()
    )
    assert [row.kept for row in scored[500:800]] == [
        doc_id % 10 > 2 for doc_id in range(500, 800)
    ]
    assert len(scored) == len(rows)
    assert all(
        0 <= row.quality_score <= 1 and 0 <= row.toxic_score <= 1 for row in scored
    )


def test_rejects_multiple_unseen_toxic_inflections_but_allows_single_occurrence(spark):
    generator = Writer()

    def make_text_with_inflections(count: int) -> str:
        suffixes = (
            "".join(generator.random.choices(SYLLABLES, k=5)) for _ in range(count)
        )
        return " ".join([generator.text(), *(f"nitwit{suffix}" for suffix in suffixes)])

    counts = [3, 1, 0, 0] * 150
    docs = documents(spark, enumerate(map(make_text_with_inflections, counts)))
    labels = create_literal_df(
        spark,
        [(doc_id, 1, int(counts[doc_id] > 1)) for doc_id in range(400)],
        LABELS_SCHEMA,
    )
    scored = cotrain(docs, labels, {"toxic": 0}).score(docs).collect()
    assert [row.kept for row in scored[400:]] == [count <= 1 for count in counts[400:]]


def test_content_view_learns_new_words_from_metadata_view_pseudo_labels(spark):
    generator = Writer()

    def make_rows(count: int, source: str, marker: str) -> list[tuple]:
        return [(f"{generator.text()} {marker}", "en", source) for _ in range(count)]

    # Some labelled low-quality documents contain "lottery". From the same source, only unlabelled ones contain "jackpot".
    labelled = (
        make_rows(100, "farm", "lottery")
        + make_rows(200, "farm", "")
        + make_rows(600, "news", "")
    )
    rows = (
        labelled
        + make_rows(200, "farm", "jackpot")
        + make_rows(200, "news", "")
        + make_rows(20, "blog", "jackpot")
    )
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    labels = create_literal_df(
        spark,
        [(doc_id, int(doc_id >= 300), 0) for doc_id in range(len(labelled))],
        LABELS_SCHEMA,
    )

    def count_kept_blog_docs(rounds: int) -> int:
        scored = cotrain(docs, labels, {"quality": 1}, rounds=rounds).score(docs)
        return scored.filter("kept AND source = 'blog'").count()

    assert (count_kept_blog_docs(rounds=0), count_kept_blog_docs(rounds=2)) == (20, 0)


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs = documents(spark, [(1, "Some words.", None, None), (None, None)])
    scored = cotrain(docs, create_literal_df(spark, [], LABELS_SCHEMA)).score(docs)
    assert (
        scored.select("quality_score", "toxic_score", "kept").collect()
        == [(0.5, 0.5, True)] * 2
    )
