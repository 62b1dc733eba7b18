"""Test that each pipeline stage removes only the content injected for it. Low-quality documents are synthetic."""

import hashlib
import struct
import zlib

import corpus_pipeline
from ordermart.llm import queries
from ordermart.operators.frames import create_literal_df
from ordermart.scratch import materialize
from tests.llm.corpora import Writer, documents
from tests.llm.test_repeated_lines import remove_duplicate_line_runs


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    generator = Writer()
    passage = generator.text(4)
    benchmark_text = generator.line(30)
    long_line = generator.line(200)
    texts = {doc_id: generator.text() for doc_id in range(200)}
    low_quality_texts = {
        doc_id: generator.text().replace(" ", "$$$ ") for doc_id in range(200, 260)
    }
    texts |= low_quality_texts | {
        300: passage,
        301: f"{texts[0]}",
        302: f"Its own line.\n{passage}",
    }
    texts |= {
        303: long_line,
        304: generator.edited(long_line, 2),
        305: f"{generator.text()} {generator.edited(benchmark_text, 3)}",
    }
    # A near-duplicate that never shares 50 consecutive words with the original.
    texts[306] = " ".join(
        "changed" if i in (40, 80, 120, 160) else word
        for i, word in enumerate(long_line.split())
    )
    deduplicated_texts = {
        302: "Its own line.",
        304: remove_duplicate_line_runs([long_line, texts[304]], 3, 50)[1],
    }
    labels = [
        (doc_id, int(doc_id not in low_quality_texts), 0) for doc_id in range(0, 260, 2)
    ]
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    create_literal_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    docs_df = queries.read_table(spark, str(tmp_path), "documents")
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1],
        [low_quality_texts, [301], [306], [305]],
        strict=True,
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        texts |= deduplicated_texts if name == "line_dedup" else {}
        assert sorted(docs_df.collect()) == documents(spark, texts.items()).collect()
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == set(texts)
