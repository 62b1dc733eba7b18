"""Queries that run each operator on a corpus directory's tables: `documents`, `pages`, `labels` and `benchmark`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.cotraining import cotrain
from ordermart.llm.decontamination import detect_contamination
from ordermart.llm.extraction import extract_main_text
from ordermart.llm.language_model import score_documents
from ordermart.llm.near_duplicates import NearDuplicates
from ordermart.llm.outliers import reject_outliers
from ordermart.llm.packing import pack_sequences
from ordermart.llm.personal_data import learn_span_model
from ordermart.llm.repeated_lines import remove_repeated_runs
from ordermart.llm.wordpiece import Vocabulary, count_tokens

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(COUNTING_VOCABULARY))
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 90% of the corpus, split by a checksum of `doc_id`."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the `certain` spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = (
        learn_span_model(docs)
        .find(docs)
        .selectExpr("doc_id", "spans", "filter(spans, s -> s.certain) AS base")
    )
    kinds = ("email", "ip", "card", "phone")
    counts = [
        F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in kinds
    ]
    digest = F.sha2(_listed(F.col("base")), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, _listed(F.col("spans")).alias("spans")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines or words across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_runs)) AS n_removed_runs",
        "n_removed_lines",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    scored = cotrain(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", "quality_score", "toxic_score", "kept")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_sequences(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the ID of the retained document."""
    clusters = NearDuplicates(read_table(spark, data_dir, "documents")).classes()
    return clusters.withColumn("kept", F.expr("doc_id <=> class_id"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the outlier test."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flagged = reject_outliers(read_table(spark, data_dir, "documents"))
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    detections = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return detections.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
        "array_min(leaks.edits) AS least_edits",
    )
