"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the corpus directory, which also contains
`labels` and `benchmark`. All stages except the last preserve their input columns. Every stage accepts nulls,
duplicate rows and empty input; see its operator in `ordermart.llm` for how these are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.batches import column
from ordermart.llm.cotraining import cotrain
from ordermart.llm.decontamination import detect_contamination
from ordermart.llm.near_duplicates import NearDuplicates
from ordermart.llm.packing import pack_sequences
from ordermart.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from ordermart.llm.repeated_lines import remove_repeated_runs
from ordermart.scratch import materialize
from ordermart.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias any extra columns so that an operator's output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in DOCUMENT_COLUMNS else f"extra_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*map(column, _alias_extra_columns(docs).columns)).toDF(
        *docs.columns
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifier flags as junk or toxic. Keep all documents if there are no labels."""
    classifier = cotrain(docs, read_table(spark, sf_dir, "labels"))
    return _restore_column_names(
        classifier.score(_alias_extra_columns(docs)).filter("kept"), docs
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line or word spans and update `n_chars`. Drop documents this empties."""
    deduped_df = remove_repeated_runs(_alias_extra_columns(docs))
    is_modified = F.col("n_removed_words") > 0
    deduped_df = deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_modified, text_length).otherwise(F.col("n_chars"))
        )
    return _restore_column_names(deduped_df, docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster."""
    return NearDuplicates(docs).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = detect_contamination(
        _alias_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_df.filter("NOT contaminated"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning chunks of token IDs with their positions."""
    chunks_df = pack_sequences(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
