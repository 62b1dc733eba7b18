"""Test every operator and stage with empty tables, all-null rows and extra columns that collide with internal names."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from ordermart.llm import queries
from ordermart.operators.frames import create_literal_df
from ordermart.session import run_concurrently
from tests.llm.corpora import Writer, documents, with_edge_case_rows

QUERIES = [
    queries.token_counts,
    queries.language_model_scores,
    queries.html_extraction,
    queries.personal_data,
    queries.line_dedup,
    queries.quality_classifier,
    queries.packing,
    queries.near_dedup,
    queries.quality_rules,
    queries.decontamination,
]
COLLIDING_COLUMN_NAMES = (
    "KEPT n_tokens N_Words held_out score spans base leaks contaminated document cuts removed_runs n_removed_lines "
    "digest row node class class_id group groups host key count content quality toxic quality_score input_0 start "
    "length _key_hash extra_5 odd.name"
).split()


def tables(spark) -> dict[str, DataFrame]:
    generator = Writer()
    texts = [generator.text() for _ in range(30)]
    pages = [
        (page_id, f"http://a.example/{page_id}", f"<p>{text}")
        for page_id, text in enumerate(texts)
    ]
    return {
        "documents": documents(
            spark,
            with_edge_case_rows([*texts, texts[3], generator.edited(texts[4], 1)]),
        ),
        "pages": create_literal_df(
            spark, pages, "page_id long, url string, html string"
        ),
        "labels": create_literal_df(
            spark,
            [(doc_id, 1, 0) for doc_id in range(20)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": create_literal_df(
            spark, [(1, texts[5])], "item_id long, text string"
        ),
    }


def run_all_jobs(spark, data_dir, transform) -> dict[str, list]:
    for name, df in tables(spark).items():
        transform(df).write.parquet(f"{data_dir}/{name}.parquet")
    docs = queries.read_table(spark, str(data_dir), "documents")
    jobs = {
        query.__name__: lambda query=query: query(spark, str(data_dir))
        for query in QUERIES
    }
    jobs |= {
        f"stage {name}": lambda stage=stage: stage(spark, docs, str(data_dir))
        for name, stage in STAGES
    }
    return run_concurrently(spark, lambda name: jobs[name]().collect(), jobs)


def test_empty_tables_give_empty_results(spark, tmp_path):
    assert not any(run_all_jobs(spark, tmp_path, lambda df: df.limit(0)).values())


def test_handles_all_null_rows(spark, tmp_path):
    def make_null_rows(df: DataFrame) -> DataFrame:
        return df.limit(2).select(
            *(F.lit(None).cast(dtype).alias(name) for name, dtype in df.dtypes)
        )

    row_counts = {
        name: len(rows)
        for name, rows in run_all_jobs(spark, tmp_path, make_null_rows).items()
    }
    assert row_counts == dict.fromkeys(row_counts, 2) | {"stage near_dedup": 1}


def test_extra_columns_pass_through_stages_without_affecting_results(spark, tmp_path):
    baseline = run_all_jobs(spark, tmp_path / "plain", lambda df: df)
    extra_columns = [F.lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES]

    def add_extra_columns(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            *(
                column
                for column, name in zip(extra_columns, COLLIDING_COLUMN_NAMES)
                if name not in df.columns
            ),
        )

    def round_floats(row: tuple) -> tuple:
        return tuple(
            round(value, 3) if isinstance(value, float) else value for value in row
        )

    for name, rows in run_all_jobs(spark, tmp_path / "wide", add_extra_columns).items():
        passthrough_values = (
            ("mine",) * len(COLLIDING_COLUMN_NAMES)
            if name.startswith("stage") and name != "stage packing"
            else ()
        )
        assert Counter(map(round_floats, rows)) == Counter(
            (*round_floats(row), *passthrough_values) for row in baseline[name]
        ), name
