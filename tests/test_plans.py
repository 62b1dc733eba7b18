"""Tests for publishing, resuming, retries and incremental updates, including failure handling."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ordermart.cli import main
from ordermart.definitions import load_sql_definition
from ordermart.models.warehouse import MARTS, MODELS, REPORTING_MARTS, STAR_SCHEMA
from ordermart.plans.build import SourceChanged, get_run_status, write_marts
from ordermart.plans.publish import (
    Destination,
    RetryPolicy,
    audit_and_publish,
    sync_and_publish,
)
from ordermart.sources.exports import Exports, register_exports
from ordermart.sources.store import TableStore
from tests.comparison import assert_equals_sql, assert_rows_equal
from tests.shops import (
    change,
    append_changes,
    order,
    row,
    build_clean_shop,
    write_exports,
    write_table,
)


def test_failed_audit_leaves_published_marts_unchanged(spark, tmp_path, capsys):
    data_dir = write_exports(tmp_path / "data", build_clean_shop())
    warehouse_dir = str(tmp_path / "warehouse")
    destination = Destination(spark, warehouse_dir)
    append_changes(
        data_dir,
        [
            change(
                1,
                "insert",
                "order_payments",
                row("order_payments", "o3", 1, "cash", 1, "88"),
            )
        ],
    )
    assert main(["adopt", warehouse_dir, data_dir]) == 0
    assert main(["run", warehouse_dir, data_dir]) == 0
    published_tables = destination.published().tables
    assert set(published_tables) == set(MARTS)

    append_changes(
        data_dir,
        [change(1, "update", "shop_orders", order("o1", "c1", "lost", "2022-01-01"))],
    )
    assert main(["run", warehouse_dir, data_dir]) == 1
    assert destination.published().tables == published_tables
    history_df = destination.candidate()["test_history"]
    assert history_df.count() == 220
    assert_rows_equal(
        history_df.filter("failures > 0").select("model", "rule"),
        [("stg_orders", "accepted_values")],
    )

    previous_tables = destination.candidate().tables
    assert main(["rebuild", warehouse_dir, "dim_sellers", "stg_sellers"]) == 0
    rebuilt_store = destination.candidate()
    assert [
        mart for mart in MARTS if rebuilt_store.tables[mart] != previous_tables[mart]
    ] == ["dim_sellers"]
    assert rebuilt_store["test_report"].count() == 6

    capsys.readouterr()
    assert main(["report", warehouse_dir, "sales_overview"]) == 0
    assert (
        main(["sql", warehouse_dir, "SELECT sum(total_revenue) FROM mart_daily_sales"])
        == 0
    )
    assert capsys.readouterr().out.count("429.50") == 2

    assert main(["run", warehouse_dir, data_dir, "--quarantine"]) == 0
    assert_rows_equal(
        destination.published()["fct_orders"].select("order_id"),
        [("o2",), ("o3",), ("o4",), ("o5",)],
    )


def test_restores_published_version_and_lists_unused_folders(spark, tmp_path):
    destination = Destination(spark, str(tmp_path))
    candidate = destination.candidate()
    raw = destination.raw()
    first, second, third, uncommitted = (
        candidate.stage("mart", spark.range(row_count)) for row_count in (1, 2, 3, 4)
    )
    for table in (first, second, third):
        destination.published().commit({"mart": table})
    even_table, _ = raw.stage_split(
        "numbers", spark.range(4).selectExpr("id", "id % 2 = 0 AS is_even"), "is_even"
    )
    raw.commit({"numbers": even_table})
    assert destination.unused_folders(keep_publications=2) == sorted(
        first.folders + uncommitted.folders
    )

    assert main(["restore", str(tmp_path), "1"]) == 0
    assert destination.published()["mart"].count() == 1
    assert destination.unused_folders(keep_publications=2) == sorted(
        second.folders + uncommitted.folders
    )
    with pytest.raises(ValueError, match="4 publications"):
        destination.restore(0)


def test_failed_sync_aborts_run_before_building_models(spark, tmp_path):
    data_dir = write_exports(tmp_path / "data", build_clean_shop())
    # Simulate a corrupt file in the change log.
    Path(data_dir, "order_changes.parquet", "torn.parquet").write_text(
        "this is no Parquet file"
    )
    destination = Destination(spark, str(tmp_path / "warehouse"))
    register_exports(destination.raw(), data_dir)
    with pytest.raises(StreamingQueryException):
        sync_and_publish(data_dir, destination, retry=RetryPolicy(pause_seconds=0))
    assert destination.raw().version == 1 and destination.candidate().version == 0


@pytest.mark.parametrize("failures", [0, 2, 3])
def test_step_is_retried_at_most_twice(failures):
    calls = []

    def flaky_step():
        calls.append(len(calls))
        if len(calls) <= failures:
            raise OSError("flaky")
        return "done"

    if failures > 2:
        with pytest.raises(OSError):
            RetryPolicy(pause_seconds=0).run("step", flaky_step)
    else:
        assert RetryPolicy(pause_seconds=0).run("step", flaky_step) == "done"
    assert len(calls) == min(failures + 1, 3)


def test_resumed_run_rebuilds_only_incomplete_marts(spark, tidy_dir, tmp_path):
    class FailingStore(TableStore):
        def stage(self, name, df):
            if name in REPORTING_MARTS:
                super().stage(name, df.limit(1))
                raise OSError("lost the disk")
            return super().stage(name, df)

    raw = Exports(spark, tidy_dir)
    with pytest.raises(OSError):
        write_marts(raw, FailingStore(spark, str(tmp_path)), run_id="night")
    store = TableStore(spark, str(tmp_path))
    committed_tables = store.tables
    assert set(committed_tables) == set(STAR_SCHEMA)

    write_marts(raw, store, run_id="night")
    assert all(store.tables[mart] == committed_tables[mart] for mart in STAR_SCHEMA)
    assert_rows_equal(
        get_run_status(store, "night"),
        [(mart, "finished", 1 if mart in committed_tables else 2) for mart in MARTS],
    )
    assert_equals_sql(
        store["mart_daily_sales"].toArrow(),
        load_sql_definition("mart_daily_sales"),
        tidy_dir,
    )
    version = store.version
    write_marts(raw, store, run_id="night")
    assert store.version == version


def test_write_marts_rejects_unknown_models(spark, tmp_path):
    with pytest.raises(ValueError, match="fct_typo"):
        write_marts({}, TableStore(spark, str(tmp_path)), ["fct_typo"])


def test_invalid_view_blocks_publish_even_when_all_marts_pass(
    spark, tidy_dir, tmp_path, monkeypatch
):
    model = MODELS["int_order_items_enriched"]
    model_with_duplicates = replace(
        model, build=lambda *inputs: model.build(*inputs).union(model.build(*inputs))
    )
    monkeypatch.setitem(MODELS, "int_order_items_enriched", model_with_duplicates)
    destination = Destination(spark, str(tmp_path))
    audit = audit_and_publish(Exports(spark, tidy_dir), destination).audit
    assert_rows_equal(
        audit.report.filter("failures > 0").select("model"),
        [("int_order_items_enriched",)],
    )
    assert not destination.published()


def test_resumed_run_uses_original_source_snapshot(spark, tidy_dir, tmp_path):
    destination = Destination(spark, str(tmp_path))
    raw = register_exports(destination.raw(), tidy_dir)
    write_marts(raw, destination.candidate(), ["fct_orders"], "night")
    raw.write("shop_orders", raw["shop_orders"].replace("delivered", "canceled"))
    audit_and_publish(raw, destination, run_id="night")
    for fact_table in ("fct_orders", "fct_order_items"):
        assert (
            destination.published()[fact_table]
            .filter("order_id = 'o2'")
            .first()
            .order_status
            == "delivered"
        )


def test_resume_fails_when_exports_have_changed(spark, tmp_path):
    data_dir = write_exports(tmp_path / "data", build_clean_shop())
    store = TableStore(spark, str(tmp_path / "marts"))
    write_marts(Exports(spark, data_dir), store, ["dim_sellers"], "night")
    write_table(data_dir, "sellers", [row("sellers", "s3")])
    with pytest.raises(SourceChanged, match="another id"):
        write_marts(Exports(spark, data_dir), store, run_id="night")
