"""Tests that tables update atomically, only on commit, and that merge results are independent of batching."""

import random

import pytest

from ordermart import scratch
from ordermart.operators.changes import DELETED, SEQUENCE
from ordermart.operators.frames import create_literal_df
from ordermart.sources.store import TableStore
from tests.comparison import assert_rows_equal

CHANGES_SCHEMA = f"id int, text string, {SEQUENCE} bigint, {DELETED} boolean"


def test_commit_is_atomic_and_open_readers_keep_their_snapshot(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("a", spark.range(1))
    staged_tables = {name: store.stage(name, spark.range(2)) for name in ("a", "b")}
    pre_commit_reader = TableStore(spark, str(tmp_path))
    store.commit(staged_tables, {"note": 1})
    assert list(pre_commit_reader) == ["a"] and pre_commit_reader["a"].count() == 1
    post_commit_reader = TableStore(spark, str(tmp_path))
    assert [table.count() for table in post_commit_reader.values()] == [
        2,
        2,
    ] and post_commit_reader.notes == {"note": 1}


def test_failed_write_leaves_table_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("a", spark.range(3))
    with pytest.raises(Exception, match="lost halfway"):
        store.write(
            "a",
            spark.range(10).selectExpr(
                "IF(id < 9, id, raise_error('lost halfway')) AS id"
            ),
        )
    assert TableStore(spark, str(tmp_path))["a"].count() == 3


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit({}, {"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit({}, {"by": "second"})
    assert TableStore(spark, str(tmp_path)).notes == {"by": "first"}


def test_small_merge_writes_only_changed_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(
        "t", spark.range(5_000).selectExpr("int(id) AS id", "md5(string(id)) AS text")
    )
    base_folders = store.tables["t"].folders
    for change in [(1, "new", 1, False), (2, None, 2, True)]:
        store.commit(
            {
                "t": store.stage_merge(
                    "t", create_literal_df(spark, [change], CHANGES_SCHEMA), ["id"]
                )
            }
        )
    assert store.tables["t"].folders == base_folders
    assert_rows_equal(store["t"].filter("id IN (1, 2)"), [(1, "new")])
    store.compact(scans=5)
    assert store.tables["t"].folders == base_folders
    store.compact()
    assert not store.tables["t"].pending and store["t"].count() == 4_999


def test_late_and_duplicate_changes_do_not_overwrite_newer_ones_even_after_rewrite(
    spark, tmp_path
):
    rng = random.Random(3)
    keys = [None, *range(8)]
    changes = [
        (rng.choice(keys), f"v{sequence}", sequence, rng.random() < 0.4)
        for sequence in range(30)
    ]
    incoming_changes = rng.sample(changes + changes[:6], 36)
    initial_values = {key: "initial" for key in range(0, 12, 2)}
    TableStore(spark, str(tmp_path)).write(
        "t", create_literal_df(spark, initial_values.items(), "id int, text string")
    )
    for end in (9, 18, 27, 36):
        store = TableStore(spark, str(tmp_path))
        batch_df = create_literal_df(
            spark, incoming_changes[end - 9 : end], CHANGES_SCHEMA
        )
        store.commit({"t": store.stage_merge("t", batch_df, ["id"], rewrite=end == 9)})
        latest_values = {
            key: None if deleted else text
            for key, text, _, deleted in sorted(
                incoming_changes[:end], key=changes.index
            )
        }
        assert_rows_equal(
            store["t"],
            [
                (key, text)
                for key, text in {**initial_values, **latest_values}.items()
                if text
            ],
        )


def test_work_folder_is_created_under_configured_checkpoint_dir(spark):
    assert scratch.create_work_folder(spark).startswith(
        spark.conf.get(scratch.CHECKPOINT_SETTING)
    )


def test_cluster_does_not_fall_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "ordermart.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.create_work_folder(spark)


def test_unique_ids_are_stored_compactly(spark, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    assert_rows_equal(TableStore(spark, str(tmp_path)).write("ids", ids_df), ids_df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 20_000 * 24
    )
