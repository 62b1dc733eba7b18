"""Tests that streaming results are unaffected by batching, duplicates, late arrivals or interruptions."""

import os
import random
from pathlib import Path

import pytest
from ordermart.sources.store import TableStore
from ordermart.streaming import arrivals, queries
from tests.metrics import measured
from tests.shops import write_exports


def test_deduplication_keeps_reads_bounded_and_drops_late_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "MAX_FOLDERS_PER_DAY", 1)
    store = TableStore(spark, str(tmp_path))
    rows_read = []

    def ingest_batch(start_id: int, end_id: int) -> int:
        changed_at_expr = (
            "timestampadd(DAY, id div 1000, TIMESTAMP_NTZ '2024-01-01 12:00:00')"
        )
        batch_df = spark.range(start_id, end_id).selectExpr(
            "id AS change_id", f"{changed_at_expr} AS changed_at"
        )
        with measured(spark) as metrics:
            staged_changes = arrivals.stage_new_changes(batch_df, store, "seen")
        rows_read.append(metrics["rows_read"])
        store.commit({"seen": staged_changes.received})
        return staged_changes.new.count()

    # Each batch contains one day's 1,000 changes plus duplicates of the previous day's last 10.
    assert [
        ingest_batch(max(1_000 * day - 10, 0), 1_000 * day + 1_000) for day in range(10)
    ] == [1_000] * 10
    assert 0 < rows_read[9] <= rows_read[1]
    assert ingest_batch(-1, 5) == 1
    assert store["seen"].count() == 10_001 and len(store.tables["seen"].folders) == 10
