"""Tests of the generic operators against plain Python results, with groups that span multiple partitions."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart.operators import keys
from ordermart.operators.changes import apply_changes, diff_snapshots
from ordermart.operators.checks import (
    Bounds,
    check_accepted_values,
    check_relationship,
    check_unique,
    orphan_rows,
    out_of_range_rows,
)
from ordermart.operators.frames import create_literal_df, skew_safe_join
from ordermart.operators.graph import connected_components
from ordermart.operators.ordered import (
    SLICE_ID,
    NearestNonNull,
    CumulativeSum,
    add_row_number,
    exact_median,
    prefix_scan,
    assign_range_slices,
)
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.sessions import setting


@pytest.fixture
def many_slices(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture
def readings():
    """Return (key, time, value) rows with a hot key in about half of them, null keys, and a long run of null values."""
    rng = random.Random(7)
    key_choices = ["hot"] * 4 + ["a", "b", "z", None]
    return [
        (
            rng.choice(key_choices),
            time,
            None if 100 < time < 320 else rng.choice([None, -3, 0, 2, 3, time]),
        )
        for time in range(400)
    ]


def _group_readings(readings):
    groups = defaultdict(list)
    for key, time, value in readings:
        groups[key].append((time, value))
    return groups.items()


def test_prefix_scan_matches_python_reference(spark, many_slices, readings):
    sliced_df = assign_range_slices(
        create_literal_df(spark, readings, "key string, time int, value int"),
        ["key"],
        ["time"],
    )
    assert sliced_df.filter("key = 'hot'").select(SLICE_ID).distinct().count() > 2
    value = F.col("value")
    columns = {
        "a": CumulativeSum(value),
        "b": CumulativeSum(value, running=False),
        "c": NearestNonNull(value),
        "d": NearestNonNull(value, True),
    }
    expected = []
    for key, group in _group_readings(readings):
        for time, current in group:
            preceding = [
                value
                for other_time, value in group
                if other_time < time and value is not None
            ]
            following = [
                value
                for other_time, value in group
                if other_time > time and value is not None
            ]
            running_sum = sum(preceding) + (current or 0)
            expected.append(
                (
                    key,
                    time,
                    current,
                    running_sum,
                    running_sum + sum(following),
                    (preceding or [None])[-1],
                    (following or [None])[0],
                )
            )
    assert_rows_equal(
        prefix_scan(sliced_df, ["key"], ["time"], columns).drop(SLICE_ID), expected
    )


def test_row_numbers_are_consecutive(spark, many_slices, readings):
    numbered_df = add_row_number(
        create_literal_df(spark, readings, "key string, time int, value int"),
        "id",
        ["time"],
    )
    assert_rows_equal(
        numbered_df.select("time", "id"), [(time, time + 1) for time in range(400)]
    )


def test_exact_median(spark, many_slices, readings):
    rows = readings + [
        ("pair", 0, 1),
        ("pair", 1, 4),
        ("single", 0, 9),
        ("void", 0, None),
    ]
    values_by_key = {
        key: [value for _, value in group if value is not None]
        for key, group in _group_readings(rows)
    }
    assert_rows_equal(
        exact_median(
            create_literal_df(spark, rows, "key string, time int, value double"),
            ["key"],
            "value",
        ),
        [
            (key, float(statistics.median(values)))
            for key, values in values_by_key.items()
            if values
        ],
    )


def test_skew_safe_join_allows_aqe_skew_handling_after_aggregation(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    df = session.range(50_000, numPartitions=8).selectExpr(
        "IF(id % 50 = 0, id, 1) AS key", "xxhash64(id) AS noise"
    )
    counts_df = (
        skew_safe_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("count"), F.max("noise"))
    )
    assert max(row[1] for row in counts_df.collect()) == 49_000
    assert "skew=true" in counts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "filter_words",
    [1, 20, 1_000],
    ids=["too many keys", "crowded filter", "roomy filter"],
)
def test_key_set_restrict_and_exclude_are_exact(spark, monkeypatch, filter_words):
    monkeypatch.setattr(keys, "FILTER_FROM_KEYS", 0)
    monkeypatch.setattr(keys, "MAX_FILTER_WORDS", filter_words)
    df = spark.range(3_000).selectExpr(
        "id", "nullif(string(id div 2), '0') AS name", "id % 2 AS part"
    )
    key_set = keys.KeySet.of(
        [df.filter("id % 7 = 0"), df.filter("id = 14")], "name", "part"
    )
    assert_rows_equal(key_set.restrict(df), df.filter("id % 7 = 0"))
    assert_rows_equal(key_set.exclude(df), df.filter("id % 7 != 0"))


def test_small_key_set_matches_nulls_and_special_characters(spark):
    key_rows = [
        (None,),
        ("",),
        ("it's",),
        ("back\\",),
        ("${env:HOME}",),
        ("line\nbreak",),
        ("é🙂",),
    ]
    df = create_literal_df(spark, [*key_rows, ("other",), ("IT'S",)], "name string")
    assert_rows_equal(
        keys.KeySet(
            create_literal_df(spark, key_rows, "name string"), len(key_rows)
        ).restrict(df),
        key_rows,
    )


def test_applying_diff_reproduces_new_snapshot(spark):
    schema = "id int, text string"
    old_df = create_literal_df(
        spark, [(1, None), (2, None), (3, "gone"), (4, "a")], schema
    )
    new_df = create_literal_df(spark, [(1, None), (2, ""), (4, "A"), (5, None)], schema)
    diff_df = diff_snapshots(old_df, new_df, ["id"])
    assert_rows_equal(
        diff_df,
        [
            (2, "update", ""),
            (3, "delete", None),
            (4, "update", "A"),
            (5, "insert", None),
        ],
    )
    changes_df = diff_df.selectExpr("*", "1 AS version", "operation = 'delete' AS gone")
    assert_rows_equal(
        apply_changes(old_df, changes_df, ["id"], "version", "gone"), new_df
    )


def test_null_key_is_orphan_but_passes_other_checks(spark):
    child_df = create_literal_df(spark, [(1,), (2,), (2,), (None,), (None,)], "id int")
    parent_df = create_literal_df(spark, [(1,), (None,)], "id int")
    assert_rows_equal(
        orphan_rows(child_df, parent_df, "id"), [(2,), (2,), (None,), (None,)]
    )
    assert_rows_equal(check_relationship(child_df, "id", parent_df), [(2, 2)])
    assert_rows_equal(check_unique(child_df, "id"), [(2, 2)])
    assert_rows_equal(check_accepted_values(child_df, "id", [1]), [(2, 2)])
    assert_rows_equal(out_of_range_rows(child_df, {"id": Bounds(low=2)}), [(1,)])


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = [(node, node + 1) for node in range(300, 500)]
    star = [(100, node) for node in range(101, 130)]
    edges_df = create_literal_df(
        spark, [*chain, *star, (200, 201), (201, 200), (7, 7)], "source int, target int"
    )
    nodes_by_component = defaultdict(set)
    for node, component in to_sorted_rows(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {7},
        set(range(100, 130)),
        {200, 201},
        set(range(300, 501)),
    ]
