"""Tests comparing operators with native window functions and brute-force implementations."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number

from tests.support import assert_rows, get_physical_plan, collect_row_counts
from tocsin.operators import sequences
from tocsin.operators.asof import join_as_of
from tocsin.operators.chunks import ChunkBoundaries
from tocsin.operators.cooccurrence import count_cooccurrences
from tocsin.operators.frequent import find_frequent_values
from tocsin.operators.graphs import connected_components, find_roots
from tocsin.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup, join_skewed
from tocsin.operators.ranking import page
from tocsin.session import clone_session


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data with duplicates: half the rows share a key, most with the same time."""
    rng = Random(3)
    rows = [
        (
            ("hot", rng.choice([5, 5, 5, n]), n, rng.choice([None, 1, 2, 3]))
            if n % 2
            else (f"cold {n % 90}", rng.randrange(9), n, rng.randrange(4))
        )
        for n in range(3000)
    ]
    return spark.createDataFrame(
        rows + rows[:4] * 50, "key STRING, time INT, id INT, value INT"
    )


def test_chunks_split_hot_key_and_preserve_order(lopsided):
    order_cols = ["key", "time", "id"]
    chunked_df = (
        ChunkBoundaries(lopsided, order_cols)
        .numbered(lopsided, "chunk")
        .orderBy(*order_cols)
    )
    chunk_ids = [row.chunk for row in chunked_df.collect()]
    assert chunk_ids == sorted(chunk_ids)
    assert max(Counter(chunk_ids).values()) < len(chunk_ids) / 10


@pytest.mark.parametrize("keys", [["key"], []])
def test_apply_window_functions_matches_native_window(lopsided, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected_df = lopsided.distinct().select(
        "*",
        row_number().over(window),
        F.max("id").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag("value").over(window),
        lead("value").over(window),
    )
    result_df = sequences.apply_window_functions(
        lopsided,
        keys,
        ["time", "id"],
        number=sequences.row_number(),
        greatest=sequences.max_before("id"),
        before=sequences.lag("value"),
        after=sequences.lead("value"),
    )
    flat_df = result_df.select(
        *lopsided.columns, "number", "greatest", "before.value", "after.value"
    )
    assert collect_row_counts(flat_df) == collect_row_counts(expected_df)


@pytest.mark.parametrize("max_step", [2, 10, 10_000])
def test_find_runs_matches_sequential_scan(lopsided, max_step):
    runs = []
    for key, _, row_id, _ in sorted(set(lopsided.collect()), key=lambda row: row[:3]):
        if runs and runs[-1][0] == key and abs(row_id - runs[-1][2]) <= max_step:
            runs[-1] = (key, runs[-1][1], row_id, runs[-1][3] + 1)
        else:
            runs.append((key, row_id, row_id, 1))
    result_df = sequences.find_runs(
        lopsided,
        ["key"],
        ["time", "id"],
        lambda prev_row, row: F.abs(row["id"] - prev_row["id"]) <= max_step,
        col("length") >= 3,
    )
    expected = [run for run in runs if run[3] >= 3]
    assert_rows(result_df.select("key", "first.id", "last.id", "length"), expected)


def test_as_of_join_matches_brute_force_on_long_history(spark):
    rng = Random(4)
    changes = [(rng.choice([1, 1, 1, 2]), rng.randrange(400), n) for n in range(1500)]
    events = [
        (key, time) for key in (1, 2, 3, None) for time in (None, *range(-2, 405))
    ]

    def lookup_as_of(key, time):
        candidates = (
            c[1:] for c in changes if c[0] == key and time is not None and c[1] <= time
        )
        return max(candidates, default=(None, None))

    joined_df = join_as_of(
        spark.createDataFrame(events, "key INT, time INT"),
        spark.createDataFrame(changes, "key INT, since INT, change INT"),
        keys=["key"],
        at="time",
        valid_from="since",
        tie_break="change",
    )
    assert_rows(joined_df, [(*event, *lookup_as_of(*event)) for event in events])


def test_find_roots_resolves_chains_and_detects_cycles(spark):
    chain = [(n, n + 1) for n in range(300)]
    cycles = [(1000, 1000), (2000, 2001), (2001, 2002), (2002, 2003), (2003, 2001)]
    result_df = find_roots(
        spark.createDataFrame(chain + cycles, "node BIGINT, target BIGINT")
    )
    expected = [(n, 300, 300 - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cycles
    ]
    assert_rows(result_df, expected)


def test_connected_components_match_naive_union_find(spark):
    rng = Random(5)
    path = rng.sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (800, 800),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(140)
    ]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    result_df = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    assert_rows(
        result_df,
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )


def test_frequent_values_are_exact_at_the_threshold(spark):
    values = (
        [""] * 100
        + ["just short"] * 99
        + [None] * 500
        + [f"rare {n}" for n in range(9801)]
    )
    df = spark.createDataFrame([(value,) for value in values], "value STRING")
    assert_rows(find_frequent_values(df, "value", one_in=100), [("", 100, 10_000)])


def test_cooccurrence_counts_match_set_intersections(spark):
    rng = Random(6)
    slots = {member: set(rng.sample(range(-130, 130), 15)) for member in "abcdefgh"}
    rows = [
        (member, slot)
        for member, member_slots in slots.items()
        for slot in member_slots
    ]
    result_df = count_cooccurrences(
        spark.createDataFrame(rows, "m STRING, s BIGINT"), "m", "s"
    )
    overlaps = [(a, b, len(slots[a] & slots[b])) for a, b in combinations(slots, 2)]
    assert_rows(result_df, [overlap for overlap in overlaps if overlap[2]])


def test_pagination_returns_partial_last_page(spark):
    assert_rows(page(spark.range(7), [desc("id")], number=2, size=5), [(6, 1), (7, 0)])


@pytest.mark.parametrize(
    "limit, strategy", [("1000", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_the_limit(spark, limit, strategy):
    session = clone_session(spark, {BROADCAST_LIMIT_SETTING: limit})
    lookup_df = session.createDataFrame([(1, "one")], "id BIGINT, name STRING")
    joined_df = join_lookup(session.range(3), lookup_df, ["id"])
    assert strategy in get_physical_plan(joined_df)
    assert_rows(joined_df, [(0, None), (1, "one"), (2, None)])


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    session = clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        },
    )
    df = session.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id, 0) AS key", "id"
    )
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
    totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)
