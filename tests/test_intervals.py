"""Tests for interval joins, checked against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import product

import pytest

from signalloom.functions.instants import MIN_TS_NS, MAX_TS_NS
from signalloom.operators.intervals import (
    IntervalIndex,
    split_into_chunks,
    join_intervals,
    join_nearby,
    join_windows,
    build_disjoint_timeline,
    trim_overlaps,
)
from signalloom.session import create_small_df
from tests.building import T, sort_rows, collect_rows

INTERVAL_SCHEMA = "label BIGINT, start_ns BIGINT, end_ns BIGINT"

# Boundaries are close enough to collide if cast to double. Intervals overlap, and some are open-ended, empty or reversed.
_rng = random.Random(3)
BOUNDARIES = [T + 1000 * step + offset for step in range(25) for offset in (-1, 0, 1)]
INTERVALS = [
    (label, _rng.choice(BOUNDARIES), _rng.choice([*BOUNDARIES, *[None] * 8]))
    for label in range(60)
]


@pytest.fixture
def instants(spark):
    return create_small_df(spark, [[ts_ns] for ts_ns in BOUNDARIES], "ts_ns BIGINT")


@pytest.mark.parametrize("end_included", [False, True])
def test_join_intervals_matches_every_containing_interval(
    spark, any_size, instants, end_included
):
    joined_df = join_intervals(
        instants,
        create_small_df(spark, INTERVALS, INTERVAL_SCHEMA),
        end_included=end_included,
    )
    assert collect_rows(joined_df, "ts_ns", "label") == [
        (ts_ns, label)
        for ts_ns, (label, start, end) in product(BOUNDARIES, INTERVALS)
        if start <= ts_ns < (end or MAX_TS_NS) + end_included
    ]


def test_overlap_join_returns_each_overlapping_pair_once(spark, any_size):
    spans_df = create_small_df(
        spark, INTERVALS, "span BIGINT, since BIGINT, until BIGINT"
    )
    joined_df = IntervalIndex.of(
        create_small_df(spark, INTERVALS, INTERVAL_SCHEMA)
    ).overlapping(spans_df, "since", "until")
    assert collect_rows(joined_df, "span", "label") == [
        (span, label)
        for (span, span_start, span_end), (label, start, end) in product(
            INTERVALS, INTERVALS
        )
        if max(span_start, start) < min(span_end or MAX_TS_NS, end or MAX_TS_NS)
    ]


def test_trim_overlaps_preserves_coverage_without_duplicates(spark, any_size, instants):
    bounded_intervals = [
        interval
        for interval in INTERVALS
        if interval[2] and interval[2] - interval[1] < 4000
    ]
    covered_df = join_intervals(
        instants,
        trim_overlaps(create_small_df(spark, bounded_intervals, INTERVAL_SCHEMA)),
    )
    assert collect_rows(covered_df, "ts_ns") == [
        (ts,)
        for ts in BOUNDARIES
        if any(start <= ts < end for _, start, end in bounded_intervals)
    ]


def test_disjoint_timeline_prefers_interval_with_latest_start(spark, instants):
    def get_expected_label(ts_ns: int) -> int | None:
        candidates = [
            (start, label)
            for label, start, end in INTERVALS
            if start <= ts_ns < (end or MAX_TS_NS)
        ]
        return max(candidates, default=(0, None))[1]

    joined_df = join_intervals(
        instants,
        build_disjoint_timeline(
            create_small_df(spark, INTERVALS, INTERVAL_SCHEMA), ["label"]
        ),
    )
    assert collect_rows(joined_df, "ts_ns", "label") == [
        (ts_ns, get_expected_label(ts_ns)) for ts_ns in BOUNDARIES
    ]


def test_join_nearby_tolerance_is_inclusive(instants, any_size):
    pairs_df = join_nearby(instants, instants.toDF("event_ns"), "event_ns", 1000)
    assert collect_rows(pairs_df, "ts_ns", "event_ns") == [
        (a, b) for a, b in product(BOUNDARIES, BOUNDARIES) if abs(a - b) <= 1000
    ]


def test_join_windows_matches_on_key_for_any_window_length(spark, any_size):
    timestamps = [-5, 0, T - 10**15, T, T + 1, T + 10**6, T + 10**12]
    bounds = [(MIN_TS_NS, MAX_TS_NS), *product(timestamps, timestamps)]
    df = create_small_df(spark, product("ab", timestamps), "key STRING, ts_ns BIGINT")
    windows_df = create_small_df(
        spark,
        [("a", *pair) for pair in bounds],
        "key STRING, first_ns BIGINT, last_ns BIGINT",
    )
    assert collect_rows(
        join_windows(df, windows_df, ["key"]), "key", "ts_ns", "first_ns", "last_ns"
    ) == sort_rows(
        ("a", ts_ns, first, last)
        for ts_ns, (first, last) in product(timestamps, bounds)
        if first <= ts_ns <= last
    )


def test_split_into_chunks_emits_no_empty_chunk_for_exact_multiple(spark):
    intervals_df = create_small_df(
        spark, [(1, 0, 200), (2, 5, 106), (3, 9, 9), (4, 0, None)], INTERVAL_SCHEMA
    )
    chunks_df = split_into_chunks(intervals_df, 100)
    assert collect_rows(chunks_df) == [
        (1, 0, 100, 0),
        (1, 100, 200, 1),
        (2, 5, 105, 0),
        (2, 105, 106, 1),
    ]


def test_interval_index_buckets_stay_small_with_many_changes(spark):
    changes_df = spark.range(50_000).selectExpr("id * 1000 AS ts_ns", "id AS state")
    index = IntervalIndex.between_changes(changes_df)
    assert (
        max(
            n_intervals
            for _, n_intervals in index.listed.groupBy("_cell").count().collect()
        )
        <= 10
    )
    joined_df = index.holding(spark.range(0, 50_000_000, 9_999).toDF("ts_ns"))
    assert collect_rows(joined_df, "ts_ns", "state") == [
        (ts_ns, ts_ns // 1000) for ts_ns in range(0, 50_000_000, 9_999)
    ]
