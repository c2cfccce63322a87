"""Tests for timestamp, name pattern and vector functions."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, explode, unix_micros, when

from signalloom.functions.instants import (
    MIN_TS_NS,
    MAX_TS_NS,
    SECOND,
    TimeWindow,
    bin_centre,
    bin_index,
    duration_ns,
    parse_instant,
    to_ns,
    utc_date,
    utc_timestamp,
)
from signalloom.functions.names import (
    join_name_parts,
    extract_device,
    exactly,
    extract_field,
    matches,
    matches_any,
)
from signalloom.functions.vectors import all_finite, finite_sum
from signalloom.operators.matching import match_patterns
from signalloom.session import create_small_df
from tests.building import INF, NAN, T, sort_rows, collect_rows, settings

NAMES = [
    "",
    "A",
    "A_B",
    "AxB",
    "A%B",
    "a_b",
    "A_B ",
    "A\\B",
    "A\nB",
    "A😀B",
    "AB",
    "A.LONG.DEVICE.NAME:B",
]
PATTERNS = [
    "",
    "%",
    "_",
    "A_B",
    r"A\_B",
    r"A\%B",
    r"A\\B",
    r"\A%",
    "A%B",
    "%x%",
    "A%A",
    "%.DEVICE.NAM_:%",
    "%B\\",
]


def like(text: str, pattern: str) -> bool:
    """Match a LIKE pattern character by character, as a reference implementation."""
    if not pattern:
        return not text
    if pattern[0] == "%":
        return any(like(text[offset:], pattern[1:]) for offset in range(len(text) + 1))
    if pattern[0] == "\\" and len(pattern) > 1:
        return text[:1] == pattern[1] and like(text[1:], pattern[2:])
    return bool(text) and pattern[0] in ("_", text[0]) and like(text[1:], pattern[1:])


@pytest.mark.parametrize(
    "instant",
    [
        T,
        np.int64(T),
        str(T),
        "2025-03-01 00:00:00.000417331",
        "2025-03-01T01:00:00.000417331+01:00",
        pd.Timestamp(T),
        pd.Timestamp(T, tz="UTC").tz_convert("Asia/Tokyo"),
        np.datetime64(T, "ns"),
    ],
)
def test_to_ns_preserves_nanoseconds_for_all_input_formats(instant):
    assert to_ns(instant) == T


@pytest.mark.parametrize("instant", [None, True, 1.5, "", "yesterday-ish"])
def test_to_ns_rejects_invalid_input(instant):
    with pytest.raises((TypeError, ValueError)):
        to_ns(instant)


def test_durations_must_be_positive():
    assert (
        duration_ns("5s")
        == duration_ns(dt.timedelta(seconds=5))
        == duration_ns(5 * SECOND)
        == 5 * SECOND
    )
    with pytest.raises(ValueError, match="positive"):
        duration_ns("0s")


def test_time_window_compares_bounds_after_parsing():
    assert TimeWindow.between("9", "10") == TimeWindow(9, 10)
    with pytest.raises(ValueError, match="not before"):
        TimeWindow.between(T, "2025-03-01 00:00:00.000417331")


def test_parse_instant_returns_exact_value_or_null(spark):
    expected = {
        "0042": 42,
        str(MAX_TS_NS): MAX_TS_NS,
        str(MAX_TS_NS + 1): None,
        "2025-03-01 00:00:00.000417331": T,
        "2025-02-28T23:30:00.000417331-00:30": T,
        "1969-12-31 23:59:59.5Z": -SECOND // 2,
        "2262-04-11 23:47:16.854775807": MAX_TS_NS,
        "2262-04-11 23:47:16.854775808": None,
        "1677-09-21 00:12:43.145224192": MIN_TS_NS,
    }
    invalid_inputs = [
        "",
        "-1",
        "1\n",
        " 1",
        "١٢",
        "2025-03-01",
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        None,
    ]
    expected |= dict.fromkeys(invalid_inputs)
    input_df = create_small_df(spark, [[text] for text in expected], "text STRING")
    assert (
        dict(input_df.select("text", parse_instant(col("text"))).collect()) == expected
    )


def test_bins_are_exact_and_round_down_on_both_sides_of_origin(spark):
    ts, width = col("ts_ns"), 5 * SECOND
    timestamps_df = create_small_df(
        spark, [[T - 1], [T], [T + width - 1], [T + width]], "ts_ns BIGINT"
    )
    assert collect_rows(
        timestamps_df.select(bin_index(ts, width, T), bin_centre(ts, width, T))
    ) == [
        (-1, T - width // 2),
        (0, T + width // 2),
        (0, T + width // 2),
        (1, T + width * 3 // 2),
    ]


def test_utc_conversions_ignore_session_time_zone(spark):
    ts = col("ts_ns")
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        timestamps_df = create_small_df(spark, [[-1], [T]], "ts_ns BIGINT")
        actual = collect_rows(
            timestamps_df.select(unix_micros(utc_timestamp(ts)), utc_date(ts))
        )
    assert actual == [(-1, dt.date(1969, 12, 31)), (T // 1000, dt.date(2025, 3, 1))]


def test_literal_and_column_patterns_give_same_matches(spark):
    expected = sort_rows(
        (name, pattern)
        for name, pattern in product(NAMES, PATTERNS)
        if like(name, pattern)
    )
    pairs_df = create_small_df(
        spark, product(NAMES, PATTERNS), "name STRING, pattern STRING"
    )
    assert (
        collect_rows(pairs_df.where(matches(col("name"), col("pattern")))) == expected
    )

    matched_patterns = array(
        *(when(matches_any(col("name"), [pattern]), pattern) for pattern in PATTERNS)
    )
    assert (
        collect_rows(
            pairs_df.select("name")
            .distinct()
            .select("name", explode(matched_patterns))
            .dropna()
        )
        == expected
    )


def test_match_patterns_agrees_with_brute_force(spark, any_size):
    names_df = create_small_df(
        spark, [[name] for name in NAMES * 2], "variable_name STRING"
    )
    patterns_df = create_small_df(
        spark, [[pattern] for pattern in PATTERNS * 2], "pattern STRING"
    )
    expected = sort_rows(
        (pattern, name)
        for pattern, name in product(PATTERNS, NAMES)
        if like(name, pattern)
    )
    assert collect_rows(match_patterns(patterns_df, names_df)) == expected


def test_escaped_pattern_matches_only_literal_name():
    assert all(
        like(other, exactly(name)) == (other == name)
        for name, other in product(NAMES, NAMES)
    )


def test_names_split_on_last_colon(spark):
    names_df = create_small_df(
        spark, [["a:b:c"], [":x"], ["é:"], ["plain"]], "name STRING"
    )
    name_col = col("name")
    assert collect_rows(
        names_df.select(extract_device(name_col), extract_field(name_col))
    ) == [(None, None), ("", "x"), ("a:b", "c"), ("é", "")]


def test_join_name_parts_returns_null_if_any_part_is_null(spark):
    parts_df = create_small_df(
        spark, [("a", "b"), ("a", None), ("", "")], "x STRING, y STRING"
    )
    assert collect_rows(parts_df.select(join_name_parts(col("x"), col("y")))) == [
        (None,),
        (":",),
        ("a:b",),
    ]


def test_finite_sum_skips_non_finite_elements(spark):
    vectors_df = create_small_df(
        spark, [[[1.0, None, NAN, 2.0]], [[INF]], [[4.0]]], "v ARRAY<DOUBLE>"
    )
    result_df = vectors_df.select(finite_sum(col("v")), all_finite(col("v")))
    assert collect_rows(result_df) == [(None, False), (3.0, False), (4.0, True)]
