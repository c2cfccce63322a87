"""Tests for filling and interpolating missing values."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from signalloom.operators import fill
from signalloom.operators.series import Series
from signalloom.session import create_small_df
from tests.building import INF, NAN, T, log, signal_row, collect_rows


def make_series(spark, values: dict, data_type: str = "DOUBLE") -> Series:
    rows = [(T + offset, value) for offset, value in values.items()]
    return Series.of(create_small_df(spark, rows, f"ts_ns BIGINT, `A.x:V` {data_type}"))


def collect_values(series: Series) -> list:
    return [row["A.x:V"] for row in sorted(series.table().collect())]


def test_fill_treats_nan_as_missing_and_is_idempotent(spark):
    series = make_series(spark, {0: None, 1: 1.0, 2: NAN, 3: None, 4: 2.0, 5: None})
    filled = fill.forward_fill(series, ["A.x:V"])
    assert (
        collect_values(filled)
        == collect_values(fill.forward_fill(filled, ["A.x:V"]))
        == [None, 1, 1, 1, 2, 2]
    )
    assert collect_values(fill.backward_fill(series, ["A.x:V"])) == [
        1,
        1,
        2,
        2,
        2,
        None,
    ]


def test_interpolate_has_nanosecond_precision_and_does_not_extrapolate(spark):
    series = make_series(
        spark, {0: None, 10: 1.0, 11: NAN, 13: None, 14: 3.0, 25: None}
    )
    assert collect_values(fill.interpolate(series, ["A.x:V"])) == [
        None,
        1,
        1.5,
        2.5,
        3,
        None,
    ]


def test_interpolate_is_linear_across_all_null_slices(spark, as_if_huge):
    series = make_series(
        spark,
        {step * 1000: float(step) if step in (0, 128) else None for step in range(129)},
    )
    assert series.is_sliced
    assert collect_values(fill.interpolate(series, ["A.x:V"])) == list(range(129))


def test_interpolate_handles_many_columns(spark, as_if_huge):
    value_cols = {
        f"v{i}": when(col("id") % 64 == 0, col("id") * float(i)) for i in range(30)
    }
    series = Series.of(
        spark.range(65).withColumns({"ts_ns": T + col("id") * 1000, **value_cols})
    )
    filled_df = fill.interpolate(series, value_cols).table()
    assert collect_rows(filled_df, *value_cols) == [
        tuple(step * i for i in range(30)) for step in range(65)
    ]


def test_interpolate_fills_vector_elements_with_two_finite_neighbours(spark):
    series = make_series(
        spark, {0: [1.0, 2.0, INF, 5.0], 1: None, 2: [3.0, 6.0, 1.0]}, "ARRAY<DOUBLE>"
    )
    assert collect_values(fill.interpolate(series, ["A.x:V"]))[1] == [2, 4, None, None]


def test_interpolate_rejects_string_columns(spark):
    with pytest.raises(TypeError, match="string"):
        fill.interpolate(make_series(spark, {0: "ON"}, "STRING"), ["A.x:V"])


def test_fill_nearest_prefers_earlier_on_tie_and_respects_tolerance(spark):
    series = make_series(spark, {0: 1.0, 5: None, 6: None, 10: 2.0, 15: None, 16: None})
    results = collect_values(fill.fill_nearest(series, "A.x:V", 5))
    assert [nearest and nearest.value for nearest in results] == [1, 1, 2, 2, 2, None]


def test_interpolate_to_shared_timestamps_is_scoped_per_system(spark):
    rows = [
        signal_row("A", T, 0.0),
        signal_row("A", T + 4, 8.0),
        signal_row("B", T + 1, 5.0),
    ]
    rows.append(signal_row("B", T + 2, 1.0, system="INJ"))
    interpolated_df = fill.interpolate_to_shared_timestamps(log(spark, rows)).where(
        "is_interpolated"
    )
    assert collect_rows(interpolated_df, "variable_name", "ts_ns", "reading") == [
        ("A", T + 1, 2.0)
    ]


def test_union_forward_fill_merges_rows_with_same_timestamp(spark):
    first_df = create_small_df(spark, [(1, 1.0), (3, 3.0)], "ts_ns BIGINT, x DOUBLE")
    second_df = create_small_df(
        spark, [(2, None, "a"), (3, 9.0, "")], "ts_ns BIGINT, x DOUBLE, y STRING"
    )
    filled_df = fill.union_forward_fill([first_df, second_df], ["x", "y"])
    assert collect_rows(filled_df) == [(1, 1.0, None), (2, 1.0, "a"), (3, 3.0, "")]


def test_latest_readings_as_of_returns_valid_reading_regardless_of_age(spark):
    rows = [
        signal_row("A", 5, 2.0, at=9),
        signal_row("A", 5, 1.0, at=8),
        signal_row("A", T, NAN),
        signal_row("B", T + 1, 4.0),
    ]
    latest_df = fill.latest_readings_as_of(log(spark, rows), T)
    assert collect_rows(latest_df, "variable_name", "last_ns", "reading") == [
        ("A", 5, 1.0),
        ("B", None, None),
    ]
