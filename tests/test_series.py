"""Tests that order-dependent operators match a sequential reference regardless of slice boundaries."""

from __future__ import annotations

import random
import statistics
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from signalloom.operators.ranking import number_rows
from signalloom.operators.rolling import compute_rolling_statistics
from signalloom.operators.series import (
    Series,
    backward_fill_scan,
    forward_fill_scan,
    next_value_scan,
    previous,
    cumulative_scan,
)
from signalloom.operators.states import run_length_encode
from signalloom.operators.statistics import exact_median, sigma_clip
from signalloom.session import create_small_df
from tests.brute_force import reference_sigma_clip
from tests.building import (
    LARGE_SCALE_CONF,
    T,
    sort_rows,
    log,
    signal_row,
    collect_rows,
    settings,
)

SCHEMA = "key STRING, ts_ns BIGINT, value BIGINT"


def generate_random_rows(values: list[int | None], seed: int = 0) -> list[tuple]:
    """Generate sorted rows for two long and two short series, constant at ``values[0]`` in the middle of the time range."""
    rng = random.Random(seed)
    return [
        (key, T + offset, values[0] if 20_000 < offset < 70_000 else rng.choice(values))
        for key, length in {"a": 300, "b": 120, "c": 4, "d": 1}.items()
        for offset in sorted(rng.sample(range(100_000), length))
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(series) for _, series in groupby(rows, key=lambda row: row[0])]


@pytest.mark.parametrize("tasks", [None, 2, 16])
def test_scans_match_sequential_reference_for_any_slice_count(spark, tasks):
    rows = generate_random_rows([None, None, 1, 2, 3])
    expected = []
    for series in group_by_key(rows):
        for index, (key, ts_ns, value) in enumerate(series):
            preceding = [row[1:] for row in series[:index] if row[2] is not None]
            following = [row[1:] for row in series[index + 1 :] if row[2] is not None]
            prev_sample = preceding[-1] if preceding else None
            next_sample = following[0] if following else None
            running_total = (
                sum(reading for _, reading in preceding) + (value or 0) or None
            )
            following_max = max((reading for _, reading in following), default=None)
            ffill_value = value or (prev_sample and prev_sample[1])
            bfill_value = value or (next_sample and next_sample[1])
            expected.append(
                (
                    key,
                    ts_ns,
                    value,
                    ffill_value,
                    bfill_value,
                    prev_sample,
                    next_sample,
                    running_total,
                    following_max,
                )
            )

    with settings(
        spark,
        (
            {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": str(tasks)}
            if tasks
            else {}
        ),
    ):
        series = Series.of(create_small_df(spark, rows, SCHEMA), ["key"])
        scanned = series.scan(
            held=forward_fill_scan("value"),
            ahead=backward_fill_scan("value"),
            last=previous("value", stamp=True),
            first=next_value_scan("value", stamp=True),
            total=cumulative_scan("sum", "value"),
            highest=cumulative_scan("max", "value", backward=True, inclusive=False),
        )
        assert series.is_sliced == bool(tasks)
        assert collect_rows(scanned.table()) == expected


@pytest.mark.parametrize("copies", [0, 500])
def test_only_first_logged_reading_propagates_across_slices(spark, as_if_huge, copies):
    rows = [
        signal_row("A", T + 1000 * step, step + delay / 2, at=delay)
        for step in range(100)
        for delay in (1, 0)
    ]
    series = Series.of_samples(log(spark, rows + rows[:1] * copies))
    lag_lead_df = series.scan(
        before=previous("reading"), after=next_value_scan("reading")
    ).table()
    assert series.load.has_hot_position == bool(copies)
    assert collect_rows(lag_lead_df, "reading", "before", "after") == [
        (step, step - 1 if step > 0 else None, step + 1 if step < 99 else None)
        for step in range(100)
    ]


def test_cumulative_scan_rejects_unsupported_aggregation():
    with pytest.raises(ValueError, match="fold"):
        cumulative_scan("median", "value")


def test_run_length_encoding_spans_slice_boundaries(spark, any_size):
    rows = generate_random_rows([1, 1, 1, 2])
    expected = []
    for series in group_by_key(rows):
        groups = [list(group) for _, group in groupby(series, key=lambda row: row[2])]
        for preceding, group, following in zip(
            [None, *groups], groups, [*groups[1:], None]
        ):
            key, first_ns, value = group[0]
            expected.append(
                (
                    key,
                    first_ns,
                    group[-1][1],
                    len(group),
                    preceding and preceding[0][2],
                    following and following[0][1],
                )
            )
    actual_df = run_length_encode(
        Series.of(create_small_df(spark, rows, SCHEMA), ["key"]), "value"
    )
    assert (
        collect_rows(
            actual_df, "key", "first_ns", "last_ns", "n_rows", "previous", "next_ns"
        )
        == expected
    )


def test_exact_median_returns_lower_median(spark, any_size):
    rows = generate_random_rows([2**60 + step * 300 for step in range(200)])
    expected = [
        (series[0][0], statistics.median_low(row[2] for row in series))
        for series in group_by_key(rows)
    ]
    assert (
        collect_rows(
            exact_median(create_small_df(spark, rows, SCHEMA), ["key"], "value")
        )
        == expected
    )


def test_sigma_clip_runs_up_to_five_passes_with_or_without_slicing(spark, any_size):
    noise = np.random.default_rng(4).uniform(9, 11, 400)
    outliers = 100.0 ** np.arange(1, 8)
    signals = {
        "CAPPED": np.r_[noise, outliers],
        "FLAT": np.full(300, 0.1),
        "SHORT": np.r_[noise[:20], outliers[:2]],
    }
    rows = [
        signal_row(name, T + 1000 * step, value)
        for name in signals
        for step, value in enumerate(signals[name])
    ]
    expected = []
    for name, values in signals.items():
        inliers, n_passes = reference_sigma_clip(values, 3, 5)
        expected.append(
            (
                name,
                len(values),
                len(inliers),
                n_passes,
                pytest.approx(inliers.mean()),
                pytest.approx(inliers.std()),
            )
        )
    assert [row[3] for row in expected] == [5, 0, 2]
    assert (
        collect_rows(
            sigma_clip(Series.of_samples(log(spark, rows)), 3, 5).drop("system_name")
        )
        == expected
    )


def test_rolling_window_can_span_most_of_series(spark, any_size):
    window_ns = 60_000
    samples = [(T + step * 500, float(step * 37 % 101)) for step in range(200)]
    expected = []
    for ts_ns, _ in samples:
        values = [
            value
            for sample_ns, value in samples
            if ts_ns - window_ns < sample_ns <= ts_ns
        ]
        expected.append(
            (ts_ns, len(values), sum(values) / len(values), min(values), max(values))
        )
    actual_df = compute_rolling_statistics(
        log(spark, [signal_row("A", *sample) for sample in samples]), window_ns
    )
    assert collect_rows(actual_df.drop("system_name", "variable_name")) == expected


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            spark.range(500).select((col("id") * 7 % 500).alias("value")),
            ["value"],
            "number",
        )
        assert collect_rows(numbered_df) == sort_rows(
            (value, value + 1) for value in range(500)
        )
