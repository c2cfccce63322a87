"""Tests for random, approximate and sequential jobs, checked against brute-force results or error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from signalloom.functions.instants import DAY
from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.jobs import JOBS
from signalloom.plain_sql import get_sql_path
from tests.brute_force import apply_deadband, reference_sigma_clip
from tests.building import sort_rows, collect_rows
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def archive_dir(request) -> str:
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


def run_sql_by_signal(
    query: str, archive_dir: str
) -> dict[tuple[str, str], pd.DataFrame]:
    return dict(
        iter(
            run_sql(query, archive_dir)
            .to_pandas()
            .sort_values("ts_ns")
            .groupby(list(SIGNAL_KEYS))
        )
    )


def count_raw_rows(table) -> Counter:
    pdf = table.to_pandas()
    return Counter(
        zip(
            pdf["system_name"],
            pdf["variable_name"],
            pdf["ts_ns"],
            map(repr, pdf["reading"]),
        )
    )


def assert_ten_percent_sampled(sampled: list, population: list) -> None:
    """Assert a sampling rate of about 10% for each value that occurs at least 1,000 times in the population."""
    sampled, frequent_counts = Counter(sampled), {
        value: n for value, n in Counter(population).items() if n >= 1000
    }
    assert frequent_counts and all(
        abs(sampled[value] - n / 10) <= 2 * n**0.5
        for value, n in frequent_counts.items()
    )


def test_random_decimation_samples_ten_percent_per_signal_and_day(spark, sample_dir):
    input_counts = count_raw_rows(run_sql("SELECT * FROM signals_scalar", sample_dir))
    sampled_counts = count_raw_rows(
        JOBS["decimate_random"](spark, sample_dir).toArrow()
    )
    assert sampled_counts <= input_counts
    for key_fn in (lambda row: None, lambda row: row[:2], lambda row: row[2] // DAY):
        assert_ten_percent_sampled(
            list(map(key_fn, sampled_counts.elements())),
            list(map(key_fn, input_counts.elements())),
        )


def test_repeatable_decimation_keeps_all_rows_for_ten_percent_of_timestamps(
    spark, sample_dir
):
    input_counts = count_raw_rows(run_sql("SELECT * FROM signals_scalar", sample_dir))
    sampled_counts = count_raw_rows(
        JOBS["decimate_repeatable"](spark, sample_dir).toArrow()
    )
    sampled_timestamps = {row[2] for row in sampled_counts}
    assert sampled_counts == Counter(
        {row: n for row, n in input_counts.items() if row[2] in sampled_timestamps}
    )
    assert_ten_percent_sampled(
        *(
            [key[:2] for key in {row[:3] for row in rows}]
            for rows in (sampled_counts, input_counts)
        )
    )


def test_decimated_means_are_within_sampling_error(spark, archive_dir):
    signals = run_sql_by_signal(
        "SELECT * FROM signals_scalar WHERE isfinite(reading)", archive_dir
    )
    estimates = JOBS["decimated_means"](spark, archive_dir).collect()
    assert {row[:2] for row in estimates} == {
        signal for signal, pdf in signals.items() if len(pdf) >= 200
    }
    for row in estimates:
        values = signals[row[:2]]["reading"].to_numpy()
        assert row.n_readings == len(values)
        assert abs(row.n_sampled - len(values) / 10) <= 2 * len(values) ** 0.5
        assert (
            abs(row.est_mean - values.mean())
            <= 18 * values.std() / len(values) ** 0.5 + 1e-9
        )


def test_approx_quantiles_are_input_values_within_rank_error(spark, archive_dir):
    signals = run_sql_by_signal(
        "SELECT * FROM signals_scalar WHERE isfinite(reading)", archive_dir
    )
    estimates = JOBS["approx_signal_quantiles"](spark, archive_dir).collect()
    assert {row[:2]: row.n_readings for row in estimates} == {
        signal: len(pdf) for signal, pdf in signals.items()
    }
    for row in estimates:
        values = np.sort(signals[row[:2]]["reading"])
        for quantile, estimate in {0.01: row.p01, 0.5: row.p50, 0.99: row.p99}.items():
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )


def test_approx_frame_sizes_are_within_five_percent(spark, archive_dir):
    query = get_sql_path(JOBS["approx_frame_sizes"], "exact_frame_sizes").read_text()
    exact_rows = sorted(
        run_sql(query, archive_dir).to_pandas().itertuples(index=False, name=None)
    )
    assert collect_rows(JOBS["approx_frame_sizes"](spark, archive_dir)) == [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in exact_rows
    ]


def test_deadband_compression_matches_sequential_reference(spark, archive_dir):
    assert collect_rows(JOBS["deadband_compression"](spark, archive_dir)) == sort_rows(
        (*signal, pdf["ts_ns"].iat[index], pdf["reading"].iat[index], n_covered)
        for signal, pdf in run_sql_by_signal(
            "SELECT * FROM scalar_samples", archive_dir
        ).items()
        for index, n_covered in apply_deadband(pdf["reading"].to_numpy(), 0.01)
    )


def test_spectrum_peaks_match_direct_dft(spark, archive_dir):
    expected = []
    for row in run_sql(
        "FROM vector_samples WHERE variable_name LIKE '%:WAVEFORM'", archive_dir
    ).to_pylist():
        waveform = np.array(row.pop("reading"), float)
        is_finite, n = np.isfinite(waveform), len(waveform)
        if len(set(waveform[is_finite])) > 1:
            demeaned = np.where(is_finite, waveform - waveform[is_finite].mean(), 0)
            freq_bins = np.arange(1, n // 2 + 1)
            coefficients = np.polyval(
                demeaned[::-1], np.exp(-2j * np.pi * freq_bins / n)
            )
            amplitudes = np.abs(coefficients) * np.where(2 * freq_bins == n, 1, 2) / n
            peak_bin = freq_bins[amplitudes >= 0.999999 * amplitudes.max()][0]
            dc_level, peak_amplitude = (
                pytest.approx(value)
                for value in (waveform[is_finite].mean(), amplitudes[peak_bin - 1])
            )
            expected.append(
                (*row.values(), n, dc_level, peak_bin, peak_bin / n, peak_amplitude)
            )
    assert expected and collect_rows(
        JOBS["waveform_spectrum_peak"](spark, archive_dir)
    ) == sorted(expected)


def test_sigma_clipped_baseline_matches_in_memory_reference(spark, archive_dir):
    expected = []
    for signal, pdf in run_sql_by_signal(
        "SELECT * FROM scalar_samples", archive_dir
    ).items():
        inliers, n_passes = reference_sigma_clip(pdf["reading"].to_numpy(), 3.000001, 5)
        moments = [
            pytest.approx(moment, abs=1e-9)
            for moment in (inliers.mean(), inliers.std())
        ]
        expected.append((*signal, len(pdf), len(inliers), n_passes, *moments))
    assert collect_rows(JOBS["sigma_clipped_baseline"](spark, archive_dir)) == expected


def test_wide_table_columns_match_signal_samples(spark, archive_dir):
    catalog = run_sql(
        "FROM signal_catalog WHERE variable_name SIMILAR TO '(RING[.]|RUN:|INJ[.]).*'",
        archive_dir,
    )
    entries = sorted(catalog.to_pandas().itertuples(index=False))
    table = JOBS["extract_wide_by_pattern"](spark, archive_dir).toArrow()
    assert len(table["ts_ns"].unique()) == len(table)
    for column, entry in zip(table.column_names[2:], entries, strict=True):
        assert column in (
            entry.variable_name,
            f"{entry.variable_name}@{entry.system_name}",
        )
        query = f"""SELECT ts_ns, reading AS "{column}" FROM {entry.value_type}_samples
            WHERE (system_name, variable_name) = ('{entry.system_name}', '{entry.variable_name}')"""
        assert_same_rows(
            table.select(["ts_ns", column]).drop_null(), run_sql(query, archive_dir)
        )
