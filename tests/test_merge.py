"""Tests for merging state signals with sampled signals."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import signalloom as sl
from signalloom.functions.instants import DAY
from signalloom.operators.reshape import FEW_COLUMNS
from signalloom.operators.states import StateLog
from tests.building import (
    LARGE_SCALE_CONF,
    T,
    make_archive,
    signal_row,
    collect_rows,
    settings,
)

STATES = {
    "number": sl.Signal("R.1:NUMBER", "long"),
    "mode": sl.Signal("R.1:MODE", "string"),
}
SAMPLED = {"x": sl.Signal("D.1:X"), "y": sl.Signal("D.1:Y")}


@pytest.fixture(scope="module")
def archive(spark):
    return make_archive(
        spark,
        signals_long=[signal_row("R.1:NUMBER", T - 400 * DAY, 2**53 + 1)],
        signals_string=[
            signal_row("R.1:MODE", T + offset, mode)
            for offset, mode in [(10, "A"), (20, "B"), (32, "C")]
        ],
        signals_scalar=[
            *(
                signal_row("D.1:X", T + offset, value)
                for offset, value in [(5, 0.0), (15, 1.0), (20, 2.0), (30, 3.0)]
            ),
            *(
                signal_row("D.1:Y", T + offset, value)
                for offset, value in [(20, 4.0), (29, 8.0)]
            ),
        ],
        signal_catalog=[
            (signal.name, "CTRL", signal.value_type, None, None)
            for signal in (STATES | SAMPLED).values()
        ],
        runs=[(1, T + 10, T + 31), (2, T + 31, None)],
    )


def test_merge_aligns_on_timestamp_and_forward_fills_only_states(archive, any_size):
    assert collect_rows(sl.merge_window(archive, STATES, SAMPLED, T, T + 30)) == [
        (T + 5, 2**53 + 1, None, 0.0, None, False),
        (T + 10, 2**53 + 1, "A", None, None, True),
        (T + 15, 2**53 + 1, "A", 1.0, None, False),
        (T + 20, 2**53 + 1, "B", 2.0, 4.0, True),
        (T + 29, 2**53 + 1, "B", None, 8.0, False),
        (T + 30, 2**53 + 1, "B", 3.0, None, False),
    ]


def test_chunked_merge_matches_full_merge_by_pattern(archive):
    first_chunk_df = sl.merge_window(
        archive, STATES, SAMPLED, T, T + 15, end_included=False
    )
    second_chunk_df = sl.merge_window(archive, STATES, SAMPLED, T + 15, T + 40)
    full_df = sl.merge_window(archive, "R.%", ["D.%"], T, T + 40)
    columns = ["ts_ns", "R.1:NUMBER", "R.1:MODE", "D.1:X", "D.1:Y", "event_flag"]
    assert collect_rows(first_chunk_df.union(second_chunk_df)) == collect_rows(
        full_df, *columns
    )


def test_bin_mean_timestamped_after_run_end_uses_last_state_of_run(archive, any_size):
    merged_df = sl.merge_runs(archive, None, STATES, SAMPLED, bin_width=10)
    assert collect_rows(merged_df, "run_no", "ts_ns", "mode", "x", "y") == [
        (1, T + 10, "A", None, None),
        (1, T + 15, "A", 1.0, None),
        (1, T + 20, "B", None, None),
        (1, T + 25, "B", 2.0, 6.0),
        (1, T + 35, "B", 3.0, None),
    ]


def test_large_state_log_with_few_changes_is_broadcast(spark):
    mode_rows = [
        signal_row("R.1:MODE", T + 1000 * step, "A" if step < 500 else "B")
        for step in range(1000)
    ]
    archive = make_archive(
        spark,
        signals_string=mode_rows,
        signals_scalar=[signal_row("D.1:X", T + 500_001, 1.0)],
    )
    states = {"mode": STATES["mode"]}
    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.autoBroadcastJoinThreshold": "2k"}
    ):
        assert StateLog.of(archive, states).periods is not None
        merged_df = sl.merge_window(archive, states, SAMPLED, T, T + DAY)
        assert collect_rows(merged_df, "ts_ns", "mode", "event_flag") == sorted(
            [
                *((ts_ns, mode, True) for ts_ns, _, _, mode, _ in mode_rows),
                (T + 500_001, "B", False),
            ]
        )


def test_wide_state_merge_matches_narrow_merge(archive, any_size):
    empty_states = {
        f"silent{i}": sl.Signal(str(i), "string") for i in range(FEW_COLUMNS)
    }
    narrow_df, wide_df = (
        sl.merge_window(archive, states, SAMPLED, T, T + 40)
        for states in (STATES, STATES | empty_states)
    )
    assert collect_rows(wide_df, *narrow_df.columns) == collect_rows(narrow_df)


def test_last_run_merge_treats_signal_matching_both_pattern_lists_as_state(archive):
    merged_df = sl.merge_runs(
        archive, "last", sl.Matching(["R.%"], ["string"], "CTRL"), ["%:MODE", "%:Y"]
    )
    assert merged_df.columns == ["run_no", "ts_ns", "R.1:MODE", "D.1:Y", "event_flag"]
    assert collect_rows(merged_df) == [
        (1, T + 10, "A", None, True),
        (1, T + 20, "B", 4.0, True),
        (1, T + 29, "B", 8.0, False),
    ]


def test_unmatched_patterns_add_no_columns_to_run_merge(archive):
    assert collect_rows(sl.merge_runs(archive, 1, "NOTHING", "%:Y")) == [
        (1, T + 20, 4.0, False),
        (1, T + 29, 8.0, False),
    ]
    assert collect_rows(sl.merge_runs(archive, 1, "%:MODE", "NOTHING")) == [
        (1, T + 10, "A", True),
        (1, T + 20, "B", True),
    ]


def test_forward_fill_of_hundreds_of_states_matches_pandas(spark, any_size):
    rng = np.random.default_rng(3)
    names = [f"S{i:03}" for i in range(500)]
    changes_pdf = pd.DataFrame(
        {
            "name": rng.choice(names, 900),
            "ts_ns": T + 1000 * rng.integers(-50, 400, 900),
        }
    )
    changes_pdf = changes_pdf.drop_duplicates().assign(
        reading=lambda pdf: rng.random(len(pdf))
    )
    archive = make_archive(
        spark,
        signals_scalar=[
            signal_row(*row) for row in changes_pdf.itertuples(index=False)
        ],
    )

    merged_df = sl.merge_window(
        archive, {name: sl.Signal(name) for name in names}, SAMPLED, T
    )
    expected_pdf = (
        changes_pdf.pivot(index="ts_ns", columns="name", values="reading")
        .reindex(columns=names)
        .ffill()
        .loc[T:]
    )
    np.testing.assert_array_equal(
        merged_df.toArrow().to_pandas().sort_values("ts_ns")[names], expected_pdf
    )


def test_merge_window_rejects_invalid_arguments(archive):
    with pytest.raises(ValueError, match="not before"):
        sl.merge_window(archive, STATES, SAMPLED, T, T)
    with pytest.raises(ValueError, match="at least one state"):
        sl.merge_window(archive, "NOTHING", SAMPLED)
    with pytest.raises(ValueError, match="twice"):
        sl.merge_window(archive, STATES, {"MODE": SAMPLED["x"]})
    with pytest.raises(TypeError, match="text signals"):
        sl.merge_window(archive, SAMPLED, STATES, bin_width="5s")
