"""Tests for signal, group and run lookups and row extraction."""

from __future__ import annotations

import pandas as pd
import pytest

import signalloom as sl
from signalloom.functions.instants import DAY, HOUR
from signalloom.jobs import JOBS
from signalloom.operators.reshape import FEW_COLUMNS
from signalloom.plans.extraction.requests import serve_requests
from signalloom.sources.archive import SCHEMAS
from tests.building import NAN, T, make_archive, signal_row, collect_rows, write_archive


@pytest.fixture(scope="module")
def archive(spark):
    return make_archive(
        spark,
        signals_scalar=[
            signal_row("D.1:V", T - 40 * DAY, 0.5),
            signal_row("D.1:V", T, 1.0),
            signal_row("D.1:V", T, 1.0),
            signal_row("D.1:V", T + 10, None, at=1),
            signal_row("D.1:V", T + 10, 2.0, at=2),
            signal_row("D.1:V", T + 10, 9.0, at=3),
            signal_row("D.1:V", T + 5, 7.0, system="TEST"),
            signal_row("UNLISTED:V", T + 11, 3.0),
        ],
        signals_long=[signal_row("D.1:N", T, 2**53 + 1)],
        signals_string=[signal_row("D.1:S", T + 10, "")],
        signals_vector=[
            signal_row("D.1:W", T + 1, [1.0, 2.0]),
            signal_row("D.1:W", T + 2, []),
        ],
        entity_records=[
            (T, "CTRL", {"device": "A_1", "property": "Read"}, 1.0, 0),
            (T, "CTRL", {"property": "Read", "device": "Ax1", "channel": "2"}, 2.0, 0),
            (T, "CTRL", {"device": "A_1", "property": None}, NAN, 0),
        ],
        signal_catalog=[
            ("D.1:V", "TEST", "scalar", "V", None),
            ("D.1:V", "CTRL", "scalar", "kV", "voltage"),
            ("D.1:N", "CTRL", "long", None, None),
            ("D.1:S", "CTRL", "string", None, None),
            ("D.1:W", "CTRL", "vector", None, None),
            ("D.1:v", "CTRL", "scalar", "", "silent"),
        ],
        runs=[(1, T, T + 10), (2, T + 10, T + 20), (3, T + 20, None)],
        run_modes=[
            (1, "DOWN", T + 6, T + 10),
            (1, "UP", T, T + 1),
            (1, "UP", T + 3, T + 6),
            (2, "UP", T + 10, None),
        ],
        signal_groups=[(1, "Main", {"owner": "ops"}), (2, "main", None)],
        group_members=[
            (1, "selected", "D.1:N"),
            (1, "selected", "D.1:S"),
            (1, "hidden", "D.1:V"),
        ],
        extract_requests=[
            (1, None, ["D._:V", "%"], str(T + 10), str(T + 11)),
            (2, None, [], "1", "2"),
        ],
    )


def test_scan_signals_returns_raw_rows_within_inclusive_bounds(archive):
    df = sl.scan_signals(
        archive, ["%:V", "D%"], pd.Timestamp(T), "2025-03-01 00:00:00.000417342"
    )
    assert collect_rows(df, "reading") == [
        (None,),
        (1.0,),
        (1.0,),
        (2.0,),
        (3.0,),
        (9.0,),
    ]


def test_scan_signals_filters_by_system_and_applies_transforms(archive):
    result_df = sl.scan_signals(
        archive,
        ["%"],
        T,
        T + 9,
        system="TEST",
        transforms=[lambda df: df.select("reading")],
    )
    assert collect_rows(result_df) == [(7.0,)]


def test_scan_entities_supports_pattern_and_exact_matching(archive):
    selectors = [{"device": "A_1", "property": "Read"}]
    assert collect_rows(sl.scan_entities(archive, selectors, T, T + 1), "reading") == [
        (1.0,),
        (2.0,),
    ]
    assert collect_rows(
        sl.scan_entities(archive, selectors, T, T + 1, exact=True), "reading"
    ) == [(1.0,)]


@pytest.mark.parametrize(
    ("scan", "selection", "end", "error"),
    [
        (sl.scan_signals, "%", T + 1, TypeError),
        (sl.scan_signals, [], T + 1, ValueError),
        (sl.scan_signals, ["%", {"device": "%"}], T + 1, TypeError),
        (sl.scan_signals, ["%"], T, ValueError),
        (sl.scan_entities, [], T + 1, ValueError),
        (sl.scan_entities, [{"device": "%"}, "%"], T + 1, TypeError),
        (sl.scan_entities, [{"device": "%"}], T - 1, ValueError),
    ],
)
def test_scans_reject_invalid_arguments(archive, scan, selection, end, error):
    with pytest.raises(error):
        scan(archive, selection, T, end)


def test_search_catalog_accepts_one_or_more_patterns(archive):
    matched_df = sl.search_catalog(archive, ["%:V", "%:N", "D.1:V"])
    assert collect_rows(
        matched_df, "sort_no", "variable_name", "system_name", "unit"
    ) == [
        (1, "D.1:N", "CTRL", None),
        (2, "D.1:V", "CTRL", "kV"),
        (3, "D.1:V", "TEST", "V"),
    ]
    empty_df = sl.search_catalog(archive, " %")
    assert (empty_df.count(), empty_df.dtypes) == (0, matched_df.dtypes)
    with pytest.raises(TypeError):
        sl.search_catalog(archive, 7)


def test_find_group_requires_exact_name(archive):
    assert collect_rows(
        sl.find_group(archive, "Main"), "kind", "entry_name", "entry_value"
    ) == [
        ("member", "D.1:N", None),
        ("member", "D.1:S", None),
        ("setting", "owner", "ops"),
    ]
    with pytest.raises(LookupError, match="MAIN"):
        sl.find_group(archive, "MAIN")


def test_wide_table_includes_every_signal_and_preserves_types(archive):
    wide_df = sl.wide_table(archive, "D.1:%", T, T + 10, utc=False)
    assert wide_df.columns == [
        "ts_ns",
        "D.1:N",
        "D.1:S",
        "D.1:V",
        "D.1:V@TEST",
        "D.1:W",
        "D.1:v@CTRL",
    ]
    assert collect_rows(wide_df) == [
        (T, 2**53 + 1, None, 1.0, None, None, None),
        (T + 1, None, None, None, None, [1.0, 2.0], None),
        (T + 5, None, None, None, 7.0, None, None),
        (T + 10, None, "", 2.0, None, None, None),
    ]


def test_wide_table_is_empty_when_no_signals_match(archive):
    wide_df = sl.wide_table(archive, "NOTHING", T, T + 10)
    assert (wide_df.columns, wide_df.count()) == (["ts_ns", "ts_utc"], 0)


def test_wide_table_values_match_for_small_and_large_layouts(archive):
    small_layout = {
        "v": sl.Signal("D.1:V"),
        "again": sl.Signal("D.1:V"),
        "w": sl.Signal("D.1:W", "vector"),
    }
    large_layout = small_layout | {
        f"silent{i}": sl.Signal(str(i), "string") for i in range(FEW_COLUMNS)
    }
    narrow_df, wide_df = (
        sl.wide_table(archive, layout, T, T + 10)
        for layout in (small_layout, large_layout)
    )
    assert collect_rows(wide_df, "ts_ns", *small_layout) == collect_rows(
        narrow_df, "ts_ns", *small_layout
    )


def test_last_values_has_unbounded_lookback(archive):
    assert sl.last_values(archive, ["%:V", "%:W"], T - 1) == {
        "D.1:V": 0.5,
        "D.1:V@TEST": None,
        "D.1:W": None,
    }
    assert sl.last_values(archive, ["%:V", "%:W"], T + 10) == {
        "D.1:V": 2.0,
        "D.1:V@TEST": 7.0,
        "D.1:W": [1.0, 2.0],
    }


def test_run_table_for_group_excludes_run_end(archive):
    layout = sl.group_layout(archive, ["Main"])
    assert collect_rows(sl.run_table(archive, 1, layout).drop("ts_utc")) == [
        (1, T, 2**53 + 1, None)
    ]
    assert collect_rows(sl.run_table(archive, "last", layout).drop("ts_utc")) == [
        (2, T + 10, None, "")
    ]


@pytest.mark.parametrize(
    ("run", "error"),
    [(9, LookupError), ("first", TypeError), (1.0, TypeError), (True, TypeError)],
)
def test_run_table_rejects_unknown_or_invalid_run(archive, run, error):
    with pytest.raises(error):
        sl.run_table(archive, run, "%")


def test_describe_run_lists_modes_chronologically(archive):
    run = sl.describe_run(archive, 1)
    assert (run.start_ns, run.end_ns, run.duration_ns) == (T, T + 10, 10)
    assert [(mode.mode_name, mode.duration_ns) for mode in run.modes] == [
        ("UP", 1),
        ("UP", 3),
        ("DOWN", 4),
    ]
    assert sl.describe_run(archive, "last").run_no == 2


def test_rows_by_run_skips_and_reports_unknown_and_open_runs(archive, caplog):
    result = sl.rows_by_run(archive, [1, 1, 3, 9], ["%:V"])
    assert collect_rows(result.set_aside) == [(3, "open"), (9, "unknown")]
    assert collect_rows(result.reported(), "run_no", "offset_ns", "unit") == [
        (1, 0, "kV"),
        (1, 0, "kV"),
        (1, 5, "V"),
    ]
    assert "unknown, such as run_no 9" in caplog.text


def test_groups_between_modes_reports_runs_without_mode_window(archive):
    result_df, rejected_df = sl.groups_between_modes(archive, ["Main"], "UP", "DOWN")
    assert collect_rows(result_df, "run_no", "variable_name", "offset_ns") == [
        (1, "D.1:N", 0),
        (1, "D.1:S", 10),
    ]
    assert collect_rows(rejected_df) == [
        (2, "without a finished DOWN"),
        (3, "without UP"),
    ]


def test_mode_window_table_pivots_rows_and_reports_invalid_runs_and_groups(
    archive, caplog
):
    wide_df, rejected_df = sl.mode_window_table(
        archive, [1, 2, 9], ["Main", "Mian"], "UP", "DOWN"
    )
    assert wide_df.columns == ["run_no", "ts_ns", "ts_utc", "D.1:N", "D.1:S"]
    assert collect_rows(wide_df.drop("ts_utc")) == [
        (1, T, 2**53 + 1, None),
        (1, T + 10, None, ""),
    ]
    assert collect_rows(rejected_df) == [(2, "without a finished DOWN"), (9, "unknown")]
    assert "no groups named ['Mian']" in caplog.text


def test_jobs_without_time_window_keep_far_future_and_unnamed_rows(spark, tmp_path):
    future_ns = T + 900 * DAY
    tables = dict.fromkeys(SCHEMAS, ()) | {
        "entity_records": [
            (future_ns, "CTRL", {"device": "A", **keys}, 1.0, 0)
            for keys in ({}, {"property": "Read"})
        ],
        "signals_vector": [signal_row("RING.SLOT:CHARGES", future_ns, [2.0])],
        "signal_catalog": [("RING.SLOT:CHARGES", "CTRL", "vector", None, None)],
    }
    archive_dir = write_archive(tmp_path, tables)
    assert collect_rows(
        JOBS["subsample_entities"](spark, archive_dir), "variable_name"
    ) == [(None,), ("A:Read",)]
    assert collect_rows(JOBS["merge_state_vectors"](spark, archive_dir), "charges") == [
        ([2.0],)
    ]
    assert collect_rows(
        JOBS["extract_wide_by_pattern"](spark, archive_dir), "ts_ns"
    ) == [(future_ns,)]


def test_serve_requests_processes_valid_and_rejects_invalid_requests(archive):
    result_df, rejected_df = serve_requests(
        archive.table("extract_requests"), archive.raw("scalar")
    )
    assert collect_rows(result_df, "request_id", "reading") == [
        (1, None),
        (1, 2.0),
        (1, 3.0),
        (1, 9.0),
    ]
    assert collect_rows(rejected_df) == [(2, "no_patterns")]


@pytest.mark.parametrize(
    ("hours_ago", "expected"),
    [
        ({500: 1, 60: 2, 20: 2, 10: 3, -1: 4}, [(2, 50.0, True), (3, None, False)]),
        (
            {500: 1, 23: 2, 22: 3, 10: 4},
            [(2, 1.0, False), (3, 12.0, True), (4, None, False)],
        ),
        ({30: 1}, [(1, None, False)]),
    ],
)
def test_recent_runs_extends_lookback_to_find_completed_run(spark, hours_ago, expected):
    run_number_rows = [
        signal_row("RUN:NUMBER", T - hours * HOUR, run_no)
        for hours, run_no in hours_ago.items()
    ]
    runs_df = sl.recent_runs(
        make_archive(spark, signals_long=run_number_rows),
        sl.Signal("RUN:NUMBER", "long"),
        T,
    )
    assert (
        collect_rows(runs_df, "run_no", "duration_h", "is_last_completed") == expected
    )
