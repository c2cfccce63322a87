"""Wide tables for signals of any type: one row per timestamp, one column per signal, no forward fill."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from signalloom.functions.instants import MAX_TS_NS, Instant, TimeWindow
from signalloom.operators.intervals import IntervalIndex
from signalloom.operators.reshape import pivot_signals, with_utc
from signalloom.operators.states import get_values_as_of
from signalloom.plans.catalog.lookup import (
    Selection,
    build_layout,
    get_distinct_group_signals,
    resolve_selection,
)
from signalloom.plans.outcome import Outcome
from signalloom.plans.runs.records import (
    RunSelection,
    get_mode_windows,
    get_single_run,
    get_requested_runs,
)
from signalloom.session import create_small_df
from signalloom.sources.archive import Archive, Signal, union_by_name


def wide_table(
    archive: Archive,
    selection: Selection,
    start: Instant | None = None,
    end: Instant | None = None,
    *,
    utc: bool = True,
) -> DataFrame:
    """Pivot the selected signals within inclusive time bounds, which default to the whole archive.

    Patterns are resolved against the catalog, which provides each signal's system and type. Each column
    keeps its signal's type, with vectors as arrays, and is all null if the signal has no readings.
    """
    wide_df = _build_wide_table(
        archive, resolve_selection(archive, selection), TimeWindow.between(start, end)
    )
    return with_utc(wide_df) if utc else wide_df


def run_table(archive: Archive, run: int | str, selection: Selection) -> DataFrame:
    """Pivot the selected signals for one run, given by number or as ``'last'``. The run's end is exclusive."""
    record = get_single_run(archive, run).first()
    run_no, start_ns, end_ns = (
        (record.run_no, record.start_ns, record.end_ns) if record else (None, 0, 0)
    )
    window = TimeWindow(start_ns, MAX_TS_NS if end_ns is None else end_ns - 1)
    wide_df = with_utc(
        _build_wide_table(archive, resolve_selection(archive, selection), window)
    )
    return wide_df.select(lit(run_no).cast("long").alias("run_no"), "*")


def mode_window_table(
    archive: Archive,
    runs: RunSelection,
    group_names: Sequence[str],
    first_mode: str,
    last_mode: str,
) -> Outcome:
    """Pivot the distinct signals of saved groups, from each run's first ``first_mode`` to its last ``last_mode``.

    Both bounds are inclusive. Runs that don't exist or have no such window are rejected, and unknown
    groups are logged.
    """
    windows = get_mode_windows(archive, first_mode, last_mode)
    if runs is not None:
        requested_runs = get_requested_runs(archive, runs).select("run_no")
        unknown_runs = requested_runs.join(windows, "run_no", "left_anti").withColumn(
            "reason", lit("unknown")
        )
        windows = union_by_name(
            [windows.join(requested_runs, "run_no", "left_semi"), unknown_runs]
        )
    interval_index = IntervalIndex.of(
        windows.where("reason IS NULL").drop("reason"), end_included=True
    )
    if layout := group_layout(archive, group_names):
        readings = {
            value_type: interval_index.holding(df)
            for value_type, df in archive.selected(layout).items()
        }
        wide_df = pivot_signals(readings, layout, ["run_no"])
    else:
        wide_df = create_small_df(archive.spark, [], "run_no BIGINT, ts_ns BIGINT")
    return Outcome(
        with_utc(wide_df),
        windows.where("reason IS NOT NULL").select("run_no", "reason"),
    )


def last_values(
    archive: Archive, selection: Selection, as_of: Instant
) -> dict[str, Any]:
    """Return each signal's latest reading at or before ``as_of`` (None if missing), keyed by column name.

    Intended for a few signals. Recent days are searched first, so this stays cheap as the archive grows.
    """
    return get_values_as_of(archive, resolve_selection(archive, selection), as_of)


def group_layout(archive: Archive, group_names: Sequence[str]) -> dict[str, Signal]:
    """Return the distinct signals of saved groups as a selection for any wide table."""
    return build_layout(get_distinct_group_signals(archive, group_names))


def _build_wide_table(
    archive: Archive, layout: Mapping[str, Signal], window: TimeWindow
) -> DataFrame:
    if not layout:
        return archive.spark.range(0).toDF("ts_ns")
    return pivot_signals(archive.selected(layout, window), layout)
