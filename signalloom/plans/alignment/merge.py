"""Merge on-change state signals and sampled signals into a single wide table.

State columns are forward-filled: each holds the latest reading at or before the row, with no age limit.
Sampled columns hold the reading, or bin mean, at that exact timestamp and are never filled.
``event_flag`` marks the rows where a state was logged. Signals with the same timestamp share a row.

States and sampled signals can be selected by pattern; a signal that matches both lists is treated as a state.
Every state is filled on every row, so for the states of all devices :func:`merge_devices` gives a much smaller table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    exists,
    isnotnull,
    least,
    lit,
    timestamp_micros,
)

from signalloom.functions.instants import (
    Duration,
    Instant,
    TimeWindow,
    bin_centre,
    duration_ns,
)
from signalloom.functions.names import named
from signalloom.functions.readings import DEVICE_KEYS, SIGNAL_KEYS
from signalloom.operators.intervals import IntervalIndex
from signalloom.operators.many_states import WideStateLog
from signalloom.operators.resample import vector_means
from signalloom.operators.reshape import pivot_signals, with_device
from signalloom.operators.states import StateLog, forward_fill_states
from signalloom.plans.catalog.lookup import Selection, resolve_selection
from signalloom.plans.runs.records import RunSelection, get_completed_runs
from signalloom.session import create_small_df
from signalloom.sources.archive import VALUE_TYPES, Archive, Layout

MAX_STATE_LOG_COLUMNS = 8


def merge_window(
    archive: Archive,
    states: Selection,
    sampled: Selection,
    start: Instant | None = None,
    end: Instant | None = None,
    *,
    bin_width: Duration | None = None,
    end_included: bool = True,
) -> DataFrame:
    """Merge states and sampled signals over a time window, which is unbounded by default.

    Each state is initialised from its last value before the window. With ``bin_width``, sampled signals
    (including vectors) are averaged in bins aligned to ``start`` and timestamped at the bin centres.
    States keep their original timestamps.
    """
    window = TimeWindow.between(start, end, end_included=end_included)
    states, sampled = resolve_merge_layouts(archive, states, sampled)
    if not states or not sampled:
        raise ValueError("a merge needs at least one state and one sampled signal")
    readings = archive.selected(sampled, window)
    if bin_width is not None:
        readings = _compute_bin_means(
            readings, bin_centre(col("ts_ns"), duration_ns(bin_width), window.origin_ns)
        )
    state_log = _build_state_log(archive, states, window)
    return state_log.attach(
        pivot_signals(readings, sampled, events=state_log.instants)
    ).select(*_output_columns(states, sampled))


def merge_runs(
    archive: Archive,
    runs: RunSelection,
    states: Selection,
    sampled: Selection,
    *,
    bin_width: Duration | None = None,
    pack_sampled: bool = False,
    pack_states: bool = False,
) -> DataFrame:
    """Merge states and sampled signals for completed runs in one job, taking ``run_no`` from the run records.

    With ``bin_width``, bins are aligned to the start of each run. The centre of the last bin may fall
    after the run ends, in which case that row uses the run's final states. Patterns that match
    nothing produce no columns.

    For thousands of signals, ``pack_sampled`` stores the sampled signals in one sparse map column per value type,
    such as ``scalar_samples``, keyed by name and omitting missing values. ``pack_states`` does the same
    for states, for example in ``string_states``.
    """
    packed_roles = [
        role
        for role, is_packed in (("samples", pack_sampled), ("states", pack_states))
        if is_packed
    ]
    map_columns = [
        f"{value_type}_{role}" for value_type in VALUE_TYPES for role in packed_roles
    ]
    states, sampled = resolve_merge_layouts(
        archive,
        states,
        sampled,
        reserved=["run_no", "start_ns", "end_ns", *map_columns],
    )
    run_intervals = IntervalIndex.of(get_completed_runs(archive, runs))
    if not states and not sampled:
        return create_small_df(
            archive.spark, [], "run_no BIGINT, ts_ns BIGINT, event_flag BOOLEAN"
        )
    selected = archive.selected(sampled) if sampled else {}
    readings = {
        value_type: run_intervals.holding(df) for value_type, df in selected.items()
    }
    run_keys = ["run_no", "end_ns"]
    if bin_width is not None:
        readings = _compute_bin_means(
            readings,
            bin_centre(col("ts_ns"), duration_ns(bin_width), col("start_ns")),
            run_keys,
        )
    state_columns = _map_column_names(states, "states") if pack_states else states
    columns = _output_columns(
        state_columns,
        _map_column_names(sampled, "samples") if pack_sampled else sampled,
    )
    if not states:
        pivoted = pivot_signals(
            readings, sampled, run_keys, packed=pack_sampled
        ).withColumn("event_flag", lit(False))
        return pivoted.select("run_no", *columns)
    state_log = (WideStateLog.of if pack_states else _build_state_log)(
        archive, states, run_intervals.extent
    )
    attach_states = (
        partial(state_log.attach, packed=True) if pack_states else state_log.attach
    )
    pivoted = pivot_signals(
        readings,
        sampled,
        run_keys,
        events=run_intervals.holding(state_log.instants),
        packed=pack_sampled,
    )
    return attach_states(pivoted, at=least("ts_ns", col("end_ns") - 1)).select(
        "run_no", *columns
    )


def merge_devices(archive: Archive, states: Layout, sampled: Layout) -> DataFrame:
    """Merge each device's state fields with its sampled fields."""
    states, sampled = resolve_merge_layouts(
        archive, states, sampled, reserved=DEVICE_KEYS
    )
    cells = with_device(archive.cells({**states, **sampled}))
    return forward_fill_states(cells, list(states), list(sampled), DEVICE_KEYS).table()


def resolve_merge_layouts(
    archive: Archive,
    states: Selection,
    sampled: Selection,
    reserved: Sequence[str] = (),
) -> tuple[Layout, Layout]:
    """Resolve the state and sampled layouts for a merge, raising ``ValueError`` if column names collide."""
    states = resolve_selection(archive, states)
    sampled = resolve_selection(archive, sampled, beside=states)
    name_counts = Counter(
        name.lower() for name in (*states, *sampled, *reserved, "ts_ns", "event_flag")
    )
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"these column names would occur twice in the merged table: {duplicates}"
        )
    return states, sampled


def _build_state_log(
    archive: Archive, states: Layout, window: TimeWindow
) -> StateLog | WideStateLog:
    return (StateLog if len(states) <= MAX_STATE_LOG_COLUMNS else WideStateLog).of(
        archive, states, window
    )


def _map_column_names(layout: Layout, role: str) -> list[str]:
    return list(
        dict.fromkeys(f"{signal.value_type}_{role}" for signal in layout.values())
    )


def _output_columns(states: Iterable[str], sampled: Iterable[str]) -> list[Column]:
    return [named(name) for name in ("ts_ns", *states, *sampled, "event_flag")]


def _compute_bin_means(
    readings: Mapping[str, DataFrame], centre: Column, keys: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Average each signal per bin, returning one DataFrame of readings per value type.

    Means are timestamped at the bin centre. Bins without a finite value are omitted.
    """
    if "string" in readings:
        raise TypeError("text signals can't be averaged; list them as states")
    group_keys = ["ts_ns", *keys, *SIGNAL_KEYS]
    means = {}
    for value_type, df in readings.items():
        binned = df.withColumn("ts_ns", centre)
        if value_type == "vector":
            averaged = vector_means(binned, group_keys, col("reading")).where(
                exists("reading", isnotnull)
            )
        else:
            averaged = binned.groupBy(*group_keys).agg(avg("reading").alias("reading"))
        means[value_type] = averaged.withColumn("logged_at", timestamp_micros(lit(0)))
    return means
