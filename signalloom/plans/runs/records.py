"""Run and mode intervals, read from the run records or derived from the run number signal."""

from __future__ import annotations

from collections.abc import Iterable
from numbers import Integral
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from signalloom.functions.instants import (
    MIN_TS_NS,
    HOUR,
    Duration,
    Instant,
    TimeWindow,
    duration_ns,
    to_ns,
)
from signalloom.operators.series import Series
from signalloom.operators.states import run_length_encode, get_values_as_of
from signalloom.session import checkpoint_table, create_small_df
from signalloom.sources.archive import Archive, Signal

RunSelection = int | Iterable[int] | Literal["last"] | DataFrame | None
"""Runs to process: one or more run numbers, ``'last'`` (completed), a DataFrame with ``run_no``, or None for all."""


def get_requested_runs(archive: Archive, runs: RunSelection = None) -> DataFrame:
    """Return the selected runs' records, with a ``reason`` for those that are ``unknown`` or still ``open``."""
    records, runs = archive.table("runs"), _resolve_run_selection(archive, runs)
    if runs is not None:
        if not isinstance(runs, DataFrame):
            runs = create_small_df(
                archive.spark, [[run] for run in runs], "run_no BIGINT"
            )
        records = runs.select("run_no").distinct().join(records, "run_no", "left")
    reason = when(col("start_ns").isNull(), "unknown").when(
        col("end_ns").isNull(), "open"
    )
    return records.withColumn("reason", reason)


def get_completed_runs(archive: Archive, runs: RunSelection = None) -> DataFrame:
    """Return the records of the selected runs that have ended."""
    records = archive.table("runs").where(col("end_ns").isNotNull())
    runs = _resolve_run_selection(archive, runs)
    if isinstance(runs, DataFrame):
        return records.join(runs.select("run_no"), "run_no", "left_semi")
    return records if runs is None else records.where(col("run_no").isin(runs))


def get_single_run(archive: Archive, run: int | str) -> DataFrame:
    """Return the record for a run number, or for the latest completed run (if any) when given ``'last'``.

    Raises ``LookupError`` for an unknown run number and ``TypeError`` for any other kind of value.
    """
    if isinstance(run, str) and run == "last":
        return (
            get_completed_runs(archive).orderBy(desc("end_ns"), desc("run_no")).limit(1)
        )
    record = archive.table("runs").where(col("run_no") == _parse_run_number(run))
    if record.isEmpty():
        raise LookupError(f"there is no run {run}")
    return record


def describe_run(archive: Archive, run: int | str) -> Row:
    """Return a run's number, start, end and duration, with its mode periods in chronological order as ``modes``."""
    mode_period = struct(
        "start_ns", "end_ns", _duration().alias("duration_ns"), "mode_name"
    )
    record = get_single_run(archive, run).withColumn("duration_ns", _duration()).first()
    if record is None:
        raise LookupError("no run has been completed yet")
    mode_periods = archive.table("run_modes").where(col("run_no") == record.run_no)
    return Row(
        **record.asDict(),
        modes=mode_periods.agg(sort_array(collect_list(mode_period))).first()[0],
    )


def build_run_timeline(archive: Archive) -> DataFrame:
    """Return one row per run and mode period, numbered chronologically; runs without modes get ``mode_index`` 0."""
    last_run = get_single_run(archive, "last").select(
        "run_no", lit(True).alias("is_last")
    )
    runs = archive.table("runs").join(last_run, "run_no", "left")
    # The number of mode periods per run is independent of logging volume, so a plain window is sufficient.
    mode_periods = archive.table("run_modes").select(
        "run_no",
        row_number()
        .over(Window.partitionBy("run_no").orderBy("start_ns"))
        .alias("mode_index"),
        "mode_name",
        *_interval_columns("mode"),
    )
    flagged_runs = runs.select(
        "run_no",
        *_interval_columns("run"),
        col("is_last").isNotNull().alias("is_last_completed"),
    )
    return flagged_runs.join(mode_periods, "run_no", "left").fillna({"mode_index": 0})


def get_mode_periods(
    archive: Archive, mode_name: str, *, closed_only: bool = False
) -> DataFrame:
    """Return the periods that runs spent in a mode, as ``run_no``, ``start_ns`` and ``end_ns``."""
    mode_periods = (
        archive.table("run_modes")
        .where(col("mode_name") == mode_name)
        .drop("mode_name")
    )
    return (
        mode_periods.where(col("end_ns").isNotNull()) if closed_only else mode_periods
    )


def get_mode_windows(archive: Archive, first_mode: str, last_mode: str) -> DataFrame:
    """Return each run's window from the start of its first ``first_mode`` to the end of its last ``last_mode``.

    Runs without a valid window have a non-null ``reason``.
    """
    mode = col("mode_name")
    start = col("start_ns")
    end = col("end_ns")
    mode_periods = archive.table("run_modes").unionByName(
        archive.table("runs").select("run_no"), allowMissingColumns=True
    )
    windows = mode_periods.groupBy("run_no").agg(
        F.min(when(mode == first_mode, start)).alias("start_ns"),
        max_by(end, when(mode == last_mode, start)).alias("end_ns"),
    )
    reason = (
        when(start.isNull(), f"without {first_mode}")
        .when(end.isNull(), f"without a finished {last_mode}")
        .when(end <= start, f"{last_mode} before {first_mode}")
    )
    return windows.withColumn("reason", reason)


def derive_run_intervals(
    run_numbers: DataFrame, previous_run_no: int | None = None
) -> DataFrame:
    """Return the intervals over which a single run number signal is constant; the last is open-ended.

    Leading readings equal to ``previous_run_no``, the run already in progress, do not start an interval.
    """
    segments = run_length_encode(Series.of_samples(run_numbers), "reading")
    new_runs = segments.where(
        col("previous").isNotNull() | ~col("reading").eqNullSafe(previous_run_no)
    )
    return new_runs.select(
        col("reading").alias("run_no"),
        col("first_ns").alias("start_ns"),
        col("next_ns").alias("end_ns"),
        col("n_rows").alias("n_instants"),
    )


def recent_runs(
    archive: Archive, run_signal: Signal, until: Instant, lookback: Duration = "1d"
) -> DataFrame:
    """Return logged runs started within ``lookback`` before ``until``, with the :func:`with_durations` columns.

    The lookback is tripled until it includes a completed run or the signal has no older readings,
    which avoids scanning more history than needed.
    """
    run_numbers = archive.readings(run_signal)
    until_ns = to_ns(until)
    lookback_ns = duration_ns(lookback)
    while True:
        window = TimeWindow(max(until_ns - lookback_ns, MIN_TS_NS + 1), until_ns)
        previous_run_no = get_values_as_of(
            archive, {"run_no": run_signal}, window.first_ns - 1
        )["run_no"]
        runs = with_durations(
            derive_run_intervals(run_numbers.where(window.holds()), previous_run_no)
        )
        if (
            previous_run_no is None
            or window.first_ns == MIN_TS_NS + 1
            or not runs.where("is_last_completed").isEmpty()
        ):
            return runs
        lookback_ns *= 3


def with_durations(intervals: DataFrame) -> DataFrame:
    """Add ``duration_h`` to contiguous intervals and flag the latest completed one."""
    intervals = checkpoint_table(intervals)
    latest_end = intervals.agg(F.max("end_ns")).first()[0]
    is_last = coalesce(col("end_ns") == latest_end, lit(False))
    return intervals.withColumns(
        {"duration_h": _duration() / HOUR, "is_last_completed": is_last}
    )


def _resolve_run_selection(
    archive: Archive, runs: RunSelection
) -> list[int] | DataFrame | None:
    if runs is None or isinstance(runs, DataFrame):
        return runs
    if isinstance(runs, str):
        return [record.run_no for record in get_single_run(archive, runs).collect()]
    return [
        _parse_run_number(run)
        for run in (runs if isinstance(runs, Iterable) else [runs])
    ]


def _parse_run_number(run: object) -> int:
    if isinstance(run, bool) or not isinstance(run, Integral):
        raise TypeError(f"{run!r} is not a run number")
    return int(run)


def _duration() -> Column:
    return col("end_ns") - col("start_ns")


def _interval_columns(prefix: str) -> list[Column]:
    return [
        col("start_ns").alias(f"{prefix}_start_ns"),
        col("end_ns").alias(f"{prefix}_end_ns"),
        _duration().alias(f"{prefix}_duration_ns"),
    ]
