"""Extract signals in long format for many runs or mode windows at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col

from signalloom.functions.names import matches_any, validate_patterns
from signalloom.functions.readings import SAMPLE_KEYS, SIGNAL_KEYS
from signalloom.operators.dedup import samples
from signalloom.operators.intervals import IntervalIndex, join_intervals
from signalloom.operators.series import Series
from signalloom.operators.skew import fits_broadcast, join_lookup, apply_bloom_filter
from signalloom.plans.catalog.lookup import (
    get_group_signals,
    get_distinct_group_signals,
)
from signalloom.plans.outcome import Outcome
from signalloom.plans.runs.records import (
    RunSelection,
    get_completed_runs,
    get_mode_windows,
    get_requested_runs,
)
from signalloom.session import checkpoint_table
from signalloom.sources.archive import (
    MAX_LISTED_NAMES,
    VALUE_TYPES,
    Archive,
    union_by_name,
)

_TYPED_COLUMNS = [f"{value_type}_reading" for value_type in VALUE_TYPES]


def rows_by_run(
    archive: Archive,
    runs: RunSelection,
    patterns: Sequence[str],
    value_type: str = "scalar",
) -> Outcome:
    """Return the raw rows of the matching catalogued signals for each run, with their unit and offset from its start.

    Unknown run numbers and runs that are still open are reported as skipped.
    """
    name_filter = matches_any(col("variable_name"), validate_patterns(patterns))
    units = (
        archive.table("signal_catalog").where(name_filter).select(*SIGNAL_KEYS, "unit")
    )
    run_readings = join_intervals(
        archive.raw(value_type).where(name_filter), get_completed_runs(archive, runs)
    )
    df = join_lookup(run_readings, units, SIGNAL_KEYS).select(
        "run_no", *SAMPLE_KEYS, _offset_from_start(), "reading", "unit"
    )
    return Outcome(df, _select_skipped_runs(get_requested_runs(archive, runs)))


def groups_by_run(
    archive: Archive,
    group_names: Sequence[str] | None = None,
    runs: RunSelection = None,
) -> DataFrame:
    """Return the samples of each group's signals for each completed run. Both run bounds are inclusive."""
    intervals = IntervalIndex.of(get_completed_runs(archive, runs), end_included=True)
    df = _extract_typed_samples(
        archive, get_group_signals(archive, group_names), intervals
    )
    return df.select("group_id", "group_name", "run_no", *SAMPLE_KEYS, *_TYPED_COLUMNS)


def groups_between_modes(
    archive: Archive, group_names: Sequence[str], first_mode: str, last_mode: str
) -> Outcome:
    """Return samples of the groups' distinct signals from each run's first ``first_mode`` to its last ``last_mode``.

    Both bounds are inclusive. Runs without such a window are reported as skipped.
    """
    windows = get_mode_windows(archive, first_mode, last_mode)
    intervals = IntervalIndex.of(
        windows.where(col("reason").isNull()).drop("reason"), end_included=True
    )
    df = _extract_typed_samples(
        archive, get_distinct_group_signals(archive, group_names), intervals
    )
    return Outcome(
        df.select("run_no", *SAMPLE_KEYS, *_TYPED_COLUMNS, _offset_from_start()),
        _select_skipped_runs(windows),
    )


def replace_vectors_with_sizes(df: DataFrame) -> DataFrame:
    """Replace ``vector_reading`` with ``vector_size`` to keep mixed-type overviews small."""
    with_sizes = df.withColumn("vector_reading", array_size("vector_reading"))
    return with_sizes.withColumnRenamed("vector_reading", "vector_size")


def _extract_typed_samples(
    archive: Archive, entries: DataFrame, intervals: IntervalIndex
) -> DataFrame:
    """Return the samples of each entry's signal in each interval, with values in ``<value type>_reading`` columns.

    Readings are deduplicated before the join fans them out to every matching entry.
    """
    entries = checkpoint_table(entries)
    can_broadcast = fits_broadcast(entries)
    typed_names = (
        entries.select("variable_name", "value_type")
        .distinct()
        .take(MAX_LISTED_NAMES + 1)
    )

    def extract_for_type(value_type: str) -> DataFrame:
        type_entries = entries.where(col("value_type") == value_type).drop("value_type")
        readings = archive.readings(value_type).where(intervals.may_hold())
        if len(typed_names) <= MAX_LISTED_NAMES:
            readings = readings.where(
                col("variable_name").isin(
                    [
                        name
                        for name, signal_type in typed_names
                        if signal_type == value_type
                    ]
                )
            )
        if can_broadcast:
            filtered = join_lookup(
                readings, type_entries, SIGNAL_KEYS, "left_semi", small=True
            )
            joined = join_lookup(
                samples(filtered), type_entries, SIGNAL_KEYS, small=True
            )
        else:
            joined = Series.of_samples(
                apply_bloom_filter(readings, type_entries, SIGNAL_KEYS)
            ).join(type_entries, small=False)
        return joined.withColumnRenamed("reading", f"{value_type}_reading")

    return intervals.holding(union_by_name(map(extract_for_type, VALUE_TYPES)))


def _offset_from_start() -> Column:
    return (col("ts_ns") - col("start_ns")).alias("offset_ns")


def _select_skipped_runs(runs: DataFrame) -> DataFrame:
    return runs.where(col("reason").isNotNull()).select("run_no", "reason")
