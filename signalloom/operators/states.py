"""As-of joins, forward fill and run-length encoding for state signals that are logged on change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, min_by, when

from signalloom.functions.instants import MIN_TS_NS, DAY, Instant, TimeWindow, to_ns
from signalloom.functions.names import any_of, named
from signalloom.functions.readings import SAMPLE_KEYS, SIGNAL_KEYS, newest
from signalloom.operators.fill import union_forward_fill
from signalloom.operators.intervals import IntervalIndex
from signalloom.operators.reshape import pivot_signals
from signalloom.operators.series import (
    SLICE_COLUMN,
    UNSLICED,
    Series,
    forward_fill_scan,
    previous,
)
from signalloom.operators.skew import KEY_HASH_COLUMN, join_lookup
from signalloom.session import checkpoint_table, create_small_df
from signalloom.sources.archive import Archive, Signal, union_by_name

LOOKBACKS_NS = (DAY, 27 * DAY)


@dataclass(frozen=True)
class StateLog:
    """A change log of states shared by all signals, such as run and mode, prepared for as-of joins.

    Attributes:
        instants: The timestamps ``ts_ns`` at which a state was logged, whether or not it changed.
        changes: The states logged at each timestamp, plus the initial values at ``MIN_TS_NS``.
            If the log is too large to broadcast, rows that change no state are dropped first.
        periods: The changes as intervals, if they fit the broadcast threshold. Broadcasting them
            avoids shuffling and sorting the other side of the join.
    """

    instants: DataFrame
    changes: DataFrame
    periods: IntervalIndex | None

    @classmethod
    def of(
        cls,
        archive: Archive,
        states: Mapping[str, Signal],
        window: TimeWindow | None = None,
    ) -> StateLog:
        """Build the log for these signals. With a ``window``, it is valid only in that range and reads little outside it."""
        initial_values = (
            dict.fromkeys(states)
            if window is None
            else get_values_as_of(archive, states, window.first_ns - 1)
        )
        states_df = pivot_signals(archive.selected(states, window), states)
        initial_df = create_small_df(
            archive.spark,
            [[MIN_TS_NS, *initial_values.values()]],
            states_df.schema.toDDL(),
        )
        changes_df = checkpoint_table(states_df.union(initial_df))
        timestamps_df = changes_df.select("ts_ns").where(col("ts_ns") > MIN_TS_NS)
        intervals = IntervalIndex.between_changes(changes_df)
        if intervals is None:
            changes_df = _drop_unchanged_states(changes_df, list(states))
            intervals = IntervalIndex.between_changes(changes_df)
        return cls(timestamps_df, changes_df, intervals)

    def attach(self, df: DataFrame, at: Column | None = None) -> DataFrame:
        """Add the state values as of each row's ``ts_ns``, or as of ``at`` if given.

        If the changes are too large to broadcast, they are forward-filled onto the distinct timestamps and joined back.
        """
        df = df.withColumn("_at", col("ts_ns") if at is None else at)
        if self.periods is not None:
            return self.periods.holding(df, "_at").drop("_at")
        df = checkpoint_table(df)
        state_cols = self.changes.drop("ts_ns").columns
        filled_df = union_forward_fill(
            [self.changes, df.select(col("_at").alias("ts_ns"))], state_cols
        )
        return join_lookup(
            df, filled_df.withColumnRenamed("ts_ns", "_at"), ["_at"], small=False
        ).drop("_at")


def forward_fill_states(
    cells_df: DataFrame,
    state_cols: Sequence[str],
    sampled_cols: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> Series:
    """Merge sparse rows, each populating one column, into one row per key and timestamp.

    State columns are forward-filled. Sampled columns hold the value at that exact timestamp,
    or null if there is none. ``event_flag`` marks the timestamps at which a state was logged.
    """
    is_event = any_of(named(name).isNotNull() for name in state_cols)
    series = Series.of_cells(cells_df, [*state_cols, *sampled_cols], keys).with_columns(
        event_flag=is_event
    )
    return series.scan(**{name: forward_fill_scan(name) for name in state_cols})


def get_values_as_of(
    archive: Archive, signals_by_column: Mapping[str, Signal], timestamp: Instant
) -> dict[str, Any]:
    """Return each signal's latest reading at or before ``timestamp``, however old, or None if it has none.

    The last change is usually recent, so the search uses progressively longer lookback windows
    and stops once all values are found. This avoids scanning older files.
    """
    latest_values, last_ns = {}, to_ns(timestamp)
    for first_ns in [
        *(max(last_ns - lookback, MIN_TS_NS + 1) for lookback in LOOKBACKS_NS),
        MIN_TS_NS,
    ]:
        missing_signals = {
            name: signal
            for name, signal in signals_by_column.items()
            if signal not in latest_values
        }
        if not missing_signals:
            break
        latest_values |= _collect_latest_readings(
            archive.selected(missing_signals, TimeWindow(first_ns, last_ns))
        )
        last_ns = first_ns - 1
    return {
        name: latest_values.get(signal) for name, signal in signals_by_column.items()
    }


def run_length_encode(
    series: Series, value_col: str, peaks: Sequence[str] = ()
) -> DataFrame:
    """Collapse consecutive rows with the same value in the non-null column ``value_col`` into segments.

    Each segment has ``first_ns``, ``last_ns``, ``n_rows``, the ``previous`` segment's value, the next
    segment's start timestamp ``next_ns``, and the maximum of each column in ``peaks``.
    """
    segments_df = series.rows.select(
        *series.partition,
        value_col,
        *peaks,
        col(series.order).alias("first_ns"),
        col(series.order).alias("last_ns"),
        lit(1).alias("n_rows"),
        lit(None).cast(series.rows.schema[value_col].dataType).alias("previous"),
        lit(None).cast("long").alias("next_ns"),
    )
    segments_df = _merge_adjacent_segments(
        segments_df, series.partition, value_col, peaks
    )
    if series.is_sliced:
        # Only a slice's first and last segments can cross a slice boundary, so only those need to be co-located.
        is_boundary = col("previous").isNull() | col("next_ns").isNull()
        regrouped_df = segments_df.withColumn(
            SLICE_COLUMN, when(is_boundary, UNSLICED).otherwise(col(SLICE_COLUMN))
        )
        segments_df = _merge_adjacent_segments(
            regrouped_df, series.partition, value_col, peaks
        )
    return segments_df.drop(KEY_HASH_COLUMN, SLICE_COLUMN)


def _merge_adjacent_segments(
    segments_df: DataFrame,
    partition_cols: Sequence[str],
    value_col: str,
    peaks: Sequence[str],
) -> DataFrame:
    """Merge adjacent segments with the same value within each partition."""
    window = Window.partitionBy(*partition_cols).orderBy("first_ns")
    with_neighbours_df = segments_df.withColumns(
        {
            "previous": coalesce("previous", lag(value_col).over(window)),
            "next_ns": coalesce("next_ns", lead("first_ns").over(window)),
        }
    )
    change_ns = when(~col(value_col).eqNullSafe(col("previous")), col("first_ns"))
    segment_start_ns = F.max(change_ns).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged_df = (
        with_neighbours_df.withColumn("_opened_ns", segment_start_ns)
        .groupBy(*partition_cols, "_opened_ns", value_col)
        .agg(
            F.max("last_ns").alias("last_ns"),
            F.sum("n_rows").alias("n_rows"),
            min_by("previous", "first_ns").alias("previous"),
            max_by("next_ns", "first_ns").alias("next_ns"),
            *(F.max(name).alias(name) for name in peaks),
        )
    )
    return merged_df.withColumnRenamed("_opened_ns", "first_ns")


def _drop_unchanged_states(
    states_df: DataFrame, state_cols: Sequence[str]
) -> DataFrame:
    """Keep the initial row and the rows where any state differs from its previous value."""
    prev_cols = {name: f"_earlier{index}" for index, name in enumerate(state_cols)}
    lagged_df = (
        Series.of(states_df)
        .scan(**{prev_cols[name]: previous(name) for name in state_cols})
        .table()
    )
    change_conditions = [
        named(name).isNotNull() & ~named(name).eqNullSafe(col(prev_cols[name]))
        for name in state_cols
    ]
    is_change = any_of([col("ts_ns") == MIN_TS_NS, *change_conditions]).alias(
        "_is_change"
    )
    return (
        checkpoint_table(lagged_df.select(*map(named, states_df.columns), is_change))
        .where("_is_change")
        .drop("_is_change")
    )


def _collect_latest_readings(
    readings_by_type: Mapping[str, DataFrame],
) -> dict[Signal, Any]:
    """Collect each signal's latest reading to the driver. Intended for a small number of signals."""
    readings_df = union_by_name(
        df.select(
            *SAMPLE_KEYS,
            "logged_at",
            lit(value_type).alias("value_type"),
            col("reading").alias(value_type),
        )
        for value_type, df in readings_by_type.items()
    )
    latest_exprs = [
        newest(col(value_type))["value"].alias(value_type)
        for value_type in readings_by_type
    ]
    latest_rows = (
        readings_df.groupBy(*reversed(SIGNAL_KEYS), "value_type")
        .agg(*latest_exprs)
        .collect()
    )
    return {
        Signal(row.variable_name, row.value_type, row.system_name): row[row.value_type]
        for row in latest_rows
    }
