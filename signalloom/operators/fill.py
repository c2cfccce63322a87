"""Fill missing time series values by forward fill, backward fill or interpolation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, timestamp_micros, when
from pyspark.sql.types import ArrayType, NumericType

from signalloom.functions.instants import Duration, Instant, duration_ns, to_ns
from signalloom.functions.readings import (
    SIGNAL_KEYS,
    is_usable,
    newest,
    interpolate_linear,
    nan_to_null,
    timestamped_value,
    unwrap_vector,
)
from signalloom.operators.intervals import join_windows
from signalloom.operators.series import (
    Series,
    backward_fill_scan,
    forward_fill_scan,
    next_value_scan,
    previous,
)
from signalloom.operators.skew import aggregate_by
from signalloom.session import checkpoint_table
from signalloom.sources.archive import union_by_name


def forward_fill(series: Series, columns: Iterable[str]) -> Series:
    """Replace missing values (null or NaN) with the last known value in the same column."""
    return series.scan(**{name: forward_fill_scan(name) for name in columns})


def backward_fill(series: Series, columns: Iterable[str]) -> Series:
    """Replace missing values (null or NaN) with the next known value in the same column."""
    return series.scan(**{name: backward_fill_scan(name) for name in columns})


def union_forward_fill(
    dfs: Sequence[DataFrame], columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Union DataFrames into one row per key and timestamp, then forward-fill each column.

    If a cell has multiple values, the one with the earliest ``logged_at`` is kept. If any input lacks
    that column, earlier DataFrames in ``dfs`` take precedence instead.
    """
    if not all("logged_at" in df.columns for df in dfs):
        dfs = [
            df.withColumn("logged_at", timestamp_micros(lit(rank)))
            for rank, df in enumerate(dfs)
        ]
    return forward_fill(
        Series.of_cells(union_by_name(dfs), columns, keys), columns
    ).table()


def fill_nearest(series: Series, column: str, tolerance: Duration) -> Series:
    """Replace a column with its nearest known value in time, as a struct of ``ts_ns`` and ``value``.

    Ties resolve to the earlier value. The result is null if there is no value within ``tolerance``.
    """
    before = col("_before")
    after = col("_after")
    tolerance_ns = duration_ns(tolerance)
    gap_before = col("ts_ns") - before["ts_ns"]
    gap_after = after["ts_ns"] - col("ts_ns")
    nearest = when(gap_before <= least(gap_after, lit(tolerance_ns)), before).when(
        gap_after <= tolerance_ns, after
    )
    with_neighbours = series.scan(
        _before=forward_fill_scan(column, stamp=True),
        _after=next_value_scan(column, stamp=True),
    )
    return with_neighbours.with_columns(**{column: nearest}).drop("_before", "_after")


def interpolate(series: Series, columns: Iterable[str]) -> Series:
    """Fill interior gaps in numeric or vector columns by linear interpolation over time, without extrapolating.

    Existing values are preserved. Vectors are interpolated element-wise.
    """
    neighbour_scans, fill_exprs = {}, {}
    for index, name in enumerate(columns):
        data_type = series.rows.schema[name].dataType
        current_value = nan_to_null(series.rows, name)
        if not isinstance(data_type, NumericType | ArrayType):
            raise TypeError(
                f"column {name!r} is of type {data_type.simpleString()} and can't be interpolated"
            )
        before = f"_before{index}"
        after = f"_after{index}"
        neighbour_scans |= {
            before: previous(name, stamp=True),
            after: next_value_scan(name, stamp=True),
        }
        interpolated = interpolate_linear(
            col("ts_ns"),
            col(before),
            col(after),
            vectors=isinstance(data_type, ArrayType),
        )
        fill_exprs[name] = coalesce(current_value, interpolated)
    return (
        series.scan(**neighbour_scans).with_columns(**fill_exprs).drop(*neighbour_scans)
    )


def interpolate_to_shared_timestamps(readings: DataFrame) -> DataFrame:
    """Interpolate each signal onto the timestamps of all signals in its system, within its own time range.

    This is the long-format equivalent of :func:`interpolate`, for any number of scalar or vector signals.
    The result has one row per signal and timestamp, with ``reading`` and ``is_interpolated``.
    """
    is_vector = isinstance(readings.schema["reading"].dataType, ArrayType)
    samples = checkpoint_table(
        Series.of_samples(readings)
        .scan(after=next_value_scan("reading", stamp=True))
        .table()
    )
    gaps = samples.select(
        *SIGNAL_KEYS,
        timestamped_value(col("reading")).alias("before"),
        "after",
        (col("ts_ns") + 1).alias("first_ns"),
        (col("after.ts_ns") - 1).alias("last_ns"),
    )
    gap_timestamps = join_windows(
        samples.select("system_name", "ts_ns").distinct(), gaps, ["system_name"]
    )
    interpolated = interpolate_linear(
        col("ts_ns"), col("before"), col("after"), vectors=is_vector
    )
    return samples.select(
        *SIGNAL_KEYS, "ts_ns", "reading", lit(False).alias("is_interpolated")
    ).union(gap_timestamps.select(*SIGNAL_KEYS, "ts_ns", interpolated, lit(True)))


def latest_readings_as_of(df: DataFrame, as_of: Instant) -> DataFrame:
    """Return each signal's latest usable reading at or before ``as_of``, as ``last_ns`` and ``reading``.

    Both columns are null for a signal that has rows but no qualifying reading.
    """
    reading = col("reading")
    data_type = df.schema["reading"].dataType
    is_eligible = is_usable(reading, data_type) & (col("ts_ns") <= to_ns(as_of))
    latest_df = aggregate_by(
        df,
        SIGNAL_KEYS,
        found=newest(when(is_eligible, unwrap_vector(reading, data_type))),
    )
    return latest_df.select(
        *SIGNAL_KEYS,
        col("found.ts_ns").alias("last_ns"),
        col("found.value").alias("reading"),
    )


def with_valid_until(readings: DataFrame) -> DataFrame:
    """Add ``until_ns`` to each sample: the timestamp of the signal's next sample, or null for the last one."""
    return Series.of_samples(readings).scan(until_ns=next_value_scan("ts_ns")).table()
