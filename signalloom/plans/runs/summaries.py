"""Signal aggregations per run or mode. Each takes valid readings and a DataFrame of intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    stddev_samp,
    when,
)

from signalloom.functions.instants import (
    MIN_TS_NS,
    SECOND,
    Duration,
    bin_index,
    duration_ns,
)
from signalloom.functions.readings import SIGNAL_KEYS, is_finite, newest
from signalloom.operators.dedup import samples_by_signal
from signalloom.operators.fill import with_valid_until
from signalloom.operators.intervals import IntervalIndex, join_intervals, trim_overlaps
from signalloom.operators.series import Series, previous
from signalloom.operators.skew import aggregate_by


def compute_interval_statistics(
    readings: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each signal's count, mean, standard deviation, min, max and last value over each key's intervals."""
    interval_samples = join_intervals(
        samples_by_signal(readings), trim_overlaps(intervals, keys)
    )
    return interval_samples.groupBy(*keys, *SIGNAL_KEYS).agg(
        count("*").alias("n_samples"),
        avg("reading").alias("mean_reading"),
        stddev_samp("reading").alias("std_reading"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        max_by("reading", "ts_ns").alias("last_reading"),
    )


def compute_time_weighted_means(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each signal's mean per completed run, weighting each reading by how long it was in effect."""
    return (
        _compute_run_overlaps(readings, runs)
        .groupBy("run_no", *SIGNAL_KEYS)
        .agg(
            F.sum("shared_ns").alias("covered_ns"),
            (F.sum(col("reading") * col("shared_ns")) / F.sum("shared_ns")).alias(
                "weighted_mean"
            ),
        )
    )


def compute_dwell_times(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute how long each signal held each ``reading`` per completed run, also as a fraction of the run."""
    run_duration_ns = F.max(col("end_ns") - col("start_ns"))
    return (
        _compute_run_overlaps(readings, runs)
        .groupBy("run_no", *SIGNAL_KEYS, "reading")
        .agg(
            F.sum("shared_ns").alias("dwell_ns"),
            (F.sum("shared_ns") / run_duration_ns).alias("run_share"),
        )
    )


def compute_integrals(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each signal's trapezoidal integral per run (time in seconds) and its running total across runs."""
    sample_pairs = join_intervals(_with_previous_sample(readings), runs).where(
        col("before.ts_ns") >= col("start_ns")
    )
    delta_ns = col("ts_ns") - col("before.ts_ns")
    run_integrals = sample_pairs.groupBy("run_no", *SIGNAL_KEYS).agg(
        (count("*") + 1).alias("n_samples"),
        F.sum(delta_ns).alias("span_ns"),
        F.sum((col("reading") + col("before.value")) / 2 * (delta_ns / SECOND)).alias(
            "integral"
        ),
    )
    # Each signal now has one row per run, so high-volume signals cannot skew this window.
    cumulative_window = Window.partitionBy(*SIGNAL_KEYS).orderBy("run_no")
    return run_integrals.withColumn(
        "running_integral", F.sum("integral").over(cumulative_window)
    )


def compute_counter_increases(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each counter's increase per run as an exact integer, treating any decrease as a reset to zero."""
    reading = col("reading")
    previous_reading = col("before.value")
    is_reset = reading < previous_reading
    return (
        join_intervals(_with_previous_sample(readings), runs)
        .groupBy("run_no", *SIGNAL_KEYS)
        .agg(
            count("*").alias("n_steps"),
            count_if(is_reset).alias("n_resets"),
            F.sum(when(is_reset, reading).otherwise(reading - previous_reading)).alias(
                "gain"
            ),
        )
    )


def get_snapshots(readings: DataFrame, snapshot_times: DataFrame) -> DataFrame:
    """Return every signal's latest ``reading`` and its ``age_ns`` as of each ``start_ns`` in ``snapshot_times``.

    Only a signal's last sample between consecutive snapshots matters, so the readings are
    pre-aggregated to at most one per signal and snapshot before the shuffle.
    """
    boundaries = Series.collapse(
        snapshot_times.select(col("start_ns").alias("end_ns")), (), {}, order="end_ns"
    )
    lookback_intervals = boundaries.scan(start_ns=previous(col("end_ns") + 1)).table()
    lookback_intervals = lookback_intervals.withColumn(
        "start_ns", coalesce("start_ns", lit(MIN_TS_NS))
    )
    interval_readings = join_intervals(readings, lookback_intervals, end_included=True)
    latest_readings = (
        aggregate_by(
            interval_readings, [*SIGNAL_KEYS, "end_ns"], last=newest(col("reading"))
        )
        .select(*SIGNAL_KEYS, "last.ts_ns", col("last.value").alias("reading"))
        .withColumn(
            "until_ns",
            lead("ts_ns").over(Window.partitionBy(*SIGNAL_KEYS).orderBy("ts_ns")),
        )
    )
    snapshot_index = IntervalIndex.of(
        snapshot_times.withColumn("end_ns", col("start_ns")), end_included=True
    )
    return snapshot_index.overlapping(latest_readings, "ts_ns", "until_ns").select(
        *snapshot_times.drop("end_ns").columns,
        *SIGNAL_KEYS,
        "reading",
        (col("start_ns") - col("ts_ns")).alias("age_ns"),
    )


def overlay_periods(
    readings: DataFrame, periods: DataFrame, step: Duration
) -> DataFrame:
    """Align periods by start time and compute the mean and min/max envelope per signal and ``step_no``.

    Each period is averaged separately first, so all periods have equal weight.
    """
    step_no = bin_index(col("ts_ns"), duration_ns(step), col("start_ns")).alias(
        "step_no"
    )
    grouped_samples = get_samples_in_periods(readings, periods).groupBy(
        *periods.columns, *SIGNAL_KEYS, step_no
    )
    return (
        grouped_samples.agg(avg("reading").alias("level"))
        .groupBy(*SIGNAL_KEYS, "step_no")
        .agg(
            count("*").alias("n_periods"),
            avg("level").alias("mean_level"),
            F.min("level").alias("min_level"),
            F.max("level").alias("max_level"),
        )
    )


def compute_element_changes(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` finite element per period, vector signal and position with at least two."""
    keys = [*periods.columns, *SIGNAL_KEYS]
    elements = get_samples_in_periods(readings, periods).select(
        *keys, "ts_ns", posexplode("reading").alias("pos", "element")
    )
    changes = (
        elements.where(is_finite(col("element")))
        .groupBy(*keys, "pos")
        .agg(
            count("*").alias("n_elements"),
            min_by("element", "ts_ns").alias("first"),
            max_by("element", "ts_ns").alias("last"),
            (F.max("ts_ns") - F.min("ts_ns")).alias("span_ns"),
        )
    )
    return changes.where(col("n_elements") >= 2)


def get_samples_in_periods(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the deduplicated samples in each period, joining first to avoid shuffling rows outside the periods."""
    grouped_readings = join_intervals(readings, periods).groupBy(
        *periods.columns, *SIGNAL_KEYS, "ts_ns"
    )
    return grouped_readings.agg(min_by("reading", "logged_at").alias("reading"))


def _with_previous_sample(readings: DataFrame) -> DataFrame:
    """Add the previous sample as ``before``, dropping each signal's first sample."""
    lagged_series = Series.of_samples(readings).scan(
        before=previous("reading", stamp=True)
    )
    return lagged_series.table().where(col("before").isNotNull())


def _compute_run_overlaps(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each sample to the completed runs its validity interval overlaps; ``shared_ns`` is the overlap length."""
    overlaps = IntervalIndex.of(runs).overlapping(
        with_valid_until(readings), "ts_ns", "until_ns"
    )
    return overlaps.withColumn(
        "shared_ns", least("until_ns", "end_ns") - greatest("ts_ns", "start_ns")
    )
