"""Predefined jobs for runs and modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.operators.intervals import split_into_chunks, join_intervals
from signalloom.plans.ring import DEVICE_FIELDS, MACHINE_SIGNALS
from signalloom.plans.runs import records, summaries
from signalloom.sources.archive import VALUE_TYPES, Archive, union_by_name

# 2^14 HyperLogLog registers give the distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def run_timeline(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the start, end and duration of every run and of its modes in chronological order."""
    return records.build_run_timeline(Archive(spark, archive_dir))


def run_intervals_from_signal(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Derive run intervals from changes in the logged run number, and flag the last completed run."""
    run_numbers = Archive(spark, archive_dir).readings(MACHINE_SIGNALS["run_no"])
    return records.with_durations(
        records.derive_run_intervals(run_numbers).drop("n_instants")
    )


def recent_run_intervals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return logged runs started shortly before 21 March, extending the lookback to include a completed run."""
    recent_runs = records.recent_runs(
        Archive(spark, archive_dir),
        MACHINE_SIGNALS["run_no"],
        "2025-03-21 00:00:00.000417331",
    )
    return recent_runs.select("run_no", "start_ns", "end_ns", "duration_h")


def run_time_chunks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Split completed runs into 100-hour chunks and count the scalar rows in each to estimate download sizes."""
    archive = Archive(spark, archive_dir)
    chunks = split_into_chunks(records.get_completed_runs(archive), "100h")
    counts = (
        join_intervals(archive.raw("scalar"), chunks)
        .groupBy("run_no", "chunk_no")
        .count()
    )
    return chunks.join(counts, ["run_no", "chunk_no"], "left").select(
        "run_no",
        "chunk_no",
        col("start_ns").alias("chunk_start_ns"),
        col("end_ns").alias("chunk_end_ns"),
        zeroifnull("count").alias("n_rows"),
    )


def approx_frame_sizes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the row and column counts of a wide table for each run and system."""
    archive = Archive(spark, archive_dir)

    def estimate_distinct_count(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(column), SKETCH_BITS))

    raw_df = union_by_name(
        archive.raw(value_type).select(*SIGNAL_KEYS, "ts_ns")
        for value_type in VALUE_TYPES
    )
    return (
        join_intervals(raw_df, records.get_completed_runs(archive))
        .groupBy("run_no", "system_name")
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct_count("ts_ns").alias("est_instants"),
            estimate_distinct_count("variable_name").alias("est_signals"),
        )
    )


def run_mode_statistics(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarise every scalar signal per run and mode, combining repeated periods of the same mode."""
    archive = Archive(spark, archive_dir)
    mode_periods = archive.table("run_modes")
    return summaries.compute_interval_statistics(
        archive.readings("scalar"), mode_periods, ["run_no", "mode_name"]
    )


def run_time_weighted_means(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each scalar signal's time-weighted mean per completed run, so bursts of samples don't dominate."""
    archive = Archive(spark, archive_dir)
    return summaries.compute_time_weighted_means(
        archive.readings("scalar"), records.get_completed_runs(archive)
    )


def run_integrals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Integrate every scalar signal per completed run and cumulatively, e.g. to get event counts from a rate."""
    archive = Archive(spark, archive_dir)
    return summaries.compute_integrals(
        archive.readings("scalar"), records.get_completed_runs(archive)
    )


def status_dwell_per_run(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the time each device spent in each status during each completed run."""
    archive = Archive(spark, archive_dir)
    dwell_times = summaries.compute_dwell_times(
        archive.readings(DEVICE_FIELDS["status"]), records.get_completed_runs(archive)
    )
    return dwell_times.withColumnRenamed("reading", "status")


def counter_increase_per_run(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each device's total pulse count per completed run, accounting for counter resets."""
    archive = Archive(spark, archive_dir)
    return summaries.compute_counter_increases(
        archive.readings(DEVICE_FIELDS["pulses"]), records.get_completed_runs(archive)
    )


def values_at_stable_start(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the value and age of every scalar signal as of the start of each STABLE period."""
    archive = Archive(spark, archive_dir)
    return summaries.get_snapshots(
        archive.readings("scalar"), records.get_mode_periods(archive, "STABLE")
    )


def ramp_overlay(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Align completed ramps by start time and compute each signal's per-minute mean profile and envelope."""
    archive = Archive(spark, archive_dir)
    profiles = summaries.overlay_periods(
        archive.readings("scalar"),
        records.get_mode_periods(archive, "RAMP", closed_only=True),
        "1min",
    )
    return profiles.withColumnsRenamed({"step_no": "minute_no", "n_periods": "n_ramps"})


def slot_charge_survival(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the fraction of each slot's charge remaining at the end of each STABLE period."""
    archive = Archive(spark, archive_dir)
    periods = records.get_mode_periods(archive, "STABLE", closed_only=True)
    first_charge = col("first")
    last_charge = col("last")
    return summaries.compute_element_changes(
        archive.readings(MACHINE_SIGNALS["charges"]), periods
    ).select(
        "run_no",
        "start_ns",
        "pos",
        "n_elements",
        first_charge.alias("first_charge"),
        last_charge.alias("last_charge"),
        "span_ns",
        when(first_charge > 0, last_charge / first_charge).alias("survival"),
    )
