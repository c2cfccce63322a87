"""Consistency checks within the signal log and against the run records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_multiply

from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.operators.intervals import join_intervals
from signalloom.operators.series import Series, next_value_scan
from signalloom.operators.states import StateLog
from signalloom.operators.statistics import with_median
from signalloom.sources.archive import Archive, Signal


def find_gaps(readings: DataFrame, factor: int) -> DataFrame:
    """Return the gaps between consecutive samples that exceed ``factor`` times the signal's median spacing."""
    spacings = Series.of_samples(readings).apart(_compute_sample_spacings)
    return spacings.where(col("gap_ns") > try_multiply("median", lit(factor))).select(
        *SIGNAL_KEYS,
        col("ts_ns").alias("start_ns"),
        (col("ts_ns") + col("gap_ns")).alias("end_ns"),
        "gap_ns",
        col("median").alias("usual_ns"),
    )


def audit_modes(
    archive: Archive, df: DataFrame, run_signal: Signal, mode_signal: Signal
) -> DataFrame:
    """Count the rows in each recorded mode period, and those whose logged run or mode does not match it."""
    mode_periods = archive.table("run_modes")
    state_signals = {"logged_run": run_signal, "logged_mode": mode_signal}
    joined_df = join_intervals(
        StateLog.of(archive, state_signals).attach(df.select("ts_ns")), mode_periods
    )
    counts = joined_df.groupBy("run_no", "start_ns").agg(
        count("*").alias("n_rows"),
        count_if(~col("logged_run").eqNullSafe(col("run_no"))).alias("n_other_run"),
        count_if(~col("logged_mode").eqNullSafe(col("mode_name"))).alias(
            "n_other_mode"
        ),
    )
    return (
        mode_periods.drop("end_ns")
        .join(counts, ["run_no", "start_ns"], "left")
        .fillna(0)
    )


def _compute_sample_spacings(samples: Series) -> DataFrame:
    """Compute the time from each sample to the next, along with the median spacing per signal."""
    samples_with_next = (
        samples.drop("reading")
        .scan(next_ns=next_value_scan("ts_ns"))
        .where(col("next_ns").isNotNull())
    )
    return with_median(
        samples_with_next.with_columns(gap_ns=col("next_ns") - col("ts_ns")).drop(
            "next_ns"
        ),
        "gap_ns",
    )
