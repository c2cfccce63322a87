"""Predefined streaming jobs. Each processes all available data, then returns its result table.

When rerun with the same ``target``, a job resumes from its checkpoint. Without a ``target``, it starts
from the beginning in a new directory under the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.plans.ring import MACHINE_SIGNALS, device_layout
from signalloom.session import new_scratch_path
from signalloom.sources.archive import Archive, union_by_name, usable
from signalloom.streaming.joins import MeasurementsWithStatus, NearbyPairs
from signalloom.streaming.runs import RunPartitionedRows, RunIntervals
from signalloom.streaming.summaries import BinMeans, LastValues, LoggingSessions


def stream_subsample_scalar(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the five-minute means of all scalar signals."""
    means = BinMeans(spark, target or new_scratch_path(spark, "bin-means"), "5min")
    return means.catch_up(Archive(spark, archive_dir).stream("scalar"))


def stream_last_values(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a table with the latest value of every scalar signal."""
    last_values = LastValues(spark, target or new_scratch_path(spark, "last-values"))
    return last_values.catch_up(Archive(spark, archive_dir).stream("scalar"))


def stream_logging_sessions(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionise each scalar signal, starting a new session after a gap of more than ten minutes."""
    sessions = LoggingSessions(
        spark, target or new_scratch_path(spark, "logging-sessions"), "600s"
    )
    return sessions.catch_up(Archive(spark, archive_dir).stream("scalar"))


def stream_run_intervals(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain run intervals from the run number signal, so that completed runs can be stored."""
    intervals = RunIntervals(spark, target or new_scratch_path(spark, "run-intervals"))
    return intervals.catch_up(
        Archive(spark, archive_dir)
        .stream("long")
        .where(MACHINE_SIGNALS["run_no"].selects())
    )


def stream_run_store(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Store deduplicated scalar rows partitioned by run and mode, and count the stored rows per signal."""
    archive = Archive(spark, archive_dir)
    stored_df = RunPartitionedRows(
        spark, target or new_scratch_path(spark, "filed-rows"), archive
    ).catch_up(archive.stream("scalar"))
    return stored_df.groupBy("run_no", "mode_name", *SIGNAL_KEYS).agg(
        count("*").alias("n_rows"),
        F.min("ts_ns").alias("first_ns"),
        F.max("ts_ns").alias("last_ns"),
    )


def stream_pair_alignment(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Join the two beams' charge samples within a one-millisecond tolerance and compute their ratio."""
    output_path = target or new_scratch_path(spark, "charge-pairs")
    pairs = NearbyPairs(
        spark,
        output_path,
        MACHINE_SIGNALS["charge_a"],
        MACHINE_SIGNALS["charge_b"],
        "1ms",
    )
    paired_df = pairs.catch_up(Archive(spark, archive_dir).stream("scalar")).withColumn(
        "ratio", try_divide("a", "b")
    )
    return paired_df.withColumnsRenamed({"a": "charge_a", "b": "charge_b"})


def stream_state_enrich(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich each measurement with its device's status as of that timestamp, even if the status arrives late."""
    archive = Archive(spark, archive_dir)
    stream = union_by_name(
        usable(
            archive.stream(field.value_type).where(field.selects())
        ).withColumnRenamed("reading", column)
        for column, field in device_layout("measured", "status").items()
    )
    return MeasurementsWithStatus(
        spark, target or new_scratch_path(spark, "enriched")
    ).catch_up(stream)
