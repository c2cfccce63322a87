"""Predefined data quality checks for the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, try_divide, when

from signalloom.functions.readings import is_finite
from signalloom.functions.vectors import finite_sum
from signalloom.operators.dedup import find_conflicts, keep_first
from signalloom.operators.fill import fill_nearest
from signalloom.operators.series import Series
from signalloom.operators.statistics import sigma_clip
from signalloom.plans.quality.audits import audit_modes, find_gaps
from signalloom.plans.quality.validation import validate_archive
from signalloom.plans.ring import MACHINE_SIGNALS, machine_layout
from signalloom.session import new_scratch_path, map_concurrently
from signalloom.sources.archive import VALUE_TYPES, Archive, union_by_name

# Slightly above 3, so rounding error cannot clip a sample at exactly three standard deviations.
CLIP_SIGMAS = 3.000001


def archive_validation(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Write the valid rows of each signal table, quarantine the rest with a reason, and count both."""
    return validate_archive(
        Archive(spark, archive_dir), target or new_scratch_path(spark, "validated")
    )


def dedup_keep_first(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate scalar rows by signal and timestamp, keeping the first to arrive regardless of its reading."""
    return keep_first(Archive(spark, archive_dir).raw("scalar"), count_dropped=True)


def pivot_conflicts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report duplicate (signal, timestamp) keys that would make a strict pivot fail."""
    archive = Archive(spark, archive_dir)

    def find_conflicts_for_type(value_type: str) -> DataFrame:
        return find_conflicts(archive.raw(value_type)).select(
            lit(value_type).alias("value_type"), "*"
        )

    return union_by_name(map_concurrently(spark, find_conflicts_for_type, VALUE_TYPES))


def logging_gaps(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find gaps ten times longer than a scalar signal's typical interval, where filled values are unreliable."""
    return find_gaps(Archive(spark, archive_dir).readings("scalar"), factor=10)


def mode_signal_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the scalar rows for which the logged run and mode signals disagree with the run records."""
    archive = Archive(spark, archive_dir)
    return audit_modes(
        archive,
        archive.raw("scalar"),
        MACHINE_SIGNALS["run_no"],
        MACHINE_SIGNALS["mode_name"],
    )


def vector_sum_check(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare the sum of the slot charges with the total charge monitor's nearest sample within a second."""
    charges = col("charges")
    n_filled_slots = size(
        F.filter(charges, lambda charge: is_finite(charge) & (charge > 0))
    )
    slot_stats = when(
        charges.isNotNull(),
        struct(
            finite_sum(charges).alias("slot_sum"), n_filled_slots.alias("filled_slots")
        ),
    )
    cells = (
        Archive(spark, archive_dir)
        .cells(machine_layout("charges", "charge_a"))
        .withColumn("slots", slot_stats)
    )
    series = fill_nearest(
        Series.of_cells(cells, ["slots", "charge_a"]), "charge_a", "1s"
    )
    return (
        series.table()
        .where(col("slots").isNotNull())
        .select(
            "ts_ns",
            "slots.*",
            col("charge_a.value").alias("charge_a"),
            (col("charge_a.ts_ns") - col("ts_ns")).alias("offset_ns"),
            try_divide("slots.slot_sum", "charge_a.value").alias("ratio"),
        )
    )


def sigma_clipped_baseline(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate each scalar signal's baseline and noise with up to five passes of 3-sigma clipping."""
    return sigma_clip(
        Series.of_samples(Archive(spark, archive_dir).readings("scalar")),
        CLIP_SIGMAS,
        max_passes=5,
    )
