"""Predefined jobs for analysing device behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.operators.series import Series
from signalloom.operators.states import run_length_encode
from signalloom.plans.catalog.lookup import get_selected_members
from signalloom.plans.devices.behaviour import find_excursions, compute_scan_moments
from signalloom.plans.devices.faults import find_cascades, extract_fault_context
from signalloom.plans.ring import DEVICE_FIELDS, device_layout
from signalloom.sources.archive import Archive


def state_intervals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run-length encode every string signal into intervals of constant value."""
    return run_length_encode(
        Series.of_samples(Archive(spark, archive_dir).readings("string")), "reading"
    ).select(
        *SIGNAL_KEYS,
        col("first_ns").alias("start_ns"),
        col("next_ns").alias("end_ns"),
        "reading",
        col("previous").alias("previous_reading"),
        col("n_rows").alias("n_instants"),
    )


def setpoint_excursions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find intervals where a device's measurement deviates from its setpoint by more than five percent."""
    return find_excursions(
        Archive(spark, archive_dir).cells(device_layout("setpoint", "measured")),
        tolerance=0.05,
    )


def fault_context_extract(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Extract a device's scalar signals from a minute before to a minute after each of its faults."""
    archive = Archive(spark, archive_dir)
    return extract_fault_context(
        archive.readings("scalar"), archive.readings(DEVICE_FIELDS["status"]), "60s"
    )


def fault_cascades(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group faults at most 30 seconds apart on related devices into cascades, and identify each cascade's first fault."""
    archive = Archive(spark, archive_dir)
    return find_cascades(
        archive.readings(DEVICE_FIELDS["status"]), get_selected_members(archive), "30s"
    )


def profile_moments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the beam's centre and width from each scan's positions and amplitudes."""
    return compute_scan_moments(
        Archive(spark, archive_dir).cells(device_layout("profile", "positions")),
        min_points=3,
    )
