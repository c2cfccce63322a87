"""Predefined model-fitting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, transform

from signalloom.functions.instants import to_ns
from signalloom.functions.readings import DEVICE_KEYS, SAMPLE_KEYS
from signalloom.functions.vectors import element_sum, is_complete_vector
from signalloom.operators.dedup import samples
from signalloom.operators.intervals import join_intervals, trim_overlaps
from signalloom.operators.reshape import with_device
from signalloom.operators.series import Series
from signalloom.operators.states import forward_fill_states
from signalloom.plans.models import calibration, regression, shapes, warning
from signalloom.plans.ring import (
    DEVICE_FIELDS,
    LAST_WEEK_START,
    MACHINE_SIGNALS,
    PROFILE_POINTS,
    N_SLOTS,
    machine_layout,
)
from signalloom.plans.runs.records import get_mode_periods
from signalloom.session import checkpoint_table
from signalloom.sources.archive import Archive


def charge_lifetime_fit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate each beam's lifetime per STABLE period by fitting an exponential decay to its charge."""
    archive = Archive(spark, archive_dir)
    charges = archive.readings("scalar").where(
        MACHINE_SIGNALS["charge_a"].selects() | MACHINE_SIGNALS["charge_b"].selects()
    )
    return regression.fit_lifetimes(
        charges, get_mode_periods(archive, "STABLE"), min_points=5
    ).drop("end_ns", "system_name")


def device_response_fit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Fit each device's linear calibration from measurement to drive, robust to sensor spikes."""
    layout = {"x": DEVICE_FIELDS["measured"], "y": DEVICE_FIELDS["drive"]}
    points = Series.of_cells(
        with_device(Archive(spark, archive_dir).cells(layout)), layout, DEVICE_KEYS
    )
    return calibration.fit_robust_lines(
        points.where(col("x").isNotNull() & col("y").isNotNull()), min_points=10
    )


def profile_shape_clusters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Normalise all complete beam profiles to unit area and group them into four clusters by shape."""
    profile, area = col("reading"), col("area")
    profiles = samples(Archive(spark, archive_dir).readings(DEVICE_FIELDS["profile"]))
    complete_profiles = profiles.where(
        is_complete_vector(profile, PROFILE_POINTS)
    ).withColumn("area", element_sum(profile))
    normalised_profiles = complete_profiles.where(area > 0).select(
        *SAMPLE_KEYS, transform(profile, lambda point: point / area).alias("shape")
    )
    return shapes.cluster_vectors(normalised_profiles, "shape", k=4)


def slot_pattern_components(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the top three principal components of the charge across the ring's slots."""
    charges = samples(Archive(spark, archive_dir).readings(MACHINE_SIGNALS["charges"]))
    components = shapes.compute_principal_components(
        charges.where(is_complete_vector(col("reading"), N_SLOTS)), "reading", k=3
    )
    return components.withColumnRenamed("mean", "mean_charge")


def event_rate_model(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Model the event rate in STABLE periods from beam charges and focus, and predict it for the last week."""
    archive = Archive(spark, archive_dir)
    feature_cols = ["charge_a", "charge_b", "focus"]
    filled_df = (
        forward_fill_states(
            archive.cells(machine_layout(*feature_cols, "rate")), feature_cols, ["rate"]
        )
        .table()
        .dropna()
    )
    stable_df = join_intervals(
        filled_df.where(least(*feature_cols, "rate") > 0),
        trim_overlaps(get_mode_periods(archive, "STABLE")),
    )
    dataset = checkpoint_table(stable_df.select("ts_ns", *feature_cols, "rate"))
    is_train = col("ts_ns") < to_ns(LAST_WEEK_START)
    prediction = regression.fit_power_law(
        dataset.where(is_train), feature_cols, "rate", min_cases=10
    )
    if prediction is None:
        return dataset.where(lit(False)).withColumn("predicted_rate", col("rate"))
    return dataset.where(~is_train).withColumn("predicted_rate", prediction)


def fault_early_warning(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Train on three weeks of faults and score the fault risk of each temperature sample in the last week."""
    archive = Archive(spark, archive_dir)
    split_ns = to_ns(LAST_WEEK_START)
    temperatures = archive.readings(DEVICE_FIELDS["temperature"])
    statuses = archive.readings(DEVICE_FIELDS["status"])
    dataset = checkpoint_table(warning.build_fault_cases(temperatures, statuses))
    risk = warning.fit_risk_model(dataset.where(col("next_ns") < split_ns))
    return dataset.where(col("ts_ns") >= split_ns).select(
        *DEVICE_KEYS, "ts_ns", "faulted", risk.alias("risk")
    )
