"""Detect setpoint excursions and compute beam profile moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, lit, size, sqrt, transform

from signalloom.functions.readings import DEVICE_KEYS, is_finite
from signalloom.functions.vectors import element_sum
from signalloom.operators.reshape import align, with_device
from signalloom.operators.states import forward_fill_states, run_length_encode


def find_excursions(cells: DataFrame, tolerance: float) -> DataFrame:
    """Find intervals where ``measured`` deviates from the active ``setpoint`` by more than the relative ``tolerance``."""
    merged = forward_fill_states(
        with_device(cells), ["setpoint"], ["measured"], DEVICE_KEYS
    )
    error = F.abs(col("measured") - col("setpoint"))
    exceeds_tolerance = coalesce(error > tolerance * F.abs("setpoint"), lit(False))
    flagged = merged.where(col("measured").isNotNull()).with_columns(
        max_error=error, is_off=exceeds_tolerance
    )
    excursions = run_length_encode(flagged, "is_off", peaks=["max_error"]).where(
        col("is_off")
    )
    return excursions.select(
        *DEVICE_KEYS,
        "first_ns",
        "last_ns",
        col("n_rows").alias("n_samples"),
        "max_error",
        col("next_ns").alias("recovered_ns"),
    )


def compute_scan_moments(cells: DataFrame, min_points: int) -> DataFrame:
    """Compute each scan's area, centre and width, weighting ``positions`` by the positive ``profile`` elements."""
    points, area = col("points"), col("area")
    scans = align(with_device(cells), ["profile", "positions"], DEVICE_KEYS)
    valid_points = F.filter(
        arrays_zip("profile", "positions"),
        lambda p: is_finite(p.profile) & (p.profile > 0) & is_finite(p.positions),
    )
    variance_terms = transform(
        points, lambda p: p.profile * F.pow(p.positions - col("centre"), 2)
    )
    return (
        scans.select(*DEVICE_KEYS, "ts_ns", valid_points.alias("points"))
        .where(size(points) >= min_points)
        .withColumns({"n_points": size(points), "area": element_sum(points.profile)})
        .withColumn(
            "centre",
            element_sum(transform(points, lambda p: p.profile * p.positions)) / area,
        )
        .withColumn("width", sqrt(element_sum(variance_terms) / area))
        .drop("points")
    )
