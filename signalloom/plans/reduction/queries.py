"""Predefined jobs that downsample, aggregate or smooth signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    percentile_approx,
    posexplode,
    rand,
    when,
)

from signalloom.functions.instants import HOUR, bin_centre
from signalloom.functions.readings import DEVICE_KEYS, SIGNAL_KEYS
from signalloom.operators import deadband
from signalloom.operators.dedup import keep_first
from signalloom.operators.resample import (
    decimate,
    decimate_instants,
    onto_grid,
    subsample,
)
from signalloom.operators.reshape import with_device
from signalloom.operators.rolling import compute_rolling_statistics
from signalloom.operators.series import Series
from signalloom.operators.skew import aggregate_by
from signalloom.operators.spectra import find_spectrum_peaks
from signalloom.plans.extraction.scans import with_entity_names
from signalloom.plans.reduction.pyramid import write_pyramid
from signalloom.plans.ring import (
    ARCHIVE_END,
    ARCHIVE_START,
    DEVICE_FIELDS,
    device_layout,
)
from signalloom.session import new_scratch_path
from signalloom.sources.archive import Archive

# Origin of the five-minute bins: the first tick of the machine clock.
GRID_START = "2025-03-01 00:00:00.000417331"
SEED = 20250301
# The rank error of an approximate quantile is at most n_readings / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def decimate_random(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return a random 10% sample of the scalar rows for quick exploration."""
    return decimate(Archive(spark, archive_dir).raw("scalar"), 0.1, SEED)


def decimate_repeatable(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return all scalar rows for a deterministic 10% sample of the timestamps."""
    return decimate_instants(Archive(spark, archive_dir).raw("scalar"), 0.1)


def decimated_means(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the mean of each signal with at least 200 readings from a random 10% sample."""
    sampled_reading = when(rand(SEED) < 0.1, col("reading"))
    readings = (
        Archive(spark, archive_dir)
        .readings("scalar")
        .select(*SIGNAL_KEYS, sampled_reading.alias("drawn"))
    )
    estimates = readings.groupBy(*SIGNAL_KEYS).agg(
        count("*").alias("n_readings"),
        count("drawn").alias("n_sampled"),
        avg("drawn").alias("est_mean"),
    )
    return estimates.where(col("n_readings") >= 200)


def approx_signal_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate each scalar signal's median and its 1st and 99th percentiles with a mergeable sketch."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    percentiles = percentile_approx(
        "reading", list(probabilities.values()), QUANTILE_ACCURACY
    )
    quantiles = {name: percentiles[index] for index, name in enumerate(probabilities)}
    return aggregate_by(
        Archive(spark, archive_dir).readings("scalar"),
        SIGNAL_KEYS,
        n_readings=count("*"),
        **quantiles,
    )


def subsample_scalar(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Downsample every scalar and integer signal to five-minute means."""
    archive = Archive(spark, archive_dir)
    integer_df = archive.raw("long").withColumn(
        "reading", col("reading").cast("double")
    )
    return subsample(
        archive.raw("scalar").unionByName(integer_df), GRID_START, ARCHIVE_END, "5min"
    )


def subsample_entities(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Treat entity records as signals named ``<device>:<property>``, and downsample them to five-minute means.

    Records missing either key are averaged under a null name.
    """
    records = with_entity_names(
        Archive(spark, archive_dir).table("entity_records"), ["device", "property"]
    )
    return subsample(records, width="5min")


def subsample_vector_mean(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Downsample every vector signal to element-wise five-minute means, one row per position."""
    means = subsample(
        Archive(spark, archive_dir).raw("vector"),
        GRID_START,
        ARCHIVE_END,
        "5min",
        vectors="elements",
    )
    return means.withColumnRenamed("reading", "mean_element")


def subsample_vector_first(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Keep each vector signal's earliest reading per five-minute bin, exploded to one row per element."""
    first_vectors = subsample(
        Archive(spark, archive_dir).raw("vector"),
        GRID_START,
        ARCHIVE_END,
        "5min",
        vectors="first",
    )
    return first_vectors.select(
        *SIGNAL_KEYS,
        "ts_id",
        "ts_ns",
        "source_ns",
        posexplode("reading").alias("pos", "element_value"),
    )


def subsample_wide(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each device's six-hour means of measurement, drive and temperature in wide format."""
    layout = device_layout("measured", "drive", "temperature")
    cells = with_device(Archive(spark, archive_dir).cells(layout))
    bins = cells.groupBy(
        *DEVICE_KEYS, bin_centre(col("ts_ns"), 6 * HOUR).alias("ts_ns")
    )
    return bins.agg(*(avg(column).alias(column) for column in layout))


def multi_resolution_rollup(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Write five-second, five-minute and hourly roll-ups of every scalar signal."""
    readings = Archive(spark, archive_dir).readings("scalar")
    return write_pyramid(
        readings, target or new_scratch_path(spark, "pyramid"), [5, 300, 3600]
    ).drop("sum_reading")


def resample_regular_grid(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Resample every scalar signal to an hourly grid, with both forward-filled and interpolated values."""
    return onto_grid(
        Archive(spark, archive_dir).readings("scalar"), ARCHIVE_START, ARCHIVE_END, "1h"
    )


def rolling_statistics(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each scalar signal's rolling mean and range over a trailing five-minute window."""
    return compute_rolling_statistics(
        Archive(spark, archive_dir).readings("scalar"), "5min"
    )


def waveform_spectrum_peak(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the frequency and amplitude of each logged waveform's dominant spectral peak.

    Peaks are computed map-side, so deduplication shuffles only the peaks and not the full waveforms.
    """
    peaks = find_spectrum_peaks(
        Archive(spark, archive_dir).readings(DEVICE_FIELDS["waveform"])
    )
    return keep_first(peaks).where(col("peak_line").isNotNull()).drop("logged_at")


def deadband_compression(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Keep only the samples needed to reconstruct every scalar signal within 1% by forward fill."""
    return deadband.compress(
        Series.of_samples(Archive(spark, archive_dir).readings("scalar")), 0.01
    )
