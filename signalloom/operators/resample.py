"""Signal resampling: decimation, time-binned means, regular grids and roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, NumericType, StructType

from signalloom.functions.instants import (
    Duration,
    Instant,
    TimeWindow,
    bin_index,
    bin_start,
    duration_ns,
)
from signalloom.functions.readings import (
    SIGNAL_KEYS,
    earliest,
    finite_or_null,
    newest,
    interpolate_linear,
)
from signalloom.operators.series import Series, next_value_scan
from signalloom.operators.skew import aggregate_by
from signalloom.sources.archive import usable

HASH_STEPS = 2**40
GRID_POINTS_PER_ROW = 4_096


def decimate(
    df: DataFrame, fraction: float = 0.1, seed: int | None = None
) -> DataFrame:
    """Sample each row with probability ``fraction``, regardless of its values."""
    return df.sample(fraction=float(fraction), seed=seed)


def decimate_instants(df: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Sample a ``fraction`` of the timestamps and keep all their rows, so signals that share a clock stay aligned.

    Sampling by timestamp hash is deterministic across runs and avoids aliasing with a periodic clock.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction!r}")
    return df.where(
        pmod(xxhash64("ts_ns"), lit(HASH_STEPS)) < round(fraction * HASH_STEPS)
    )


def subsample(
    df: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    width: Duration = "5min",
    *,
    keys: Sequence[str] = SIGNAL_KEYS,
    vectors: str = "mean",
) -> DataFrame:
    """Downsample signals to one ``reading`` per time bin, aligned to ``start``. Both bounds are inclusive.

    Without bounds, all rows are used and bins are aligned to the Unix epoch. Null keys form their own group.
    ``ts_id`` is the bin index and ``ts_ns`` is its midpoint. Numeric signals return the mean of their finite
    readings and the count ``n_readings``. Strings raise ``TypeError``. ``vectors`` selects one of three modes:
    the element-wise ``mean``, the same mean as one row per position (``elements``), or the bin's ``first``
    vector with its timestamp ``source_ns``.
    """
    if vectors not in ("mean", "elements", "first"):
        raise ValueError(
            f"vectors must be 'mean', 'elements' or 'first', not {vectors!r}"
        )
    window = TimeWindow.between(start, end)
    width_ns = duration_ns(width)
    binned = df.where(window.holds()).withColumn(
        "ts_id", bin_index(col("ts_ns"), width_ns, window.origin_ns)
    )
    data_type = df.schema["reading"].dataType
    bin_keys = [*keys, "ts_id"]

    if isinstance(data_type, NumericType):
        value = finite_or_null(col("reading").cast("double"))
        aggregated = binned.groupBy(*bin_keys).agg(
            avg(value).alias("reading"), count(value).alias("n_readings")
        )
    elif not isinstance(data_type, StructType | ArrayType):
        raise TypeError(
            f"only numbers and vectors can be averaged, not readings of type {data_type.simpleString()}"
        )
    elif vectors == "mean":
        aggregated = vector_means(usable(binned), bin_keys, col("reading"))
    elif vectors == "elements":
        aggregated = element_means(usable(binned), bin_keys, col("reading"))
    else:
        first_per_bin = aggregate_by(
            usable(binned), bin_keys, first=earliest(col("reading"))
        )
        aggregated = first_per_bin.select(
            *bin_keys,
            col("first.ts_ns").alias("source_ns"),
            col("first.value").alias("reading"),
        )
    midpoint = col("ts_id") * width_ns + (window.origin_ns + width_ns // 2)
    return aggregated.select(
        *bin_keys, midpoint.alias("ts_ns"), *aggregated.columns[len(bin_keys) :]
    )


def element_means(df: DataFrame, keys: Sequence[str], vector: Column) -> DataFrame:
    """Compute the mean (``reading``) and count (``n_elements``) of finite elements per key and position ``pos``.

    Vectors may differ in length; shorter vectors do not contribute to later positions.
    """
    element = finite_or_null(col("element"))
    return (
        df.select(*keys, posexplode(vector).alias("pos", "element"))
        .groupBy(*keys, "pos")
        .agg(avg(element).alias("reading"), count(element).alias("n_elements"))
    )


def vector_means(df: DataFrame, keys: Sequence[str], vector: Column) -> DataFrame:
    """Collect :func:`element_means` into arrays. Only one vector is collected per key, regardless of input size."""
    positions = sort_array(collect_list(struct("pos", "reading", "n_elements")))
    packed = (
        element_means(df, keys, vector).groupBy(*keys).agg(positions.alias("positions"))
    )
    return packed.select(*keys, "positions.reading", "positions.n_elements")


def onto_grid(
    readings: DataFrame, start: Instant, end: Instant, step: Duration
) -> DataFrame:
    """Resample each scalar signal to a regular grid within its own time range, by forward fill and interpolation.

    Only the first and last sample between two grid points affect the result, so the readings are
    pre-aggregated to those before the shuffle.
    """
    window = TimeWindow.between(start, end)
    step_ns = duration_ns(step)
    last_point = (window.last_ns - window.first_ns) // step_ns
    clamped = least(
        greatest("ts_ns", lit(window.first_ns)), lit(window.last_ns + 1)
    ).cast("long")
    next_point = bin_index(clamped - 1, step_ns, window.first_ns) + 1
    reading = col("reading")
    binned = readings.withColumn("point", next_point)
    edge_samples = aggregate_by(
        binned, [*SIGNAL_KEYS, "point"], first=earliest(reading), last=newest(reading)
    )
    series = Series.of(edge_samples, SIGNAL_KEYS, "point", longest=last_point + 2)
    with_next = series.scan(later=next_value_scan(struct("point", "first"))).table()

    # Explode in two stages so that a long gap on a fine grid doesn't create a huge array in one row.
    span_end = least(coalesce(col("later.point") - 1, "point"), lit(last_point))
    spans = with_next.withColumn("final", span_end).where(col("point") <= col("final"))
    chunks = spans.withColumn(
        "part", explode(sequence("point", "final", lit(GRID_POINTS_PER_ROW)))
    )
    chunk_end = least(col("part") + (GRID_POINTS_PER_ROW - 1), "final")
    points = chunks.withColumn("point", explode(sequence("part", chunk_end)))
    grid_ts = col("point") * step_ns + window.first_ns
    age = grid_ts - col("last.ts_ns")
    interpolated = interpolate_linear(grid_ts, col("last"), col("later.first"))
    return points.where((age == 0) | col("later").isNotNull()).select(
        *SIGNAL_KEYS,
        grid_ts.alias("ts_ns"),
        col("last.value").alias("held"),
        age.alias("age_ns"),
        when(age == 0, col("last.value")).otherwise(interpolated).alias("interpolated"),
    )


def as_summaries(samples: DataFrame, keys: Sequence[str] = SIGNAL_KEYS) -> DataFrame:
    """Convert each sample to a single-sample bin summary, as input to the first :func:`roll_up`."""
    statistics = [
        col("reading").alias(f"{name}_reading")
        for name in ("sum", "min", "max", "first", "last")
    ]
    return samples.select(
        *keys,
        col("ts_ns").alias("bin_start_ns"),
        lit(1).alias("n_samples"),
        *statistics,
    )


def roll_up(
    summaries: DataFrame, width: Duration, keys: Sequence[str] = SIGNAL_KEYS
) -> DataFrame:
    """Merge summaries into bins of ``width``, a multiple of the input width. Means are weighted by sample count."""
    coarse_start = bin_start(col("bin_start_ns"), duration_ns(width))
    merged = summaries.groupBy(*keys, coarse_start.alias("coarse_ns")).agg(
        F.sum("n_samples").alias("n_samples"),
        F.sum("sum_reading").alias("sum_reading"),
        (F.sum("sum_reading") / F.sum("n_samples")).alias("mean_reading"),
        F.min("min_reading").alias("min_reading"),
        F.max("max_reading").alias("max_reading"),
        min_by("first_reading", "bin_start_ns").alias("first_reading"),
        max_by("last_reading", "bin_start_ns").alias("last_reading"),
    )
    return merged.withColumnRenamed("coarse_ns", "bin_start_ns")
