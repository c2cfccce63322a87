"""Distributed least absolute deviations (LAD) regression over many series, robust to sensor spikes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    greatest,
    lit,
    log1p,
    percentile_approx,
    pmod,
    rint,
    signum,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from signalloom.operators.batches import Columns, map_groups
from signalloom.operators.series import Series
from signalloom.operators.skew import join_lookup
from signalloom.session import checkpoint_table, written

# Every fit's error is within this relative tolerance of the optimum, up to floating-point rounding.
MAX_EXCESS_ERROR = 1e-5
ROUNDING_TOLERANCE = 1e-14
SOLVER_PRECISION = MAX_EXCESS_ERROR / 10
MAX_BISECTIONS = 128
POINTS_PER_SHARD = 200_000
CELLS_PER_E_FOLD = 8

SHARD_FIT_SCHEMA = (
    "n_points BIGINT, slope DOUBLE, intercept DOUBLE, least DOUBLE, "
    "min_x DOUBLE, max_x DOUBLE, centre DOUBLE, spread DOUBLE"
)


def fit_robust_lines(
    points: Series, min_points: int, shard_points: int = POINTS_PER_SHARD
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` per series, minimising mean absolute error to within ``MAX_EXCESS_ERROR``.

    Points are hash-partitioned by ``ts_ns`` into shards of bounded size, and each shard is fitted in memory.
    Most series have one shard and need no further work. For the rest, the median of the shard fits is refined
    on all points until it provably meets the same tolerance. Series with too few points, or with only one
    distinct ``x``, are omitted.
    """
    shard_fits = points.apart(partial(_fit_shards, shard_points=shard_points))
    merged_fits = shard_fits.groupBy(*points.keys).agg(
        F.sum("n_points").alias("n_points"),
        *(
            percentile_approx(name, 0.5).alias(name)
            for name in ("slope", "intercept", "centre", "spread")
        ),
        when(count("*") == 1, F.sum("least")).alias("error"),
        (F.sum("least") / F.sum("n_points")).alias("typical_error"),
        (F.min("min_x") < F.max("max_x")).alias("varies"),
        (count("*") > 1).alias("is_open"),
    )
    fits = checkpoint_table(
        merged_fits.where((col("n_points") >= min_points) & col("varies")).drop(
            "varies"
        )
    )
    unconverged_points = None
    resolution = CELLS_PER_E_FOLD
    while not (unconverged_fits := fits.where("is_open")).isEmpty():
        unconverged_points = (
            written(points.join(unconverged_fits, "left_semi"))
            if unconverged_points is None
            else unconverged_points
        )
        refined_fits = _refine_lines(
            unconverged_points, unconverged_fits, points.keys, resolution
        )
        fits = checkpoint_table(fits.where("NOT is_open").unionByName(refined_fits))
        resolution = resolution * 1.5
    mean_abs_error = (col("error") / col("n_points")).alias("mean_abs_error")
    return fits.select(*points.keys, "n_points", "slope", "intercept", mean_abs_error)


def fit_least_absolute_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None
) -> tuple[float, float, float]:
    """Fit a LAD line in memory and return its slope, intercept and total absolute error.

    For a given slope the optimal intercept is the median residual, and the error is convex in the
    slope, so the slope is found by bisection on the sign of the error's derivative.
    """
    weights = np.ones(len(x)) if weights is None else weights
    x_centred = x - _split_at_weighted_median(x, weights)[0]
    x_abs_deviation = weights @ np.abs(x_centred)
    high = (
        2
        * (weights @ np.abs(y - _split_at_weighted_median(y, weights)[0]))
        / x_abs_deviation
        if x_abs_deviation
        else 0.0
    )
    low = -high
    for _ in range(MAX_BISECTIONS):
        slope = (low + high) / 2
        residuals = y - slope * x_centred
        median, signed_weights = _split_at_weighted_median(residuals, weights)
        error = signed_weights @ (residuals - median)
        neg_gradient = signed_weights @ x_centred
        if abs(neg_gradient) * (high - low) <= SOLVER_PRECISION * error or slope in (
            low,
            high,
        ):
            break
        low, high = (slope, high) if neg_gradient > 0 else (low, slope)
    intercept = _split_at_weighted_median(y - slope * x, weights)[0]
    return (
        float(slope),
        float(intercept),
        float(weights @ np.abs(y - intercept - slope * x)),
    )


def _split_at_weighted_median(
    values: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted median and each value's signed weight (upper-half weight minus lower-half weight)."""
    order = values.argsort()
    cumulative_balance = 2 * weights[order].cumsum() - weights.sum()
    balance_by_value = np.empty(len(values))
    balance_by_value[order] = cumulative_balance
    return values[order[cumulative_balance.searchsorted(0)]], np.minimum(
        np.maximum(balance_by_value - weights, -weights), weights
    )


def _fit_shards(points: Series, shard_points: int) -> DataFrame:
    """Fit a LAD line to each shard. If a series fits in one task, its shards stay in the same partition."""
    if points.is_sliced:
        points_df = written(points.table())
        partition_cols = ()
        counted_df = join_lookup(
            points_df, points_df.groupBy(*points.keys).count(), points.keys
        )
    else:
        partition_cols = points.partition
        counted_df = points.rows.withColumn(
            "count", count("*").over(Window.partitionBy(*partition_cols))
        )
    sharded_df = counted_df.withColumn(
        "shard", pmod(xxhash64("ts_ns"), ceil(col("count") / shard_points))
    )
    group_keys = [*points.keys, "shard"]
    return map_groups(
        sharded_df,
        group_keys,
        _fit_shard,
        StructType.fromDDL(SHARD_FIT_SCHEMA),
        spread_by=partition_cols,
    )


def _fit_shard(shard: Columns) -> dict[str, list]:
    x = np.sort(shard["x"])
    x_median = x[len(x) // 2]
    x_stats = {
        "min_x": x[0],
        "max_x": x[-1],
        "centre": x_median,
        "spread": np.abs(x - x_median).mean(),
    }
    fit = dict(
        zip(
            ("slope", "intercept", "least"),
            fit_least_absolute_line(shard["x"], shard["y"]),
            strict=True,
        )
    )
    return {
        name: [value] for name, value in {"n_points": len(x), **fit, **x_stats}.items()
    }


def _refine_lines(
    points: DataFrame, fits: DataFrame, keys: Sequence[str], resolution: float
) -> DataFrame:
    """Check each fit for convergence and update it if needed, using one aggregation over its points.

    Points are binned on a log scale by residual and by distance from the centre of ``x``, so there are few bins
    and none straddles the line. The bin centroids therefore give the line's exact error. No line fits the points
    better than it fits the centroids, so the optimal centroid fit gives a lower bound and the next candidate.
    """

    def log_bin(distance: Column, scale: Column) -> Column:
        unit = greatest(scale / 100, lit(1e-300))
        return signum(distance) * (rint(log1p(F.abs(distance) / unit) * resolution) + 1)

    residual = col("y") - col("intercept") - col("slope") * col("x")
    residual_bin = log_bin(residual, col("typical_error")).alias("row")
    x_bin = log_bin(col("x") - col("centre"), col("spread")).alias("column")
    fit_cols = ["slope", "intercept", "centre", "spread"]
    grouped = join_lookup(points, fits, keys).groupBy(
        *keys, *fit_cols, residual_bin, x_bin
    )
    bin_centroids = grouped.agg(
        count("*").alias("n"), avg("x").alias("x"), avg(residual).alias("residual")
    )
    return map_groups(bin_centroids, keys, _refine_line, fits.drop(*keys).schema)


def _refine_line(cells: Columns) -> dict[str, list]:
    weights = cells["n"]
    x = cells["x"]
    residuals = cells["residual"]
    fit = {name: cells[name][0] for name in ("slope", "intercept", "centre", "spread")}
    error, (slope_delta, intercept_delta, lower_bound) = weights @ np.abs(
        residuals
    ), fit_least_absolute_line(x, residuals, weights)
    rounding_margin = ROUNDING_TOLERANCE * (
        weights @ (abs(fit["intercept"]) + np.abs(fit["slope"] * x))
    )
    is_unconverged = (
        error
        > lower_bound * (1 + MAX_EXCESS_ERROR - SOLVER_PRECISION) + rounding_margin
    )
    if is_unconverged:
        fit |= {
            "slope": fit["slope"] + slope_delta,
            "intercept": fit["intercept"] + intercept_delta,
        }
    diagnostics = {
        "n_points": weights.sum(),
        "error": error,
        "typical_error": lower_bound / weights.sum(),
        "is_open": is_unconverged,
    }
    return {name: [value] for name, value in (fit | diagnostics).items()}
