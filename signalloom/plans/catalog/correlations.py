"""Pairwise correlations between the signals in a saved group."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from signalloom.functions.instants import Duration, bin_index, duration_ns
from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.operators.batches import Columns, map_groups
from signalloom.operators.skew import join_lookup
from signalloom.session import checkpoint_table

NAMES_PER_TILE = 256
CORRELATION_SCHEMA = "system_a STRING, variable_a STRING, system_b STRING, variable_b STRING, n_bins BIGINT, correlation DOUBLE"


def correlate_within_groups(
    readings: DataFrame,
    members: DataFrame,
    bin_width: Duration,
    min_bins: int,
    names_per_tile: int = NAMES_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation of bin means for each signal pair in a group, using their common bins.

    Readings are aggregated to bin means first. The correlation matrix is then split into tiles of bounded
    size, each computed in one call, so a large group is distributed across many tasks. This avoids a
    self-join: signal pairs are only materialised as output rows.
    """
    reading = col("reading")
    # A constant signal must have identical means, regardless of floating-point error in its sums.
    mean = when(F.min(reading) == F.max(reading), F.min(reading)).otherwise(
        avg(reading)
    )
    binned = readings.withColumn("bin", bin_index(col("ts_ns"), duration_ns(bin_width)))
    means = binned.groupBy(*SIGNAL_KEYS, "bin").agg(mean.alias("mean"))

    tiles = checkpoint_table(_assign_tiles(members, names_per_tile))
    tiled_means = join_lookup(means, tiles, ["variable_name"], spread_like=readings)
    correlate = partial(_correlate_tile, min_bins=max(min_bins, 1))
    pairs = map_groups(
        tiled_means,
        ["group_id", "low_band", "high_band"],
        correlate,
        StructType.fromDDL(CORRELATION_SCHEMA),
        SIGNAL_KEYS,
    )
    return pairs.drop("low_band", "high_band")


def _assign_tiles(members: DataFrame, names_per_tile: int) -> DataFrame:
    """Hash each group's names into bands and replicate each name to every tile that involves its band."""
    band_counts = members.groupBy("group_id").agg(
        ceil(count("*") / names_per_tile).alias("n_bands")
    )
    band_pairs = join_lookup(members, band_counts, ["group_id"]).select(
        "group_id",
        "variable_name",
        pmod(xxhash64("variable_name"), "n_bands").alias("band"),
        explode(sequence(lit(0), col("n_bands") - 1)).alias("other"),
    )
    tile_columns = {
        "low_band": least("band", "other"),
        "high_band": greatest("band", "other"),
    }
    return band_pairs.withColumns(tile_columns).drop("other")


def _correlate_tile(tile: Columns, min_bins: int) -> Columns:
    """Compute the correlation coefficients for one tile. Its rows must be sorted by signal."""
    systems = tile["system_name"]
    names = tile["variable_name"]
    is_signal_start = np.r_[
        True, (systems[1:] != systems[:-1]) | (names[1:] != names[:-1])
    ]
    systems = systems[is_signal_start]
    names = names[is_signal_start]
    bands = tile["band"][is_signal_start]
    bins, bin_idx = np.unique(tile["bin"], return_inverse=True)
    means = np.full((len(names), len(bins)), np.nan)
    means[is_signal_start.cumsum() - 1, bin_idx] = tile["mean"]

    has_mean = ~np.isnan(means)
    n_common = has_mean.astype(float) @ has_mean.T
    in_tile = (bands[:, None] != bands) | (tile["low_band"][0] == tile["high_band"][0])
    pair_mask = np.triu(in_tile & (n_common >= min_bins), k=1)
    coefficients = np.full(pair_mask.shape, np.nan)
    for signal_idx in np.flatnonzero(pair_mask.any(axis=1)):
        other_means = means[np.ix_(pair_mask[signal_idx], has_mean[signal_idx])]
        coefficients[signal_idx, pair_mask[signal_idx]] = _pearson(
            means[signal_idx, has_mean[signal_idx]], other_means
        )
    a, b = np.nonzero(pair_mask)
    return {
        "system_a": systems[a],
        "variable_a": names[a],
        "system_b": systems[b],
        "variable_b": names[b],
        "n_bins": n_common[a, b].astype(np.int64),
        "correlation": coefficients[a, b],
    }


def _pearson(reference: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate ``reference`` with each row of ``others``, skipping that row's NaNs; return NaN if either is constant."""
    valid_mask = ~np.isnan(others)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant series has deviations of exactly zero.
        shifted = values - values.min(
            axis=1, where=valid_mask, initial=np.inf, keepdims=True
        )
        return np.where(
            valid_mask,
            shifted - shifted.mean(axis=1, where=valid_mask, keepdims=True),
            0,
        )

    x = subtract_mean(np.broadcast_to(reference, others.shape))
    y = subtract_mean(others)
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / (
            np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
        )
