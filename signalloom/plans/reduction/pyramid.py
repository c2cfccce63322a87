"""Multi-resolution roll-ups for browsing the archive at different zoom levels."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from signalloom.functions.instants import SECOND, bin_index
from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.operators.dedup import keep_first
from signalloom.operators.resample import as_summaries, roll_up
from signalloom.operators.skew import measure_load
from signalloom.session import Result, get_min_split_rows, written
from signalloom.sources.archive import union_by_name

BIN_KEYS = (*SIGNAL_KEYS, "bin")
# Most bins contain few rows, so a task's aggregation state holds nearly one entry per input row.
ROWS_PER_TASK = 500_000


def write_pyramid(readings: DataFrame, path: str, widths_s: Sequence[int]) -> DataFrame:
    """Write one table of bin summaries per width to ``<path>/width_s=<width>``, and read them all back.

    Only the finest level is computed from the readings. Each coarser level is rolled up from the
    previous level's written table, so every width must be a multiple of the previous one.
    """
    if not widths_s or any(
        coarse <= fine or coarse % fine for fine, coarse in pairwise(widths_s)
    ):
        raise ValueError(
            f"each width must be a multiple of the one before, unlike in {widths_s!r}"
        )
    finest_width_s, *coarser_widths_s = widths_s
    finest_level, n_rows = _run_with_row_count(
        written,
        _summarise_finest_level(readings, finest_width_s, widths_s[-1]),
        f"{path}/width_s={finest_width_s}",
    )
    levels = [finest_level]
    for width_s in coarser_widths_s:
        coarser_level, n_rows = _run_with_row_count(
            written,
            _roll_up_level(levels[-1], n_rows, width_s),
            f"{path}/width_s={width_s}",
        )
        levels.append(coarser_level)
    return union_by_name(
        level.select(lit(width_s).alias("width_s"), "*")
        for width_s, level in zip(widths_s, levels)
    )


def _summarise_finest_level(
    readings: DataFrame, width_s: int, max_width_s: int
) -> DataFrame:
    """Compute the bin summaries at the finest resolution.

    Repartition by signal and coarsest bin, falling back to the finest bin if there are hot keys.
    Unless both have hot keys, deduplication and aggregation then share a single shuffle.
    """
    for partition_width_s in (max_width_s, width_s):
        binned_df = readings.withColumn(
            "bin", bin_index(col("ts_ns"), partition_width_s * SECOND)
        )
        load, n_rows = _run_with_row_count(measure_load, binned_df, BIN_KEYS)
        if not load.hot_hashes:
            binned_df = _repartition_by_bin(binned_df, n_rows)
            break
    samples = keep_first(binned_df, [*BIN_KEYS, "ts_ns"])
    return roll_up(as_summaries(samples, BIN_KEYS), width_s * SECOND, BIN_KEYS).drop(
        "bin"
    )


def _roll_up_level(summaries: DataFrame, n_rows: int, width_s: int) -> DataFrame:
    binned_df = summaries.withColumn(
        "bin", bin_index(col("bin_start_ns"), width_s * SECOND)
    )
    return roll_up(
        _repartition_by_bin(binned_df, n_rows), width_s * SECOND, BIN_KEYS
    ).drop("bin")


def _repartition_by_bin(binned_df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by signal and ``bin``, scaling the partition count to keep per-task memory bounded."""
    spark = binned_df.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // get_min_split_rows(spark)
    )
    return binned_df.repartition(
        max(1, parallelism, math.ceil(n_rows / ROWS_PER_TASK)), *BIN_KEYS
    )


def _run_with_row_count(
    action: Callable[..., Result], df: DataFrame, *args: object
) -> tuple[Result, int]:
    """Run ``action``, which must scan all of ``df`` once, and return its result and the observed row count."""
    observation = Observation()
    result = action(df.observe(observation, count("*").alias("n_rows")), *args)
    try:
        return result, observation.get["n_rows"]
    except (KeyError, Py4JJavaError):
        # Spark prunes empty stages from the plan, which also removes the observation.
        return result, df.count()
