"""Rolling statistics over a trailing time window, at a cost independent of the window length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    zeroifnull,
)

from signalloom.functions.instants import Duration, duration_ns, floor_div
from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.operators.series import Scan, Series, cumulative_scan


def compute_rolling_statistics(readings: DataFrame, window: Duration) -> DataFrame:
    """Compute each signal's count, mean, min and max over the trailing ``window`` that ends at each sample.

    Spark's sliding window frames rescan the whole frame for every row, which is quadratic on a dense
    signal. Instead, time is split into blocks of the window length. A sample's window is then a prefix
    of its own block plus a suffix of the previous block, and both are cumulative aggregates
    (the van Herk/Gil-Werman algorithm).
    """
    window_ns = duration_ns(window)
    is_copy = col("is_echo")
    reading = col("reading")
    # Copy each reading into the next block. Each block is first scanned in reverse time order, with ``step``
    # sorting a sample before the copy at the same block offset, which falls just outside its window.
    replicated = readings.withColumn("is_echo", explode(lit([False, True])))
    bucketed = replicated.select(
        *SIGNAL_KEYS,
        (floor_div(col("ts_ns"), window_ns) + is_copy.cast("int")).alias("block"),
        (is_copy.cast("int") - 2 * pmod("ts_ns", lit(window_ns))).alias("step"),
        "reading",
        "logged_at",
    )
    is_original = col("step") % 2 == 0
    blocks = Series.of_samples(bucketed, ["block", *SIGNAL_KEYS], order="step")
    with_suffix_totals = blocks.scan(
        **_totals("rest", when(~is_original, reading))
    ).where(is_original)
    totals = with_suffix_totals.scan(**_totals("own", reading, backward=True)).table()

    n_samples = col("own_n") + col("rest_n")
    return totals.select(
        *SIGNAL_KEYS,
        (col("block") * window_ns - floor_div(col("step"), 2)).alias("ts_ns"),
        n_samples.alias("n_samples"),
        ((col("own_sum") + zeroifnull("rest_sum")) / n_samples).alias("mean_reading"),
        least("own_min", "rest_min").alias("min_reading"),
        greatest("own_max", "rest_max").alias("max_reading"),
    )


def _totals(prefix: str, value: Column, *, backward: bool = False) -> dict[str, Scan]:
    scans = {
        f"{prefix}_{agg}": cumulative_scan(agg, value, backward=backward)
        for agg in ("sum", "min", "max")
    }
    return scans | {
        f"{prefix}_n": cumulative_scan(
            "sum", value.isNotNull().cast("long"), backward=backward
        )
    }
