"""Deduplicate rows logged for the same signal and timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, min_by, spark_partition_id, when

from signalloom.functions.names import named
from signalloom.functions.readings import SAMPLE_KEYS, SIGNAL_KEYS
from signalloom.operators.series import Series
from signalloom.operators.skew import measure_load

_FINAL = -1


def keep_first(
    rows: DataFrame,
    keys: Sequence[str] = SAMPLE_KEYS,
    order: str = "logged_at",
    *,
    count_dropped: bool = False,
) -> DataFrame:
    """Keep the row with the smallest ``order`` per key, optionally counting the dropped duplicates in ``n_dropped``.

    Rows that tie on ``order`` must be identical. This uses an aggregation rather than a window, so any
    number of duplicates is combined map-side before the shuffle.
    """
    agg_exprs = {
        name: min_by(named(name), order) for name in rows.columns if name not in keys
    }
    if count_dropped:
        agg_exprs["n_dropped"] = count("*") - 1
    # Strings and vectors use sort-based aggregation, which is fastest with the highest-cardinality key first.
    deduplicated_df = rows.groupBy(*reversed(keys)).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return deduplicated_df.select(*keys, *map(named, agg_exprs))


def samples(readings: DataFrame) -> DataFrame:
    """Deduplicate usable ``readings`` to the first logged per signal and timestamp, distributed evenly across tasks."""
    return keep_first(readings).select(*SAMPLE_KEYS, "reading")


def samples_by_signal(readings: DataFrame) -> DataFrame:
    """Like :func:`samples`, but co-locate each signal's samples so that aggregating them needs minimal shuffling."""
    return Series.of_samples(readings).table()


def mark_first(
    rows: DataFrame, order: Sequence[Column | str], flag_column: str
) -> Series:
    """Keep all rows and set ``flag_column`` on exactly one per signal and timestamp: the first by ``order``.

    The output is ordered by signal and time. If a timestamp is heavily skewed, rows are ranked in two
    stages: within each input partition, and then among the first rows of those partitions.
    """
    series = Series.of(rows, SIGNAL_KEYS)

    def is_first(*salt_columns: str) -> Column:
        previous_ns = lag("ts_ns").over(
            Window.partitionBy(*series.partition, *salt_columns).orderBy(
                "ts_ns", *order
            )
        )
        return ~previous_ns.eqNullSafe(col("ts_ns"))

    if not series.load.has_hot_position:
        return series.with_columns(**{flag_column: is_first()})
    salted = series.with_columns(_heat=spark_partition_id())
    regrouped = salted.with_columns(
        _heat=when(is_first("_heat"), _FINAL).otherwise(col("_heat"))
    )
    return regrouped.with_columns(
        **{flag_column: is_first("_heat") & (col("_heat") == _FINAL)}
    ).drop("_heat")


def find_conflicts(rows: DataFrame) -> DataFrame:
    """The signal instants with more than one row: how many rows, writes and different readings each has."""
    if not measure_load(rows, SAMPLE_KEYS).hot_hashes:
        # Without hot keys, map-side aggregation is unnecessary. A single shuffle then serves all the
        # aggregations below, and the many single-row keys are filtered out before the first one.
        n_copies = count("*").over(Window.partitionBy(*reversed(SAMPLE_KEYS)))
        rows = rows.withColumn("n_copies", n_copies).where(col("n_copies") > 1)
    counts_by_write = rows.groupBy(*SAMPLE_KEYS, "reading", "logged_at").agg(
        count("*").alias("n_rows")
    )
    counts_by_reading = counts_by_write.groupBy(*SAMPLE_KEYS, "reading").agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_writes")
    )
    counts_by_key = counts_by_reading.groupBy(*SAMPLE_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_writes").alias("n_writes"),
        count("reading").alias("n_readings"),
    )
    return counts_by_key.where(col("n_rows") > 1)
