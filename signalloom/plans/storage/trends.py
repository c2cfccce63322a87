"""Trend analysis on a run store, without reading the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median, posexplode, regr_slope

from signalloom.functions.instants import HOUR
from signalloom.functions.readings import is_finite
from signalloom.operators.reshape import unpivot_signals
from signalloom.operators.skew import join_lookup
from signalloom.plans.storage.run_store import RunStore
from signalloom.session import checkpoint_table
from signalloom.sources.archive import Signal


def compute_element_growth(
    spark: SparkSession, store_path: str, mode: str, vector_cols: Sequence[str]
) -> DataFrame:
    """Compute the per-run growth rate of each element of the vector columns during the given mode.

    Only finite, positive values are used. For each run, column and position ``pos`` with at least two points,
    returns ``n_points``, ``span_ns``, ``mean``, ``growth_per_h`` (the least-squares slope) and
    ``excess_per_h`` (the slope minus the median slope across the vector's positions).
    """
    stored_df = RunStore(spark, store_path).read(mode=mode)
    if missing_cols := sorted(set(vector_cols) - set(stored_df.columns)):
        raise LookupError(f"the store has no columns {missing_cols}")
    # Measure time from each run's first row, since doubles can't represent epoch nanoseconds exactly.
    origins_df = checkpoint_table(
        stored_df.groupBy("run_no").agg(F.min("ts_ns").alias("origin_ns"))
    )
    long_df = unpivot_signals(
        stored_df,
        {name: Signal(name, "vector") for name in vector_cols},
        ["run_no", "ts_ns"],
    )
    elements_df = join_lookup(long_df, origins_df, ["run_no"]).select(
        "*", posexplode("vector_reading").alias("pos", "value")
    )
    value = col("value")
    points_df = elements_df.where(is_finite(value) & (value > 0))
    trends_df = points_df.groupBy("run_no", "variable_name", "pos").agg(
        count("*").alias("n_points"),
        (F.max("ts_ns") - F.min("ts_ns")).alias("span_ns"),
        avg(value).alias("mean"),
        regr_slope(value, (col("ts_ns") - col("origin_ns")) / HOUR).alias(
            "growth_per_h"
        ),
    )
    median_growth = median("growth_per_h").over(
        Window.partitionBy("run_no", "variable_name")
    )
    return trends_df.where("n_points >= 2").withColumn(
        "excess_per_h", col("growth_per_h") - median_growth
    )
