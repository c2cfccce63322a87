"""Exact per-key statistics that a single aggregate can't compute without holding all of a key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    ntile,
    stddev_pop,
    when,
    zeroifnull,
)

from signalloom.operators.series import Series, cumulative_scan
from signalloom.operators.skew import fits_broadcast, join_lookup
from signalloom.session import checkpoint_table, written

_SIGMA_CLIP_COLUMNS = ("n_samples", "n_kept", "n_rounds", "baseline", "noise")


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``median`` of an integer column per key, taking the lower middle value for even counts.

    Spark's built-in exact percentile holds all distinct values of a key in one task's memory. This
    function counts the values and ranks them as a series instead.
    """
    n = col("n")
    n_below = zeroifnull("below")
    n_above = zeroifnull("above")
    counts_df = checkpoint_table(df.groupBy(*keys, column).agg(count("*").alias("n")))
    ranked_series = Series.of(counts_df, keys, order=column).scan(
        below=cumulative_scan("sum", n, inclusive=False),
        above=cumulative_scan("sum", n, backward=True, inclusive=False),
    )
    median_df = ranked_series.table().where(
        (n_below < n_above + n) & (n_above <= n_below + n)
    )
    return median_df.select(*keys, col(column).alias("median"))


def with_median(series: Series, column: str) -> DataFrame:
    """Add the :func:`exact_median` of a non-null column to each row, computed over the row's whole series."""
    if series.is_sliced:
        df = written(series.table())
        return join_lookup(
            df, checkpoint_table(exact_median(df, series.keys, column)), series.keys
        )
    series_window = Window.partitionBy(*series.partition)
    bucketed_series = series.with_columns(
        _half=ntile(2).over(series_window.orderBy(column))
    )
    lower_half_max = F.max(when(col("_half") == 1, col(column))).over(series_window)
    return bucketed_series.with_columns(median=lower_half_max).drop("_half").table()


def sigma_clip(series: Series, sigmas: float, max_passes: int) -> DataFrame:
    """Compute the sigma-clipped mean (``baseline``) and standard deviation (``noise``) of ``reading`` per series.

    Each pass drops readings more than ``sigmas`` standard deviations from the mean of those remaining.
    ``n_kept`` of the ``n_samples`` readings remain, and ``n_rounds`` counts the passes that dropped any.
    """

    def clip_outliers(subset: Series) -> DataFrame:
        clip_func = _clip_by_aggregates if subset.is_sliced else _clip_by_windows
        return clip_func(subset, sigmas, max_passes).select(
            *series.keys, *_SIGMA_CLIP_COLUMNS
        )

    return series.apart(clip_outliers)


def _clip_by_windows(series: Series, sigmas: float, max_passes: int) -> DataFrame:
    """Run all passes as window functions within each series' partition, with no additional shuffle."""
    series_window = Window.partitionBy(*series.partition)
    stat_exprs = {
        name: aggregate.over(series_window)
        for name, aggregate in _clip_aggregates().items()
    }
    df = series.rows.withColumns({"n_samples": lit(0), "n_rounds": lit(0)})
    counter_exprs = {
        "n_samples": greatest("n_samples", "n_kept"),
        "n_rounds": col("n_rounds") + _has_outliers(sigmas).cast("int"),
    }
    for _ in range(max_passes):
        df = (
            df.withColumns(stat_exprs)
            .withColumns(counter_exprs)
            .where(_is_inlier(sigmas))
        )
    return _aggregate_clip_statistics(df, series.partition, F.max("n_rounds"))


def _clip_by_aggregates(series: Series, sigmas: float, max_passes: int) -> DataFrame:
    """Run one filtered aggregation per pass, which suffices because the inliers always form a contiguous value range."""
    keys = series.keys
    has_outliers = _has_outliers(sigmas)
    readings_df = written(series.rows.select(*keys, "reading"))
    stats_df = checkpoint_table(
        _aggregate_clip_statistics(
            readings_df.withColumn("n_samples", lit(0)), keys, lit(0)
        )
    )
    can_broadcast = fits_broadcast(stats_df)
    for pass_index in range(max_passes):
        unconverged_df = stats_df.where(has_outliers)
        if unconverged_df.isEmpty():
            break
        inliers_df = join_lookup(
            readings_df, unconverged_df, keys, small=can_broadcast
        ).where(_is_inlier(sigmas))
        stats_df = checkpoint_table(
            stats_df.where(~has_outliers).unionByName(
                _aggregate_clip_statistics(inliers_df, keys, lit(pass_index + 1))
            )
        )
    return stats_df


def _clip_aggregates() -> dict[str, Column]:
    """Build the aggregate expressions that summarize the remaining readings."""
    agg_funcs = {
        "n_kept": count,
        "baseline": avg,
        "noise": stddev_pop,
        "low": F.min,
        "high": F.max,
    }
    return {name: agg_func("reading") for name, agg_func in agg_funcs.items()}


def _aggregate_clip_statistics(
    df: DataFrame, keys: Sequence[str], n_rounds: Column
) -> DataFrame:
    """Aggregate to one row of statistics per series. ``n_samples`` is the maximum count seen in any pass."""
    aggregates = {
        "n_samples": greatest(F.max("n_samples"), count("*")),
        "n_rounds": n_rounds,
        **_clip_aggregates(),
    }
    return df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def _has_outliers(sigmas: float) -> Column:
    return expr("low < high") & (
        expr("greatest(high - baseline, baseline - low)") > col("noise") * sigmas
    )


def _is_inlier(sigmas: float) -> Column:
    """Return a predicate that matches readings retained by this pass and all previous passes."""
    is_within_threshold = expr("low = high") | (
        expr("abs(reading - baseline)") <= col("noise") * sigmas
    )
    return expr("reading BETWEEN low AND high") & is_within_threshold
