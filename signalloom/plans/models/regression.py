"""Exponential decay and power-law regression using single-pass Spark aggregations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    exp,
    lit,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from signalloom.functions.instants import HOUR
from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.plans.runs.summaries import get_samples_in_periods

# A per-hour slope at or above this threshold is treated as no decay.
FLAT_SLOPE_THRESHOLD = -1e-9


def fit_lifetimes(
    readings: DataFrame, periods: DataFrame, min_points: int
) -> DataFrame:
    """Fit log(reading) against elapsed hours by least squares per period and signal, using positive samples only."""
    elapsed_hours = (col("ts_ns") - col("start_ns")) / HOUR
    log_reading = log("reading")
    slope = col("slope_per_h")
    fits = (
        get_samples_in_periods(readings, periods)
        .where(col("reading") > 0)
        .groupBy(*periods.columns, *SIGNAL_KEYS)
        .agg(
            F.count("*").alias("n_points"),
            regr_intercept(log_reading, elapsed_hours).alias("log_intercept"),
            regr_slope(log_reading, elapsed_hours).alias("slope_per_h"),
        )
    )
    return fits.where(col("n_points") >= min_points).withColumn(
        "lifetime_h", when(slope < FLAT_SLOPE_THRESHOLD, -1 / slope)
    )


def fit_power_law(
    train_df: DataFrame, feature_cols: Sequence[str], target_col: str, min_cases: int
) -> Column | None:
    """Fit a power law and return an expression that predicts ``target_col``, or None if there are too few rows.

    All values must be positive. The fit is least squares in log space, solved from the means
    and covariances. A constant feature gets an exponent of 0.
    """
    log_cols = [log(name) for name in (*feature_cols, target_col)]
    covariances = array(
        *(
            array(*(covar_pop(left, right) for right in log_cols))
            for left in log_cols[:-1]
        )
    )
    count, means, cov_matrix = train_df.agg(
        F.count("*"), array(*map(avg, log_cols)), covariances
    ).first()
    if count < max(min_cases, 1):
        return None
    cov_matrix = np.array(cov_matrix)
    exponents = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12)[
        0
    ].tolist()
    return exp(
        sum(
            (
                exponent * (log_col - mean)
                for exponent, log_col, mean in zip(exponents, log_cols, means)
            ),
            lit(means[-1]),
        )
    )
