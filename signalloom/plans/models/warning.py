"""Device fault risk scoring based on temperature trends and sampling intervals."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    exp,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from signalloom.functions.instants import MINUTE
from signalloom.functions.readings import DEVICE_KEYS, first_logged
from signalloom.operators.reshape import with_device
from signalloom.operators.series import (
    Series,
    backward_fill_scan,
    next_value_scan,
    previous,
    cumulative_scan,
)
from signalloom.plans.devices.faults import FAULT
from signalloom.session import create_small_df
from signalloom.sources.archive import union_by_name

STEPS_PER_UNIT = 8
# A feature gets a non-zero coefficient only if its association with faults exceeds this many standard errors.
MIN_EVIDENCE = 3.5
TIE_BREAK_WEIGHT = 0.01


def build_fault_cases(temperatures: DataFrame, statuses: DataFrame) -> DataFrame:
    """Label each temperature sample with whether the device ``faulted`` before the next sample at ``next_ns``.

    Samples with no next sample are dropped. The features use no future data: ``excess`` is the reading minus
    the mean of all earlier ones, ``rise`` is the change since the previous sample, and ``pause_ns`` is the
    time since that sample.
    """
    faults = (
        statuses.where(col("reading") == FAULT)
        .drop("reading")
        .withColumn("fault_ns", col("ts_ns"))
    )
    reading = col("reading")
    is_sample = col("reading").isNotNull()
    timestamp_aggs = {"reading": first_logged(reading), "fault_ns": F.max("fault_ns")}
    series = Series.collapse(
        with_device(union_by_name([temperatures, faults])), DEVICE_KEYS, timestamp_aggs
    ).scan(
        next_ns=next_value_scan(when(is_sample, col("ts_ns"))),
        fault_ns=backward_fill_scan(col("fault_ns")),
        sum_before=cumulative_scan("sum", reading, inclusive=False),
        last=previous("reading", stamp=True),
        n_before=cumulative_scan("sum", is_sample.cast("long"), inclusive=False),
    )
    samples = series.table().where(is_sample & col("next_ns").isNotNull())
    return samples.select(
        *DEVICE_KEYS,
        "ts_ns",
        "next_ns",
        coalesce(col("fault_ns") < col("next_ns"), lit(False)).alias("faulted"),
        zeroifnull(reading - try_divide("sum_before", "n_before")).alias("excess"),
        zeroifnull(reading - col("last.value")).alias("rise"),
        zeroifnull(col("ts_ns") - col("last.ts_ns")).alias("pause_ns"),
    )


def fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression on the training data and return an expression for the fault risk.

    Features are asinh-transformed so that a sensor spike can't dominate the fit. They are then binned, so the
    solver iterates over bin counts instead of the archive. An L1 (lasso) penalty drops features that could be
    noise. If none remain, a tie-breaker scores warmer devices as slightly riskier.
    """
    features = [asinh("excess"), asinh("rise"), asinh(col("pause_ns") / MINUTE)]
    binned_features = array(
        *(F.round(feature * STEPS_PER_UNIT) / STEPS_PER_UNIT for feature in features)
    )
    observed_df = train_df.select(
        binned_features.alias("steps"), col("faulted").cast("double").alias("label")
    )
    prior_df = create_small_df(
        train_df.sparkSession,
        [([0.0] * len(features), label) for label in (0.0, 1.0)],
        observed_df.schema,
    )
    bin_counts = observed_df.union(prior_df).groupBy("steps", "label").count()
    n_samples, n_faults = bin_counts.agg(
        F.sum("count"), F.sum(col("count") * col("label"))
    ).first()
    standard_error = math.sqrt(n_faults * (n_samples - n_faults) / n_samples**3)
    lasso = LogisticRegression(
        weightCol="count",
        regParam=MIN_EVIDENCE * standard_error,
        elasticNetParam=1,
        tol=1e-4,
    )
    model = lasso.fit(bin_counts.withColumn("features", array_to_vector(col("steps"))))
    logit_terms = (
        weight * feature
        for weight, feature in zip(model.coefficients.tolist(), features, strict=True)
    )
    return 1 / (
        1 + exp(-sum(logit_terms, model.intercept + TIE_BREAK_WEIGHT * features[0]))
    )
