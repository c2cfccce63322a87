"""Expressions for validating readings and deduplicating those that share a timestamp."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnan,
    min_by,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from signalloom.functions.names import named

SIGNAL_KEYS = ("system_name", "variable_name")
DEVICE_KEYS = ("system_name", "device")
SAMPLE_KEYS = (*SIGNAL_KEYS, "ts_ns")
INGESTION_TIME_EXPR = "unix_micros(logged_at)"


def is_finite(value: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), value)


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a column so that missing values have a single representation."""
    value = named(name)
    return (
        when(~isnan(value), value)
        if isinstance(df.schema[name].dataType, DoubleType | FloatType)
        else value
    )


def is_usable(value: Column, data_type: DataType) -> Column:
    """Check for a finite float, a non-empty vector, or any other non-null value, including an empty string."""
    if isinstance(data_type, DoubleType | FloatType):
        return is_finite(value)
    if isinstance(data_type, StructType | ArrayType):
        return size(unwrap_vector(value, data_type)) > 0
    return value.isNotNull()


def unwrap_vector(value: Column, data_type: DataType) -> Column:
    """Extract the array from a vector struct. Other values are returned unchanged."""
    return value["elements"] if isinstance(data_type, StructType) else value


def first_logged(value: Column) -> Column:
    """Aggregate to the non-null value with the earliest ingestion time."""
    return min_by(value, when(value.isNotNull(), col("logged_at")))


def first_logged_per_column(columns: Iterable[str]) -> dict[str, Column]:
    """Build an independent :func:`first_logged` aggregate for each column."""
    return {name: first_logged(named(name)) for name in columns}


def timestamped_value(value: Column) -> Column:
    """Return a struct of ``ts_ns`` and ``value``, or null if the value is null."""
    return when(value.isNotNull(), struct("ts_ns", value.alias("value")))


def earliest(
    value: Column, order: str = "ts_ns", arrival: str = INGESTION_TIME_EXPR
) -> Column:
    """Aggregate to the earliest :func:`timestamped_value`, breaking ties by earliest ingestion time."""
    return F.min(_with_sort_key(value, order, arrival)).dropFields("arrival")


def newest(
    value: Column, order: str = "ts_ns", arrival: str = INGESTION_TIME_EXPR
) -> Column:
    """Aggregate to the latest :func:`timestamped_value`, breaking ties by earliest ingestion time."""
    return F.max(_with_sort_key(value, order, f"-{arrival}")).dropFields("arrival")


def interpolate_linear(
    ts: Column, before: Column, after: Column, *, vectors: bool = False
) -> Column:
    """Linearly interpolate the value at ``ts`` between two :func:`timestamped_value` points.

    Time differences are computed on integers first to preserve nanosecond precision. Vectors are
    interpolated element-wise; an element is null unless it is finite in both.
    """
    fraction = try_divide(ts - before["ts_ns"], after["ts_ns"] - before["ts_ns"])

    def interpolate(start: Column, end: Column) -> Column:
        return when(is_finite(start) & is_finite(end), start + (end - start) * fraction)

    if vectors:
        return zip_with(before["value"], after["value"], interpolate)
    return interpolate(before["value"].cast("double"), after["value"].cast("double"))


def _with_sort_key(value: Column, order: str, arrival: str) -> Column:
    sort_key = [named(order).alias("ts_ns"), expr(arrival).alias("arrival")]
    return when(value.isNotNull(), struct(*sort_key, value.alias("value")))
