"""Validate raw rows and split them into accepted and quarantined partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from signalloom.functions.readings import SIGNAL_KEYS, is_finite
from signalloom.functions.vectors import all_finite
from signalloom.operators.dedup import mark_first
from signalloom.session import map_concurrently
from signalloom.sources.archive import VALUE_TYPES, Archive, union_by_name


def with_verdicts(archive: Archive, value_type: str) -> DataFrame:
    """Return every raw row of a value type, labelled with the first matching ``verdict``.

    In order of precedence: ``uncatalogued``, ``missing``, ``not_finite``, ``accepted`` for one copy
    of the earliest-logged valid row per signal and timestamp, and ``repeat`` for valid duplicates.
    """
    raw_df = archive.raw(value_type)
    checked_df = raw_df.withColumn("flaw", _invalid_reading_reason(value_type))
    ranked_df = mark_first(
        checked_df, [asc_nulls_first("flaw"), "logged_at"], "is_first"
    )
    catalog_df = (
        archive.table("signal_catalog")
        .where(col("value_type") == value_type)
        .select(*SIGNAL_KEYS, "value_type")
    )
    verdict = coalesce(
        when(col("value_type").isNull(), "uncatalogued"),
        "flaw",
        when(col("is_first"), "accepted").otherwise("repeat"),
    )
    return ranked_df.join(catalog_df, "left").select(
        *raw_df.columns, verdict.alias("verdict")
    )


def validate_archive(archive: Archive, path: str) -> DataFrame:
    """Write each signal table partitioned by outcome, and count the written rows per system and verdict.

    ``<path>/signals_<type>/outcome=accepted`` holds the clean rows, and the ``outcome=quarantine``
    partition holds all other rows with their verdict. Both are written in a single pass.
    """

    def write_validated_table(value_type: str) -> DataFrame:
        table_path = f"{path}/signals_{value_type}"
        validated_df = with_verdicts(archive, value_type)
        outcome = when(col("verdict") == "accepted", "accepted").otherwise("quarantine")
        validated_df.withColumn("outcome", outcome).write.partitionBy(
            "outcome"
        ).parquet(table_path)
        stored_df = archive.spark.read.schema(validated_df.schema).parquet(table_path)
        return stored_df.select(
            lit(value_type).alias("value_type"), *SIGNAL_KEYS, "verdict"
        )

    return (
        union_by_name(
            map_concurrently(archive.spark, write_validated_table, VALUE_TYPES)
        )
        .groupBy("value_type", "system_name", "verdict")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("variable_name").alias("n_signals"),
        )
    )


def _invalid_reading_reason(value_type: str) -> Column:
    """Return the reason a row's reading is invalid, or null if it is valid."""
    reading = col("reading")
    if value_type == "vector":
        elements = reading["elements"]
        return when(zeroifnull(array_size(elements)) == 0, "missing").when(
            ~all_finite(elements), "not_finite"
        )
    missing_reason = when(reading.isNull(), "missing")
    return (
        missing_reason.when(~is_finite(reading), "not_finite")
        if value_type == "scalar"
        else missing_reason
    )
