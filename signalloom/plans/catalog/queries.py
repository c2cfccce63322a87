"""Predefined jobs for the signal catalog and saved groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit, when

from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.plans.catalog.correlations import correlate_within_groups
from signalloom.plans.catalog.lookup import (
    get_group_entries,
    search_catalog,
    get_selected_members,
)
from signalloom.sources.archive import VALUE_TYPES, Archive, union_by_name


def catalog_search(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the distinct catalog entries that match any of several overlapping patterns, numbered in sort order."""
    patterns = ["%:MEASURED", "MAG.S_.%", "RING.%:CHARGE_%", "%RUN:MO%", r"%:DUTY\_\%"]
    return search_catalog(Archive(spark, archive_dir), patterns)


def catalog_coverage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Classify each signal as logged, silent or undeclared, and report its row count and time range."""
    archive = Archive(spark, archive_dir)
    logged = [
        archive.raw(value_type).select(*SIGNAL_KEYS, "ts_ns")
        for value_type in VALUE_TYPES
    ]
    declared = archive.table("signal_catalog").select(
        *SIGNAL_KEYS, lit(True).alias("declared")
    )
    status = (
        when(count("ts_ns") == 0, "silent")
        .when(bool_or("declared"), "logged")
        .otherwise("undeclared")
    )
    return (
        union_by_name([*logged, declared])
        .groupBy(*SIGNAL_KEYS)
        .agg(
            status.alias("status"),
            count("ts_ns").alias("n_rows"),
            F.min("ts_ns").alias("first_ns"),
            F.max("ts_ns").alias("last_ns"),
        )
    )


def group_lookup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the member names and the settings of every saved group."""
    return get_group_entries(Archive(spark, archive_dir))


def group_correlations(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Correlate the hourly means of each group's scalar signals, for pairs with at least five hours in common."""
    archive = Archive(spark, archive_dir)
    pairs = correlate_within_groups(
        archive.readings("scalar"), get_selected_members(archive), "1h", min_bins=5
    )
    return pairs.withColumnRenamed("n_bins", "n_hours")
