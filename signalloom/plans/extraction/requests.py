"""Validation and batch processing of user-submitted extraction requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, explode, lit, size, when

from signalloom.functions.instants import parse_instant
from signalloom.functions.names import any_of
from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.operators.intervals import IntervalStats, join_windows
from signalloom.operators.matching import match_patterns
from signalloom.operators.skew import join_lookup
from signalloom.plans.outcome import Outcome
from signalloom.session import checkpoint_table
from signalloom.sources.archive import DEFAULT_SYSTEM, MAX_LISTED_NAMES


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request with parsed bounds ``t0_ns`` and ``t1_ns`` and a ``status``: ``ok`` or its first error."""
    patterns = col("patterns")
    start_ns = col("t0_ns")
    end_ns = col("t1_ns")
    parsed_requests = requests.select(
        "request_id",
        coalesce("system_name", lit(DEFAULT_SYSTEM)).alias("system_name"),
        "patterns",
        parse_instant(col("t0_text")).alias("t0_ns"),
        parse_instant(col("t1_text")).alias("t1_ns"),
    )
    status = (
        when(patterns.isNull() | (size(patterns) == 0), "no_patterns")
        .when(exists(patterns, lambda pattern: pattern.isNull()), "null_pattern")
        .when(start_ns.isNull() | end_ns.isNull(), "bad_time")
        .when(start_ns >= end_ns, "bad_window")
        .otherwise("ok")
    )
    return parsed_requests.withColumn("status", status)


def serve_requests(requests: DataFrame, raw_df: DataFrame) -> Outcome:
    """Extract the raw rows for each valid request. Invalid requests are rejected with their validation error.

    Patterns are matched against distinct signal names rather than every row. This yields one window
    per request and signal, to which the rows are joined by signal and time bucket. Only the requested
    systems and time ranges are read.
    """
    validated_requests = checkpoint_table(validate_requests(requests))
    request_patterns = validated_requests.where(col("status") == "ok").select(
        "request_id",
        "system_name",
        col("t0_ns").alias("first_ns"),
        col("t1_ns").alias("last_ns"),
        explode("patterns").alias("pattern"),
    )
    raw_df = raw_df.where(_build_pushdown_filter(request_patterns))
    matched_names = checkpoint_table(
        match_patterns(request_patterns, raw_df, ["system_name"]).repartition(
            "variable_name"
        )
    )
    windows = checkpoint_table(
        join_lookup(matched_names, request_patterns, ["system_name", "pattern"])
        .drop("pattern")
        .distinct()
    )
    extracted_df = join_windows(
        raw_df.select(*SIGNAL_KEYS, "ts_ns", "reading"), windows, SIGNAL_KEYS
    )
    invalid_requests = validated_requests.where(col("status") != "ok").select(
        "request_id", col("status").alias("reason")
    )
    return Outcome(
        extracted_df.select("request_id", *SIGNAL_KEYS, "ts_ns", "reading"),
        invalid_requests,
    )


def _build_pushdown_filter(requests: DataFrame) -> Column:
    """Build a predicate on the requested time ranges and systems, using literals to allow pushdown."""
    spans = IntervalStats.of(requests, "first_ns", "last_ns").spans(
        requests, "first_ns", "last_ns"
    )
    time_filter = any_of(span.holds() for span in spans)
    systems = [
        system
        for (system,) in requests.select("system_name")
        .distinct()
        .take(MAX_LISTED_NAMES + 1)
    ]
    return (
        time_filter & col("system_name").isin(systems)
        if len(systems) <= MAX_LISTED_NAMES
        else time_filter
    )
