"""Predefined extraction queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, size, when

from signalloom.functions.names import named
from signalloom.functions.readings import SIGNAL_KEYS
from signalloom.functions.vectors import finite_sum
from signalloom.operators.dedup import samples
from signalloom.operators.fill import latest_readings_as_of
from signalloom.operators.reshape import align, value_counts, with_utc
from signalloom.plans.catalog.lookup import resolve_catalog_systems
from signalloom.plans.extraction.periods import (
    groups_between_modes,
    groups_by_run,
    rows_by_run,
    replace_vectors_with_sizes,
)
from signalloom.plans.extraction.requests import validate_requests, serve_requests
from signalloom.plans.extraction.scans import (
    entity_key,
    with_entity_names,
    scan_entities,
    scan_signals,
)
from signalloom.plans.extraction.wide import (
    group_layout,
    mode_window_table,
    run_table,
    wide_table,
)
from signalloom.plans.ring import (
    ARCHIVE_END,
    ARCHIVE_START,
    DEVICE_FIELDS,
    MACHINE_SIGNALS,
    machine_layout,
)
from signalloom.session import new_scratch_path, written
from signalloom.sources.archive import VALUE_TYPES, Archive, union_by_name, usable

ZERO_CELSIUS_IN_KELVIN = 273.15
OVERVIEW_GROUPS = ["Ring overview", "Beam quality"]


def extract_by_variable(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Extract the raw rows of the charge monitors, magnets and measurements by name pattern."""
    patterns = ["RING.%:CHARGE_%", "%:MEASURED", "MAG.S_.%", "%BEND:AMPS"]
    raw_df = scan_signals(
        Archive(spark, archive_dir),
        patterns,
        "2025-03-02 00:00:00.000417331",
        1743120000000417331,
    )
    return raw_df.drop("logged_at")


def extract_by_entity_patterns(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Extract the entity records whose keys match any of several sets of patterns."""
    selectors = [
        {"device": "MAG.%", "property": "Read%"},
        {"device": "RING.%", "property": "Angle%"},
        {"device": "%.S_.%", "property": "Set_ing"},
        {"channel": "_"},
    ]
    records = scan_entities(
        Archive(spark, archive_dir), selectors, 1740873600000417331, 1743120000000417331
    )
    return records.select(
        "ts_ns", *_entity_key_columns("device", "property", "channel"), "reading"
    )


def extract_by_entity_exact(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Extract steering angle records by exact key match, using timestamp strings as bounds."""
    angle_selector = {"device": "RING.STEER", "property": "Angle"}
    start = "2025-03-02 00:00:00.000"
    end = "2025-03-28 00:00:00.000"
    records = scan_entities(
        Archive(spark, archive_dir), [angle_selector], start, end, exact=True
    )
    return records.select(
        "ts_ns", *_entity_key_columns("device", "property"), "reading"
    )


def entity_combined_names(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Convert entity records to signals named ``<device>:<property>``."""
    records = with_entity_names(
        Archive(spark, archive_dir).table("entity_records"), ["device", "property"]
    )
    return records.select("ts_ns", *SIGNAL_KEYS, "reading")


def extract_wide(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Align machine-wide signals of all four types by timestamp, resolving their systems from the catalog."""
    archive = Archive(spark, archive_dir)
    layout = machine_layout(
        "charge_a",
        "charge_b",
        "charge_c",
        "amps",
        "shot",
        "run_no",
        "mode_name",
        "charges",
    )
    wide_df = wide_table(
        archive, resolve_catalog_systems(archive, layout), ARCHIVE_START, ARCHIVE_END
    )
    return wide_df.withColumn("charges_sum", finite_sum(col("charges"))).drop("charges")


def extract_wide_by_pattern(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Pivot all catalogued ring, run and injector signals into columns named after the signals."""
    return wide_table(Archive(spark, archive_dir), ["RING.%", "RUN:%", "INJ.%"])


def extract_cycle_table(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Align injector cycle names and numbers by timestamp, flagging the first occurrence of each name."""
    archive = Archive(spark, archive_dir)
    layout = machine_layout("cycle_name", "cycle_no")
    first_occurrences = (
        samples(archive.readings(layout["cycle_name"]))
        .groupBy("reading")
        .agg(F.min("ts_ns").alias("ts_ns"))
    )
    # Join on the timestamp so that a frequent name does not become a hot key.
    joined_df = with_utc(align(archive.cells(layout), layout)).join(
        first_occurrences, "ts_ns", "left"
    )
    return joined_df.withColumn("first_of_name", col("reading").isNotNull()).drop(
        "reading"
    )


def run_raw_extract(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Extract the raw rows of all catalogued scalar signals for each completed run."""
    return rows_by_run(Archive(spark, archive_dir), None, ["%"]).reported()


def last_completed_run_extract(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return a wide table of mode changes and beam charges for the most recently completed run."""
    return run_table(
        Archive(spark, archive_dir),
        "last",
        machine_layout("mode_name", "charge_a", "charge_b"),
    )


def group_over_runs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Extract the signals of every saved group for each completed run."""
    return replace_vectors_with_sizes(groups_by_run(Archive(spark, archive_dir)))


def group_over_mode_window(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Extract the signals of the two overview groups from each run's first RAMP to its last RAMPDOWN."""
    outcome = groups_between_modes(
        Archive(spark, archive_dir), OVERVIEW_GROUPS, "RAMP", "RAMPDOWN"
    )
    return replace_vectors_with_sizes(outcome.reported())


def mode_window_wide(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Write the overview groups as a wide table (first RAMP to last RAMPDOWN per run) and return row summaries."""
    archive = Archive(spark, archive_dir)
    outcome = mode_window_table(archive, None, OVERVIEW_GROUPS, "RAMP", "RAMPDOWN")
    wide_df = written(
        outcome.reported(), target or new_scratch_path(spark, "mode-windows")
    )
    signal_cols = {
        signal: named(col_name)
        for col_name, signal in group_layout(archive, OVERVIEW_GROUPS).items()
    }
    scalars = array(
        *(
            column
            for signal, column in signal_cols.items()
            if signal.value_type == "scalar"
        )
    )
    non_null_flags = array(
        *(when(column.isNotNull(), True) for column in signal_cols.values())
    )
    return wide_df.select(
        "run_no",
        "ts_ns",
        "ts_utc",
        signal_cols.get(MACHINE_SIGNALS["charge_a"], lit(None))
        .cast("double")
        .alias("charge_a"),
        signal_cols.get(replace(MACHINE_SIGNALS["charge_a"], system="TEST"), lit(None))
        .cast("double")
        .alias("test_charge_a"),
        signal_cols.get(MACHINE_SIGNALS["mode_name"], lit(None))
        .cast("string")
        .alias("mode_name"),
        size(array_compact(non_null_flags)).alias("n_filled"),
        finite_sum(scalars.cast("array<double>")).alias("scalar_sum"),
    )


def last_value_before(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the latest value of every signal of every type as of 21 March, with unbounded lookback."""
    archive = Archive(spark, archive_dir)
    latest_values = union_by_name(
        latest_readings_as_of(
            archive.raw(value_type), "2025-03-21 00:00:00.000417331"
        ).select(
            lit(value_type).alias("value_type"),
            *SIGNAL_KEYS,
            "last_ns",
            col("reading").alias(f"{value_type}_reading"),
        )
        for value_type in VALUE_TYPES
    )
    return replace_vectors_with_sizes(latest_values)


def distinct_values(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the distinct values of each string signal, with occurrence counts and timestamps."""
    return value_counts(Archive(spark, archive_dir).raw("string"))


def request_validation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Validate every extraction request and parse its time bounds into exact nanosecond timestamps."""
    return validate_requests(
        Archive(spark, archive_dir).table("extract_requests")
    ).drop("patterns")


def request_batch_extract(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Process all valid extraction requests in one batch, each with its own patterns, system and window."""
    archive = Archive(spark, archive_dir)
    return serve_requests(
        archive.table("extract_requests"), archive.raw("scalar")
    ).reported()


def _entity_key_columns(*keys: str) -> list[Column]:
    return [entity_key(key).alias(key) for key in keys]
