"""Predefined jobs that write run data. ``target`` defaults to a new directory under the shared directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from signalloom.functions.vectors import finite_sum
from signalloom.operators.reshape import unpivot_packed_signals
from signalloom.plans.alignment.merge import merge_runs, resolve_merge_layouts
from signalloom.plans.catalog.lookup import Matching
from signalloom.plans.ring import BEAM_SIGNALS, WEEK_STARTS, machine_layout
from signalloom.plans.runs.records import get_completed_runs, get_mode_periods
from signalloom.plans.storage.reading_store import ReadingStore, split_by_arrival_time
from signalloom.plans.storage.run_store import RunStore
from signalloom.plans.storage.trends import compute_element_growth
from signalloom.session import new_scratch_path, create_small_df, written
from signalloom.sources.archive import DEFAULT_SYSTEM, Archive, union_by_name

MODE = machine_layout("mode_name")
MODE_AND_FOCUS = machine_layout("mode_name", "focus")
CHARGES = machine_layout("charge_a", "charge_b")
RING_STATES = Matching(
    ["%RUN:MO%", "RING.OPTICS:%"], ["scalar", "string"], DEFAULT_SYSTEM
)
RING_AND_MAGNET_STATES = replace(
    RING_STATES, patterns=[*RING_STATES.patterns, "MAG.%:SETPOINT"]
)
RING_AND_MAGNET_SAMPLES = Matching(
    ["RING.%", "MAG.%:MEASURED"], ["scalar", "vector"], DEFAULT_SYSTEM
)
STATE_VALUES_PER_FILE = 1 << 20


def run_merged_export(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Write every completed run's merged table at five-second resolution as one Parquet table."""
    merged_df = merge_runs(
        Archive(spark, archive_dir), None, MODE_AND_FOCUS, BEAM_SIGNALS, bin_width="5s"
    )
    return written(merged_df, target or new_scratch_path(spark, "merged-runs"))


def last_run_merge_by_patterns(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Write the last run's ring and magnet signals merged at five-second resolution; return them in long format."""
    archive = Archive(spark, archive_dir)
    state_layout, sampled_layout = resolve_merge_layouts(
        archive, RING_AND_MAGNET_STATES, RING_AND_MAGNET_SAMPLES
    )
    merged_df = merge_runs(
        archive,
        "last",
        state_layout,
        sampled_layout,
        bin_width="5s",
        pack_sampled=True,
        pack_states=True,
    )
    rows_per_file = 1 + STATE_VALUES_PER_FILE // max(1, len(state_layout))
    keys = ["run_no", "ts_ns", "event_flag"]
    stored_df = written(
        merged_df,
        target or new_scratch_path(spark, "last-run"),
        rows_per_file=rows_per_file,
    )
    cells = union_by_name(
        [
            unpivot_packed_signals(stored_df, state_layout, keys, "states"),
            unpivot_packed_signals(stored_df, sampled_layout, keys, "samples"),
        ]
    )
    exploded_readings = posexplode(
        coalesce("vector_reading", array("scalar_reading"))
    ).alias("pos", "reading")
    long_df = cells.select(
        "run_no",
        "ts_ns",
        "variable_name",
        exploded_readings,
        "string_reading",
        "event_flag",
    )
    return long_df.dropna("all", subset=["reading", "string_reading"])


def run_store_by_patterns(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Store each completed run's pattern-matched ring and magnet signals, and return them in long format."""
    store = RunStore(
        spark, target or new_scratch_path(spark, "run-store"), pack_sampled=True
    )
    store.store(Archive(spark, archive_dir), None, RING_STATES, RING_AND_MAGNET_SAMPLES)
    stored_df = spark.read.schema(store.table.schema()).parquet(store.table.path)
    cells = store.cells(
        stored_df.withColumn("mode_name", store.mode()),
        ["run_no", "ts_ns", "mode_name", "event_flag"],
    )
    reading = coalesce("scalar_reading", finite_sum(col("vector_reading"))).alias(
        "reading"
    )
    return cells.select(
        "run_no",
        "ts_ns",
        "variable_name",
        reading,
        "string_reading",
        "mode_name",
        "event_flag",
    )


def stored_slot_width_growth(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Store per-slot beam widths by run, then compute their growth rates in STABLE mode from the store."""
    path = target or new_scratch_path(spark, "run-store")
    width_layout = {
        signal.name: signal for signal in machine_layout("width_x", "width_y").values()
    }
    RunStore(spark, path).store(Archive(spark, archive_dir), None, MODE, width_layout)
    return compute_element_growth(
        spark, path, "STABLE", list(width_layout)
    ).withColumnRenamed("mean", "mean_width")


def run_store_build(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Store each completed run's raw merged table, including slot charges, partitioned by run and mode."""
    store = RunStore(spark, target or new_scratch_path(spark, "run-store"))
    store.store(
        Archive(spark, archive_dir),
        None,
        MODE_AND_FOCUS,
        BEAM_SIGNALS | machine_layout("charges"),
    )
    value_columns = [
        *MODE_AND_FOCUS,
        *BEAM_SIGNALS,
        finite_sum(col("charges")).alias("charges_sum"),
    ]
    return store.read().select(
        "run_no", "ts_ns", *value_columns, "event_flag", "creation_ns"
    )


def run_store_backfill(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill a store of beam charges, and return each run's status and stored row and mode counts."""
    store = RunStore(spark, target or new_scratch_path(spark, "run-store"))
    statuses = store.store(Archive(spark, archive_dir), None, MODE, CHARGES)
    mode_counts = store.read().groupBy("run_no", "mode_name").count()
    run_sizes = mode_counts.groupBy("run_no").agg(
        F.sum("count").alias("stored_rows"), count("*").alias("stored_modes")
    )
    return (
        create_small_df(spark, statuses.items(), "run_no BIGINT, status STRING")
        .join(run_sizes, "run_no", "left")
        .fillna(0)
    )


def run_store_add_signals(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Store all runs with the first beam's charge, then add two signal columns to those that reached STABLE."""
    archive = Archive(spark, archive_dir)
    store = RunStore(spark, target or new_scratch_path(spark, "run-store"))
    store.store(archive, None, MODE, machine_layout("charge_a"))
    store.add_signals(
        archive, get_mode_periods(archive, "STABLE"), machine_layout("charge_b", "rate")
    )
    return store.read().select(
        "run_no", "ts_ns", *MODE, *CHARGES, "rate", "event_flag", "creation_ns"
    )


def run_store_merge_late_rows(
    spark: SparkSession, archive_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the scalar rows into a per-run store in weekly batches, and report what each batch added."""
    archive = Archive(spark, archive_dir)
    store = ReadingStore(
        spark,
        target or new_scratch_path(spark, "reading-store"),
        get_completed_runs(archive),
    )
    return union_by_name(
        store.merge(batch_df).select(lit(batch_no).alias("delivery"), "*")
        for batch_no, batch_df in enumerate(
            split_by_arrival_time(archive.readings("scalar"), WEEK_STARTS), start=1
        )
    )
