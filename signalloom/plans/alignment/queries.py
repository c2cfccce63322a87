"""Predefined jobs for time alignment of signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    posexplode_outer,
    when,
)

from signalloom.functions.instants import SECOND, utc_date
from signalloom.functions.names import extract_field
from signalloom.functions.readings import (
    DEVICE_KEYS,
    SIGNAL_KEYS,
    is_finite,
    timestamped_value,
)
from signalloom.operators import fill
from signalloom.operators.dedup import samples
from signalloom.operators.reshape import pivot, with_device
from signalloom.operators.series import Series, backward_fill_scan, previous
from signalloom.operators.states import StateLog, forward_fill_states
from signalloom.plans.alignment.merge import merge_devices, merge_window
from signalloom.plans.ring import (
    ARCHIVE_END,
    BEAM_SIGNALS,
    MACHINE_STATES,
    SECOND_DAY,
    device_layout,
    machine_layout,
)
from signalloom.sources.archive import DEFAULT_SYSTEM, Archive, Layout


def merge_state_samples(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge the raw beam signals with the active run, mode and focus, starting from the second day."""
    return merge_window(
        Archive(spark, archive_dir),
        MACHINE_STATES,
        BEAM_SIGNALS,
        SECOND_DAY,
        ARCHIVE_END,
    )


def merge_state_subsampled(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge five-second means of the beam signals with the active run, mode and focus."""
    archive = Archive(spark, archive_dir)
    window = (SECOND_DAY, ARCHIVE_END)
    return merge_window(
        archive,
        MACHINE_STATES,
        BEAM_SIGNALS,
        *window,
        bin_width="5s",
        end_included=False,
    )


def merge_state_vectors(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge element-wise five-second means of the per-slot vectors with the active run, mode and focus."""
    archive = Archive(spark, archive_dir)
    slot_layout = machine_layout("charges", "width_x", "width_y")
    return merge_window(archive, MACHINE_STATES, slot_layout, bin_width="5s")


def device_state_merge(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge each device's measurements and drive with its own status and setpoint."""
    return merge_devices(
        Archive(spark, archive_dir),
        device_layout("status", "setpoint"),
        device_layout("measured", "drive"),
    )


def samples_with_machine_state(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Enrich every scalar sample in the archive with the run, mode and focus as of its timestamp."""
    archive = Archive(spark, archive_dir)
    state_log = StateLog.of(archive, MACHINE_STATES)
    return state_log.attach(samples(archive.readings("scalar"))).select(
        *SIGNAL_KEYS, "ts_ns", "reading", *MACHINE_STATES
    )


def pivot_device_fields(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Pivot the scalar log to one row per device and timestamp, with a column for each of four fields."""
    layout = device_layout("drive", "measured", "setpoint", "temperature")
    field_to_column = {field.name: column for column, field in layout.items()}
    readings = Archive(spark, archive_dir).selected(layout)["scalar"]
    field_readings = with_device(readings).withColumn(
        "field", extract_field(col("variable_name"))
    )
    pivoted = pivot(
        field_readings,
        list(field_to_column),
        index=[*DEVICE_KEYS, "ts_ns"],
        columns="field",
        on_duplicate="first",
    )
    return pivoted.withColumnsRenamed(field_to_column)


def union_forward_fill(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Union ring and injector extractions on a shared time axis and forward-fill every column."""
    archive = Archive(spark, archive_dir)
    # Ring and injector scalars are stored in the same table, so they share a scan.
    layouts = [
        machine_layout("charge_a", "charge_b", "amps", "shot"),
        machine_layout("cycle_name"),
    ]
    columns = [column for layout in layouts for column in layout]
    return fill.union_forward_fill(
        [archive.cells(layout) for layout in layouts], columns
    )


def backward_fill(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Backward-fill missing integer readings, falling back to the previous value, and record each value's source."""
    ts = col("ts_ns")
    source_ns = col("source.ts_ns")
    series = Series.of_cells(
        Archive(spark, archive_dir).raw("long"), ["reading"], SIGNAL_KEYS
    )
    with_neighbours = series.scan(
        later=backward_fill_scan("reading", stamp=True),
        earlier=previous("reading", stamp=True),
    ).table()
    origin = (
        when(source_ns == ts, "own")
        .when(source_ns > ts, "next")
        .when(source_ns < ts, "previous")
    )
    return with_neighbours.withColumn("source", coalesce("later", "earlier")).select(
        *SIGNAL_KEYS,
        "ts_ns",
        col("source.value").alias("reading"),
        origin.otherwise("none").alias("origin"),
        source_ns.alias("source_ns"),
    )


def interpolate_scalar(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Interpolate the beam signals onto the union of their timestamps so they can be combined row by row."""
    return _interpolate_signals(Archive(spark, archive_dir), BEAM_SIGNALS)


def interpolate_vector(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Interpolate all per-slot vector signals element-wise onto the union of their timestamps."""
    is_per_slot = (col("system_name") == DEFAULT_SYSTEM) & col(
        "variable_name"
    ).startswith("RING.SLOT:")
    vectors = fill.interpolate_to_shared_timestamps(
        Archive(spark, archive_dir).readings("vector").where(is_per_slot)
    )
    elements = vectors.select(
        "variable_name",
        "ts_ns",
        posexplode_outer("reading").alias("pos", "element_value"),
        "is_interpolated",
    )
    return elements.where(is_finite(col("element_value")))


def interpolated_vector_ratio(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each slot's horizontal-to-vertical width ratio, interpolating because their timestamps differ."""
    widths = _interpolate_signals(
        Archive(spark, archive_dir), machine_layout("width_x", "width_y")
    )
    slots = widths.select(
        "ts_ns", posexplode_outer(arrays_zip("width_x", "width_y")).alias("pos", "slot")
    )
    width_x = col("width_x")
    width_y = col("width_y")
    return (
        slots.select("ts_ns", "pos", "slot.*")
        .where(is_finite(width_x) & is_finite(width_y) & (width_y != 0))
        .withColumn("ratio", width_x / width_y)
    )


def cycle_statistics(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Match each injector shot to the latest cycle started within the preceding second, and aggregate by day and cycle."""
    cells = Archive(spark, archive_dir).cells(machine_layout("shot", "cycle_name"))
    shots = forward_fill_states(
        cells.withColumn("cycle", timestamped_value(col("cycle_name"))),
        ["cycle"],
        ["shot"],
    ).table()
    return (
        shots.where(
            col("shot").isNotNull() & (col("ts_ns") - col("cycle.ts_ns") < SECOND)
        )
        .groupBy(
            utc_date(col("ts_ns")).alias("utc_day"),
            col("cycle.value").alias("cycle_name"),
        )
        .agg(
            count("*").alias("n_shots"),
            F.sum("shot").alias("total_charge"),
            avg("shot").alias("mean_charge"),
            F.max("shot").alias("max_charge"),
        )
    )


def _interpolate_signals(archive: Archive, layout: Layout) -> DataFrame:
    return fill.interpolate(
        Series.of_cells(archive.cells(layout), layout), layout
    ).table()
