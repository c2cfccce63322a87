"""Extract the readings around device faults and group related faults into cascades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct, when

from signalloom.functions.instants import Duration, duration_ns
from signalloom.functions.readings import DEVICE_KEYS
from signalloom.operators.components import component_roots
from signalloom.operators.dedup import keep_first
from signalloom.operators.intervals import join_nearby
from signalloom.operators.reshape import with_device
from signalloom.operators.series import Series, forward_fill_scan, previous
from signalloom.operators.skew import join_lookup
from signalloom.session import checkpoint_table

FAULT = "FAULT"


def find_fault_timestamps(statuses: DataFrame) -> DataFrame:
    """Return the distinct device and timestamp pairs where any status row reports a fault."""
    return (
        with_device(statuses.where(col("reading") == FAULT))
        .select(*DEVICE_KEYS, "ts_ns")
        .distinct()
    )


def find_fault_onsets(statuses: DataFrame) -> DataFrame:
    """Return the timestamps (``fault_ns``) at which each device transitioned into the fault status."""
    with_previous = Series.of_samples(statuses).scan(before=previous("reading")).table()
    onsets = with_previous.where(
        (col("reading") == FAULT) & ~col("before").eqNullSafe(FAULT)
    )
    return with_device(onsets).select(*DEVICE_KEYS, col("ts_ns").alias("fault_ns"))


def extract_fault_context(
    readings: DataFrame, statuses: DataFrame, max_offset: Duration
) -> DataFrame:
    """Return the samples of all of a device's signals within ``max_offset`` of each of its fault onsets."""
    nearby = join_nearby(
        with_device(readings),
        checkpoint_table(find_fault_onsets(statuses)),
        "fault_ns",
        max_offset,
        DEVICE_KEYS,
    )
    keys = [*DEVICE_KEYS, "fault_ns", "variable_name", "offset_ns"]
    return keep_first(
        nearby.withColumn("offset_ns", col("ts_ns") - col("fault_ns")), keys
    ).select(*keys, "reading")


def find_cascades(
    statuses: DataFrame, members: DataFrame, max_gap: Duration
) -> DataFrame:
    """Return each fault along with its cascade's first fault and size.

    Two faults are linked if they are at most ``max_gap`` apart on the same device or on devices in the
    same group. A cascade is a connected component of these links. To avoid a self-join, faults are
    sessionised into bursts per group and per device, and each is linked to the first fault of each of its bursts.
    """
    faults = checkpoint_table(
        find_fault_timestamps(statuses).withColumn(
            "fault", struct("ts_ns", *DEVICE_KEYS)
        )
    )
    edges = _build_burst_edges(
        checkpoint_table(_explode_link_keys(faults, members)), duration_ns(max_gap)
    )
    roots = component_roots(edges).withColumnRenamed("node", "fault")

    origin = coalesce("root", "fault").alias("origin")
    fault_origins = checkpoint_table(
        faults.join(roots, "fault", "left").select("fault", origin)
    )
    cascade_sizes = fault_origins.groupBy("origin").agg(count("*").alias("n_faults"))
    return join_lookup(fault_origins, cascade_sizes, ["origin"]).select(
        "fault.system_name",
        "fault.device",
        col("fault.ts_ns").alias("fault_ns"),
        col("origin.ts_ns").alias("origin_ns"),
        col("origin.system_name").alias("origin_system"),
        col("origin.device").alias("origin_device"),
        "n_faults",
    )


def _explode_link_keys(faults: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per fault and link key (``lane``): one for its device and one for each of that device's groups."""
    group_keys = (
        with_device(members)
        .select("device", concat(lit("group "), "group_id").alias("lane"))
        .distinct()
    )
    keyed_by_device = faults.withColumn("lane", concat(lit("device "), "device"))
    return (
        join_lookup(faults, group_keys, ["device"])
        .unionByName(keyed_by_device)
        .select("lane", "ts_ns", "fault")
    )


def _build_burst_edges(keyed_faults: DataFrame, max_gap_ns: int) -> DataFrame:
    """Build an edge from each fault ``a`` to the first fault ``b`` of its burst.

    Within each ``lane``, a gap longer than ``max_gap_ns`` starts a new burst.
    """
    timestamps = Series.collapse(
        keyed_faults, ["lane"], {"first": F.min("fault")}
    ).scan(before_ns=previous("ts_ns"))
    is_same_burst = col("ts_ns") - col("before_ns") <= max_gap_ns
    burst_starts = timestamps.scan(
        head=forward_fill_scan(when(is_same_burst, None).otherwise(col("first")))
    ).table()
    joined = join_lookup(keyed_faults, burst_starts, ["lane", "ts_ns"], small=False)
    return joined.select(col("fault").alias("a"), col("head").alias("b"))
