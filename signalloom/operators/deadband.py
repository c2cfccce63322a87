"""Deadband compression: retain a sample only if it falls outside the band around the last retained sample.

The rule is sequential, but a hot signal is partitioned into many slices. For any value carried into a
slice, the first sample outside its band is a *record*: a new running maximum or minimum of the slice,
reached while all preceding samples still fit within one band. The algorithm therefore has three steps:

1. For each slice in parallel, compute the *exit* of every record: the last sample of the slice that
   would be retained if that record were retained.
2. Trace the path from record to record to find each slice's *entry*, the sample carried into it. Noisy
   signals have few records, so a single task traces the path. In a smooth signal every sample is a record,
   so each is linked to its successor, slice by slice, and the path is found by pointer doubling.
3. Compress all slices in parallel, starting from their entries. The result is exact.

Unsliced signals need only the last step. No task processes more than its share of the rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    last,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from signalloom.operators.batches import Columns, map_groups
from signalloom.operators.series import SLICE_COLUMN, Series
from signalloom.operators.skew import SLICES_PER_TASK, join_lookup
from signalloom.session import checkpoint_table, written
from signalloom.sources.archive import union_by_name

RECORD_SCHEMA = (
    "ts_ns BIGINT, reading DOUBLE, exit_ns BIGINT, exit DOUBLE, n_samples BIGINT"
)


def compress(series: Series, tolerance: float) -> DataFrame:
    """Return the samples that differ from the last retained ``reading`` by more than ``tolerance`` times its magnitude.

    ``n_covered`` counts each retained sample plus the dropped samples that follow it.
    """
    if not tolerance >= 0:
        raise ValueError(f"the tolerance must not be negative, but is {tolerance!r}")
    output_schema = series.rows.select(
        "ts_ns", "reading", lit(0).cast("long").alias("n_covered")
    ).schema

    def compress_part(part: Series) -> DataFrame:
        samples = (
            part.rows.join(_find_slice_entries(part, tolerance), part.partition, "left")
            if part.is_sliced
            else part.rows
        )
        compressed_df = map_groups(
            samples,
            part.partition,
            partial(_compress_slice, tolerance),
            output_schema,
            ["ts_ns"],
        )
        if part.is_sliced:
            compressed_df = compressed_df.groupBy(*part.keys, "ts_ns", "reading").agg(
                F.sum("n_covered").alias("n_covered")
            )
        return compressed_df.select(*part.keys, *output_schema.names)

    return series.apart(compress_part)


def _compress_slice(tolerance: float, samples: Columns) -> Columns:
    """Compress a slice from its entry, if any, and count how many of its samples each retained sample covers."""
    timestamps = samples["ts_ns"]
    values = samples["reading"]
    has_entry = "entry" in samples and bool(samples["has_entry"][0])
    if has_entry:
        timestamps = np.r_[samples["entry_ns"][0], timestamps]
        values = np.r_[samples["entry"][0], values]
    path = _path(
        _find_first_outside_band(values, np.arange(len(values)) + 1, values, tolerance)
    )
    n_covered = np.diff(path, append=len(values))
    n_covered[0] -= has_entry
    return {"ts_ns": timestamps[path], "reading": values[path], "n_covered": n_covered}


def _find_slice_entries(series: Series, tolerance: float) -> DataFrame:
    """Return the last sample retained before each slice as ``entry`` and ``entry_ns``, with a ``has_entry`` flag."""
    find_records = partial(_find_slice_records, tolerance)
    records = written(
        map_groups(
            series.rows,
            series.partition,
            find_records,
            StructType.fromDDL(RECORD_SCHEMA),
            ["ts_ns"],
        )
    )
    slice_stats = records.groupBy(*series.partition).agg(
        count("*").alias("n_records"),
        F.max("n_samples").alias("n_samples"),
        array(F.min("reading"), F.max("reading")).alias("extremes"),
    )
    exceeds_task_limit = (
        F.sum("n_records") > SLICES_PER_TASK * F.max("n_samples")
    ).alias("is_crowded")
    if (
        slice_stats.groupBy(*series.identity)
        .agg(exceeds_task_limit)
        .where("is_crowded")
        .isEmpty()
    ):
        output_schema = records.select(SLICE_COLUMN, "exit_ns", "exit").schema
        path_records = map_groups(
            records,
            series.identity,
            partial(_trace_record_path, tolerance),
            output_schema,
            ["ts_ns"],
        )
    else:
        path_records = _trace_record_path_by_doubling(
            records, _find_successors(records, slice_stats, series, tolerance), series
        )

    preceding_window = (
        Window.partitionBy(*series.identity)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_ns, entry = (
        last(name, ignorenulls=True).over(preceding_window)
        for name in ("exit_ns", "exit")
    )
    return slice_stats.join(path_records, series.partition, "left").select(
        *series.partition,
        entry.isNotNull().alias("has_entry"),
        coalesce(entry_ns, lit(0)).alias("entry_ns"),
        entry.alias("entry"),
    )


def _find_slice_records(tolerance: float, samples: Columns) -> Columns:
    """Return a slice's records (candidates for its first retained sample) and their exits."""
    timestamps = samples["ts_ns"]
    values = samples["reading"]
    indices = np.arange(len(samples["ts_ns"]))
    successor = _find_first_outside_band(values, indices + 1, values, tolerance)
    last_retained = np.where(successor < len(values), successor, indices)
    for _ in range(len(values).bit_length()):
        last_retained = last_retained[last_retained]

    running_max = np.maximum.accumulate(values[:-1])
    running_min = np.minimum.accumulate(values[:-1])
    # The band width is twice the tolerance; a factor of three allows for rounding error.
    may_fit_band = (running_max - running_min) * (
        1 - tolerance
    ) <= 3 * tolerance * np.maximum(running_max, -running_min)
    records = indices[
        np.r_[
            True,
            may_fit_band & ((values[1:] > running_max) | (values[1:] < running_min)),
        ]
    ]
    exits = last_retained[records]
    result = {
        "ts_ns": timestamps[records],
        "reading": values[records],
        "exit_ns": timestamps[exits],
        "exit": values[exits],
    }
    return result | {"n_samples": np.full(len(records), len(values))}


def _trace_record_path(tolerance: float, records: Columns) -> Columns:
    """Filter a signal's records to those that are the first retained sample of their slice."""
    next_slice_start = records[SLICE_COLUMN].searchsorted(
        records[SLICE_COLUMN], side="right"
    )
    path = _path(
        _find_first_outside_band(
            records["reading"], next_slice_start, records["exit"], tolerance
        )
    )
    return {name: values[path] for name, values in records.items()}


def _find_successors(
    records: DataFrame, slice_stats: DataFrame, series: Series, tolerance: float
) -> DataFrame:
    """Link each record (``ts_ns``) to the first record in a later slice (``next_ns``) outside its exit's band."""
    # Safe to collect and broadcast: there are only a few slices per shuffle task.
    bounds_df = slice_stats.groupBy(*series.identity).agg(
        sort_array(collect_list(struct(SLICE_COLUMN, "extremes")))
    )
    bounds_by_signal = {
        tuple(key): [np.ravel(field) for field in zip(*bounds)]
        for *key, bounds in bounds_df.collect()
    }
    broadcast_bounds = records.sparkSession.sparkContext.broadcast(bounds_by_signal)
    key_columns = series.identity

    def find_target_slices(group: Columns) -> Columns:
        slice_ids, extrema = broadcast_bounds.value[
            tuple(group[name][0] for name in key_columns)
        ]
        indices = _find_first_outside_band(
            extrema,
            2 * slice_ids.searchsorted(group[SLICE_COLUMN], side="right"),
            group["exit"],
            tolerance,
        )
        has_target = indices < len(extrema)
        return {
            "ts_ns": group["ts_ns"][has_target],
            "exit": group["exit"][has_target],
            "target": slice_ids[indices[has_target] // 2],
        }

    def find_target_records(group: Columns) -> Columns:
        is_query = np.isnan(group["reading"])
        indices = _find_first_outside_band(
            group["reading"][~is_query],
            np.zeros(is_query.sum(), int),
            group["exit"][is_query],
            tolerance,
        )
        return {
            "ts_ns": group["ts_ns"][is_query],
            "next_ns": group["ts_ns"][~is_query][indices],
        }

    query_schema = StructType.fromDDL("ts_ns BIGINT, exit DOUBLE, target INT")
    queries = written(
        map_groups(records, series.partition, find_target_slices, query_schema)
    )
    pair_keys = [*series.partition, "target"]
    targets = records.select(
        *key_columns, col(SLICE_COLUMN).alias("target"), "ts_ns", "reading"
    )
    combined_df = union_by_name(
        [
            queries,
            targets.join(
                queries.select(*pair_keys).distinct(), [*key_columns, "target"]
            ),
        ]
    )
    successors = map_groups(
        combined_df,
        pair_keys,
        find_target_records,
        StructType.fromDDL("ts_ns BIGINT, next_ns BIGINT"),
        ["ts_ns"],
    )
    return successors.drop(SLICE_COLUMN, "target")


def _trace_record_path_by_doubling(
    records: DataFrame, pointers: DataFrame, series: Series
) -> DataFrame:
    """Distributed version of :func:`_trace_record_path`. Each pass doubles the known path prefix and pointer distance."""
    join_keys = [*series.identity, "ts_ns"]
    path = checkpoint_table(
        records.groupBy(*series.identity).agg(F.min("ts_ns").alias("ts_ns"))
    )
    while True:
        pointers = written(pointers)
        new_nodes = (
            join_lookup(pointers, path, join_keys, "left_semi")
            .drop("ts_ns")
            .withColumnRenamed("next_ns", "ts_ns")
        )
        new_nodes = checkpoint_table(new_nodes)
        if new_nodes.isEmpty():
            return join_lookup(records, path, join_keys, "left_semi")
        path = path.unionByName(new_nodes)
        first_hops = pointers.select(
            *series.identity,
            col("ts_ns").alias("from_ns"),
            col("next_ns").alias("ts_ns"),
        )
        pointers = (
            join_lookup(first_hops, pointers, join_keys, small=False)
            .drop("ts_ns")
            .withColumnRenamed("from_ns", "ts_ns")
        )


def _path(successor: np.ndarray) -> np.ndarray:
    """Return the indices reachable from index 0. A successor past the end of the array terminates the path."""
    path = np.zeros(1, int)
    pointers = np.append(successor, len(successor))
    while path[-1] < len(successor):
        path = np.append(path, pointers[path])
        pointers = pointers[pointers]
    return path[path < len(successor)]


def _find_first_outside_band(
    values: np.ndarray, starts: np.ndarray, reference: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the index of the first value outside the band around ``reference``, at or after each start.

    The index is ``len(values)`` if there is none. All searches run as one vectorized traversal, up and
    then down a min/max segment tree.
    """
    padded = np.full(1 << len(values).bit_length(), np.nan)
    padded[: len(values)] = values
    levels = [(padded, padded)]
    while len(levels[-1][0]) > 2:
        maxima, minima = levels[-1]
        levels.append(
            (
                np.maximum(maxima[::2], maxima[1::2]),
                np.minimum(minima[::2], minima[1::2]),
            )
        )
    position, threshold = starts, tolerance * np.abs(reference)

    def can_skip_block(level: int) -> np.ndarray:
        (maxima, minima), block = levels[level], position >> level
        return (
            (block << level == position)
            & (maxima[block] - reference <= threshold)
            & (reference - minima[block] <= threshold)
        )

    for level in range(len(levels)):
        position = position + (can_skip_block(level) << level & position)
    for level in reversed(range(len(levels))):
        position = position + (can_skip_block(level) << level)
    return position
