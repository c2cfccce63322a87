"""As-of joins for hundreds of state signals.

One window function per state takes Spark longer to plan than to run. Instead, the changes stay in long format,
the data is range-partitioned into time slices, and each slice forward-fills all state columns at once in Arrow.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lead,
    max_by,
    sequence,
    struct,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from signalloom.functions.instants import MIN_TS_NS, TimeWindow
from signalloom.functions.names import quoted
from signalloom.operators.reshape import labelled_samples, assign_signal_labels
from signalloom.operators.skew import with_range_index
from signalloom.operators.states import get_values_as_of
from signalloom.session import create_small_df, written
from signalloom.sources.archive import Archive, Signal, union_by_name

CELLS_PER_BATCH = 1 << 20
CELLS_PER_SLICE = 1 << 20
# All states are replicated to every slice, so a slice needs enough rows to amortize that cost.
MIN_SLICE_ROWS = 256
MAX_SLICES = 1_024

Sources = Mapping[str, tuple[str, int]]
"""Maps each state name to its value type and label."""


@dataclass(frozen=True)
class WideStateLog:
    """The equivalent of :class:`~signalloom.operators.states.StateLog` for a large number of states.

    Attributes:
        states: The signal for each state column, keyed by column name.
        changes: ``ts_ns``, the signal's ``_label``, and its reading in a column named after its value type.
            Every signal has a row at ``MIN_TS_NS`` with its initial value or null.
    """

    states: Mapping[str, Signal]
    changes: DataFrame

    @classmethod
    def of(
        cls, archive: Archive, states: Mapping[str, Signal], window: TimeWindow
    ) -> WideStateLog:
        """Load the change log of the given signals within a window, including their initial values."""
        labels = assign_signal_labels(states)
        readings = archive.selected(states, window)
        samples = union_by_name(
            labelled_samples(df, value_type, labels, ["ts_ns"])
            for value_type, df in readings.items()
        )
        initial_values = {
            states[name]: value
            for name, value in get_values_as_of(
                archive, states, window.first_ns - 1
            ).items()
        }
        initial_rows = [
            [
                MIN_TS_NS,
                labels[signal],
                *(
                    value if value_type == signal.value_type else None
                    for value_type in readings
                ),
            ]
            for signal, value in initial_values.items()
        ]
        return cls(
            states,
            written(
                samples.union(
                    create_small_df(archive.spark, initial_rows, samples.schema)
                )
            ),
        )

    @property
    def instants(self) -> DataFrame:
        """The timestamps ``ts_ns`` at which states were logged, with one row per logged sample."""
        return self.changes.select("ts_ns").where(col("ts_ns") > MIN_TS_NS)

    def attach(
        self, df: DataFrame, at: Column | None = None, *, packed: bool = False
    ) -> DataFrame:
        """Add the state values as of each row's ``ts_ns``, or as of ``at`` if given.

        If ``packed``, non-null states are returned in the map columns ``<value type>_states``, keyed by name.
        """
        ts = (col("ts_ns") if at is None else at).alias("ts_ns")
        labels = assign_signal_labels(self.states)
        cuts = _cuts(df.select(ts), len(labels))
        nested = df.select(
            ts, expr(f"struct({', '.join(map(quoted, df.columns))})").alias("_row")
        )
        targets, changes = (
            with_range_index(table, cuts, _slice=col("ts_ns"))
            for table in (nested, self.changes)
        )
        combined = union_by_name(
            [targets, changes, _carry_forward_changes(changes, len(cuts))]
        )
        # The shuffled data is far smaller than the output, so Spark would choose too few partitions.
        partitioned = combined.repartitionById(len(cuts) + 1, "_slice")
        ordered = partitioned.sortWithinPartitions(
            "_slice", "ts_ns", col("_label").isNull()
        )

        sources = {
            name: (signal.value_type, labels[signal])
            for name, signal in self.states.items()
        }
        types = {
            value_type: self.changes.schema[value_type].dataType
            for value_type in _group_sources_by_type(sources)
        }
        if packed:
            state_fields = [
                StructField(
                    f"{value_type}_states", MapType(StringType(), types[value_type])
                )
                for value_type in types
            ]
        else:
            state_fields = [
                StructField(name, types[value_type])
                for name, (value_type, _) in sources.items()
            ]
        return ordered.mapInArrow(
            partial(_forward_fill_batches, sources, packed),
            StructType([*df.schema, *state_fields]).toNullable(),
        )


def _cuts(timestamps: DataFrame, n_states: int) -> list[int]:
    """Compute time boundaries that give each slice roughly the same number of cells (rows times states)."""
    percentiles = ", ".join(f"{i / MAX_SLICES}D" for i in range(MAX_SLICES))
    n_rows, quantiles = timestamps.agg(
        count("*"), expr(f"percentile_approx(ts_ns, array({percentiles}))")
    ).first()
    n_slices = min(
        n_rows * n_states // CELLS_PER_SLICE, n_rows // MIN_SLICE_ROWS, MAX_SLICES
    )
    return sorted({quantiles[i * MAX_SLICES // n_slices] for i in range(1, n_slices)})


def _carry_forward_changes(changes: DataFrame, last_slice: int) -> DataFrame:
    """Return each signal's last change before every slice, so that slices can be processed independently."""
    value_cols = changes.drop("_label", "_slice").columns
    last_changes = changes.groupBy("_label", "_slice").agg(
        max_by(struct(*value_cols), "ts_ns").alias("change")
    )
    until_slice = lead("_slice", 1, last_slice).over(
        Window.partitionBy("_label").orderBy("_slice")
    )
    carryover = last_changes.withColumn("until", until_slice).where("_slice < until")
    return carryover.select(
        "_label",
        "change.*",
        explode(sequence(col("_slice") + 1, "until")).alias("_slice"),
    )


def _forward_fill_batches(
    sources: Sources, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan changes and target rows in time order, filling each target with the latest value of every label."""
    n_labels = len({label for _, label in sources.values()})
    sources_by_type = _group_sources_by_type(sources)
    current_state = None
    for batch in _split_by_row_count(batches, max(1, CELLS_PER_BATCH // n_labels)):
        is_target = batch["_label"].is_null().to_numpy(zero_copy_only=False)
        changes = batch.drop_columns("_row").filter(~is_target)
        # The first rows of ``history`` hold the state before this batch, indexed by label.
        current_state = (
            changes.take(pa.nulls(n_labels, pa.int64()))
            if current_state is None
            else current_state
        )
        history = pa.concat_batches([current_state, changes])

        latest_idx = np.repeat(
            np.arange(n_labels)[:, None], is_target.sum() + 1, axis=1
        )
        change_positions = changes["_label"].to_numpy(), is_target.cumsum()[~is_target]
        np.maximum.at(latest_idx, change_positions, n_labels + np.arange(len(changes)))
        np.maximum.accumulate(latest_idx, axis=1, out=latest_idx)
        current_state = history.take(latest_idx[:, -1])
        if not is_target.any():
            continue

        targets = pa.RecordBatch.from_struct_array(batch["_row"].filter(is_target))
        if packed:
            states = {
                f"{value_type}_states": _as_maps(
                    names, history[value_type], latest_idx[labels, :-1].T
                )
                for value_type, (names, labels) in sources_by_type.items()
            }
        else:
            states = {
                name: history[value_type].take(latest_idx[label, :-1])
                for name, (value_type, label) in sources.items()
            }
        yield pa.record_batch(
            [*targets.columns, *states.values()], names=[*targets.schema.names, *states]
        )


def _split_by_row_count(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_rows`` target rows, not counting change rows."""
    for batch in batches:
        target_indices = np.flatnonzero(
            batch["_label"].is_null().to_numpy(zero_copy_only=False)
        )
        for start, end in pairwise(
            [0, *target_indices[max_rows::max_rows].tolist(), len(batch)]
        ):
            yield batch[start:end]


def _group_sources_by_type(sources: Sources) -> dict[str, tuple[pa.Array, np.ndarray]]:
    """Group state names and labels by value type."""
    by_type = defaultdict(dict)
    for name, (value_type, label) in sources.items():
        by_type[value_type][name] = label
    return {
        value_type: (pa.array(list(labels)), np.array(list(labels.values())))
        for value_type, labels in by_type.items()
    }


def _as_maps(names: pa.Array, readings: pa.Array, indices: np.ndarray) -> pa.MapArray:
    """Build one map per row of ``indices``, which selects a reading for each name. Null readings are omitted."""
    has_value = readings.is_valid().to_numpy(zero_copy_only=False)[indices]
    offsets = np.append(0, has_value.sum(axis=1).cumsum()).astype(np.int32)
    return pa.MapArray.from_arrays(
        offsets, names.take(has_value.nonzero()[1]), readings.take(indices[has_value])
    )
