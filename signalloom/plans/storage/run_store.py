"""Parquet store for the merged tables of completed runs, partitioned by run and mode."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    map_zip_with,
    md5,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType

from signalloom.functions.names import named
from signalloom.operators.reshape import unpivot_signals, unpivot_packed_signals
from signalloom.plans.alignment.merge import merge_runs, resolve_merge_layouts
from signalloom.plans.catalog.lookup import Selection
from signalloom.plans.runs.records import RunSelection, get_requested_runs
from signalloom.sources.archive import Archive, Layout, Signal
from signalloom.sources.table import PartitionedTable

logger = logging.getLogger(__name__)

MODE_PARTITION_COLUMN = "mode"
MODE_COLUMNS = ("mode_name", "RUN:MODE")
RUNS_PER_WRITE = 100
STATUS_WRITTEN = "written"
MERGE_KEYS = ["run_no", "ts_ns"]


class RunStore:
    """A store of merged tables, one per completed run.

    Runs are committed atomically, so an interrupted job can safely be restarted.
    Every row has ``creation_ns``, the time at which its run was last written. The directory can also
    be read as plain Parquet; use ``mergeSchema`` if some runs have more signals than others.

    Args:
        spark: The Spark session.
        path: Root directory of the store; it need not exist yet.
        mode_column: The state column that determines a row's mode partition. Defaults to the column the
            store was written with, falling back to ``mode_name`` or ``RUN:MODE``.
        runs_per_write: Number of runs per commit, which bounds the work lost on failure.
        keep_history: Retain the previous version of an overwritten run even if this instance wrote it.
        pack_sampled: Store sampled signals in maps keyed by name (see :func:`merge_runs`) instead of one column
            per signal. An existing store keeps its current format.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        mode_column: str | None = None,
        runs_per_write: int = RUNS_PER_WRITE,
        *,
        keep_history: bool = False,
        pack_sampled: bool = False,
    ):
        partition_cols = ["run_no", MODE_PARTITION_COLUMN]
        schema = "run_no BIGINT, ts_ns BIGINT"
        self.table = PartitionedTable(
            spark, path, partition_cols, schema, ["ts_ns"], keep_history=keep_history
        )
        self.mode_column = mode_column
        self.runs_per_write = runs_per_write
        self.pack_sampled = pack_sampled

    def __contains__(self, run_no: int) -> bool:
        return run_no in self.stored_runs()

    def stored_runs(self) -> set[int]:
        """Return the run numbers of all committed runs."""
        return self.table.partitions()

    def read(
        self, run_nos: Iterable[int] | None = None, mode: str | None = None
    ) -> DataFrame:
        """Read the store, optionally pruning partitions by run and mode.

        Signals that were only added to other runs are null.
        """
        stored_df = self.table.read(run_nos)
        if mode is not None and MODE_PARTITION_COLUMN in stored_df.columns:
            stored_df = stored_df.where(
                (col(MODE_PARTITION_COLUMN) == mode_partition_value(lit(mode)))
                & (self.mode() == mode)
            )
        return stored_df.drop(MODE_PARTITION_COLUMN)

    def mode(self) -> Column:
        """Return a column expression for the mode of a stored row."""
        return _mode_or_null(self.table.notes().get("mode_column"))

    def signals(self, *roles: str) -> dict[str, Signal]:
        """Return the stored signals by column name, optionally filtered by role (``states`` or ``sampled``)."""
        layouts = (
            self.table.notes().get(role, {}) for role in roles or ("states", "sampled")
        )
        return {
            column: Signal(*signal_args)
            for layout in layouts
            for column, signal_args in layout.items()
        }

    def is_packed(self) -> bool:
        """Return whether sampled signals are stored in map columns."""
        metadata = self.table.notes()
        return metadata.get("packed", False) if metadata else self.pack_sampled

    def cells(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Unpivot rows read from the store, packed or not, to the long format of :func:`unpivot_signals`."""
        if not self.is_packed():
            return unpivot_signals(df, self.signals(), keys)
        samples_df = unpivot_packed_signals(
            df, self.signals("sampled"), keys, "samples"
        )
        return unpivot_signals(df, self.signals("states"), keys).unionByName(samples_df)

    def store(
        self,
        archive: Archive,
        runs: RunSelection,
        states: Selection,
        sampled: Selection,
    ) -> dict[int, str]:
        """Write the requested runs that are not yet stored and return the status of every requested run.

        The status is ``written`` unless the run is ``unknown``, still ``open``, has ``few_modes`` (fewer than two),
        is already ``present`` or is ``empty``. Skipped runs are also logged. ``states`` must include the mode column,
        unless it is given as patterns and the store has no mode column either; all rows then go to the null partition.
        """
        self.table.settle()
        is_explicit_layout, (states, sampled) = isinstance(
            states, Mapping
        ), resolve_merge_layouts(archive, states, sampled)
        metadata = self._notes(states, sampled)
        if metadata["mode_column"] is None:
            message = f"the states lack the column by which runs are filed: {' or '.join(self._mode_columns())}"
            if is_explicit_layout or self.table.notes().get("mode_column"):
                raise ValueError(message)
            logger.warning(message)
        mode_counts_df = (
            archive.table("run_modes")
            .groupBy("run_no")
            .agg(count("*").alias("n_modes"))
        )
        skip_reason = coalesce("reason", when(zeroifnull("n_modes") < 2, "few_modes"))
        requested_df = (
            get_requested_runs(archive, runs)
            .join(mode_counts_df, "run_no", "left")
            .select("run_no", skip_reason)
        )
        stored_runs = self.stored_runs()
        statuses = {
            run_no: reason or ("present" if run_no in stored_runs else STATUS_WRITTEN)
            for run_no, reason in requested_df.collect()
        }

        for batch in self._batches(statuses, sampled):
            written_runs = self._write(
                merge_runs(
                    archive, batch, states, sampled, pack_sampled=self.is_packed()
                ),
                metadata,
            )
            statuses |= {
                run_no: "empty" for run_no in batch if run_no not in written_runs
            }
        return _report_statuses(statuses)

    def add_signals(
        self, archive: Archive, runs: RunSelection, sampled: Selection
    ) -> dict[int, str]:
        """Upsert additional ``sampled`` signals into stored runs and return ``written`` or ``not_stored`` per run.

        Existing rows keep their values and gain the new ones. New timestamps are inserted as rows with all of
        the store's state columns. Each run is replaced atomically once its new version is fully written.
        """
        self.table.settle()
        states, sampled = resolve_merge_layouts(
            archive, self.signals("states"), sampled
        )
        metadata = self._notes(states, sampled)
        stored_runs = self.stored_runs()
        requested_df = get_requested_runs(archive, runs).select("run_no")
        statuses = {
            run_no: STATUS_WRITTEN if run_no in stored_runs else "not_stored"
            for (run_no,) in requested_df.collect()
        }

        for batch in self._batches(statuses, sampled) if self.table.notes() else ():
            added_df = merge_runs(
                archive, batch, states, sampled, pack_sampled=self.is_packed()
            )
            self._write(
                _merge_by_timestamp(self.read(batch).drop("creation_ns"), added_df),
                metadata,
                replace=batch,
            )
        return _report_statuses(statuses)

    def _mode_columns(self) -> Sequence[str]:
        mode_column = self.table.notes().get("mode_column") or self.mode_column
        return [mode_column] if mode_column else MODE_COLUMNS

    def _notes(self, states: Layout, sampled: Layout) -> dict[str, Any]:
        """Build the table metadata for a write. Raise if an existing column would map to a different signal."""
        existing = self.signals()
        incoming = {**states, **sampled}
        if conflicts := sorted(
            column
            for column, signal in incoming.items()
            if existing.get(column, signal) != signal
        ):
            raise ValueError(
                f"the store holds other signals in the columns {conflicts}"
            )
        layouts = {
            role: {
                column: astuple(signal)
                for column, signal in {**self.signals(role), **layout}.items()
            }
            for role, layout in (("states", states), ("sampled", sampled))
        }
        mode_column = next(
            (column for column in self._mode_columns() if column in states), None
        )
        return {**layouts, "mode_column": mode_column, "packed": self.is_packed()}

    def _batches(
        self, statuses: Mapping[int, str], columns: Iterable[str]
    ) -> list[list[int]]:
        """Split the runs to write into batches, one per commit."""
        run_nos = sorted(
            run_no for run_no, status in statuses.items() if status == STATUS_WRITTEN
        )
        if not run_nos and not {"event_flag", *columns} <= {
            *self.table.schema().names,
            *self.signals(),
        }:
            # An empty write still adds the columns to the schema, so readers can rely on them.
            return [[]]
        return [
            run_nos[start : start + self.runs_per_write]
            for start in range(0, len(run_nos), self.runs_per_write)
        ]

    def _write(
        self, df: DataFrame, metadata: Mapping[str, Any], replace: Sequence[int] = ()
    ) -> set[int]:
        if MODE_PARTITION_COLUMN in map(str.lower, df.columns):
            raise ValueError(
                f"no column may be named {MODE_PARTITION_COLUMN!r}, which is the name of the mode folders"
            )
        extra_cols = {
            "creation_ns": lit(time.time_ns()),
            MODE_PARTITION_COLUMN: mode_partition_value(
                _mode_or_null(metadata["mode_column"])
            ),
        }
        return self.table.write(df.withColumns(extra_cols), replace, notes=metadata)


def mode_partition_value(mode: Column) -> Column:
    """Return the partition value: the mode itself, or its hash if it is empty, too long or has special characters.

    The original value is preserved in the mode's state column.
    """
    return when(mode.rlike(r"\A[\w-]{1,64}\z"), mode).otherwise(md5(mode))


def _mode_or_null(column: str | None) -> Column:
    return named(column) if column else lit(None).cast("string")


def _merge_by_timestamp(stored_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Full outer join on run and timestamp, preferring the stored value when both sides have one."""
    aliases = {
        name: f"_added{index}"
        for index, name in enumerate(added_df.drop(*MERGE_KEYS).columns)
        if name in stored_df.columns
    }
    merged_cols = {
        name: coalesce(named(name), alias) for name, alias in aliases.items()
    }
    for name, alias in aliases.items():
        if isinstance(added_df.schema[name].dataType, MapType):
            merged_map = map_zip_with(
                name, alias, lambda _, old, new: coalesce(old, new)
            )
            merged_cols[name] = coalesce(merged_map, name, alias)
    merged_cols["event_flag"] = greatest("event_flag", aliases["event_flag"])
    return (
        stored_df.join(added_df.withColumnsRenamed(aliases), MERGE_KEYS, "full")
        .withColumns(merged_cols)
        .drop(*aliases.values())
    )


def _report_statuses(statuses: dict[int, str]) -> dict[int, str]:
    for reason in sorted(set(statuses.values()) - {STATUS_WRITTEN, "present"}):
        skipped_runs = sorted(
            run_no for run_no, status in statuses.items() if status == reason
        )
        logger.warning("skipped as %s: runs %s", reason, skipped_runs)
    return statuses
