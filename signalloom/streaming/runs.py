"""Live tables for run intervals and for rows partitioned by run and mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, xxhash64

from signalloom.functions.instants import DAY, MAX_TS_NS
from signalloom.functions.readings import SAMPLE_KEYS
from signalloom.operators.dedup import keep_first
from signalloom.operators.intervals import IntervalIndex, build_disjoint_timeline
from signalloom.plans.runs.records import derive_run_intervals
from signalloom.plans.storage.run_store import (
    MODE_PARTITION_COLUMN,
    mode_partition_value,
)
from signalloom.session import checkpoint_table, get_min_split_rows
from signalloom.sources.archive import SCHEMAS, Archive, usable
from signalloom.sources.table import PartitionedTable
from signalloom.streaming.live import (
    LiveTable,
    append,
    cached,
    epoch_day,
    read_overlapping_range,
    upsert,
)

# Deduplication key: rows that match on these columns are duplicates of the same write.
WRITE_KEYS = [*SAMPLE_KEYS, "logged_at"]


class RunIntervals(LiveTable):
    """Intervals derived from one run number signal. Late data moves or splits them as if it had arrived on time.

    Intervals are recomputed only from the one that was active just before the batch's earliest timestamp.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.log = self.table("log", f"day BIGINT, {SCHEMAS['signals_long']}")
        interval_schema = "day BIGINT, run_no BIGINT, start_ns BIGINT, end_ns BIGINT, n_instants BIGINT"
        self.result = self.table("intervals", interval_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable(stream).select("*", epoch_day("ts_ns"))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            upsert(self.log, batch, keep_first, batch_id)
            since_ns = self._affected_since(batch.agg(F.min("ts_ns")).first()[0])
        days = [day for day in self.log.partitions() if day >= since_ns // DAY]
        recomputed_df = derive_run_intervals(
            self.log.read(days).where(col("ts_ns") >= since_ns)
        ).select("*", epoch_day("start_ns"))
        unaffected_df = self.result.read(days).where(col("start_ns") < since_ns)
        self.result.write(recomputed_df.unionByName(unaffected_df), days, batch_id)

    def read(self) -> DataFrame:
        return self.result.read().drop("day")

    def _affected_since(self, earliest_ns: int | None) -> int:
        if earliest_ns is None:
            return MAX_TS_NS
        earlier_intervals = self.result.read().where(col("start_ns") < earliest_ns)
        return earlier_intervals.agg(
            coalesce(F.max("start_ns"), lit(earliest_ns))
        ).first()[0]


class RunPartitionedRows(LiveTable):
    """Deduplicated scalar rows, partitioned by run and mode. Rows that match no mode are written to ``unfiled``.

    Where mode intervals overlap, the latest start takes precedence. Each batch uses the current mode records, which
    must be final for the incoming timestamps: stored rows are never moved, and deduplication only checks the
    target partition.
    """

    def __init__(self, spark: SparkSession, path: str, archive: Archive):
        super().__init__(spark, path)
        self.archive = archive
        self.unfiled = self.table("unfiled", f"day BIGINT, {SCHEMAS['signals_scalar']}")
        result_schema = f"run_no BIGINT, mode_name STRING, {SCHEMAS['signals_scalar']}"
        self.result = self.table(
            "filed", result_schema, ["run_no", MODE_PARTITION_COLUMN]
        )
        self._modes: IntervalIndex | None = None
        self._modes_digest: dict[str, int | None] = {}

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        has_mode = col("run_no").isNotNull()
        with cached(
            self._current_modes().holding(batch).drop("start_ns", "end_ns")
        ) as joined_df:
            _append_new_rows(
                self.unfiled,
                joined_df.where(~has_mode).select(*batch.columns, epoch_day("ts_ns")),
                batch_id,
            )
            _append_new_rows(self.result, joined_df.where(has_mode), batch_id)

    def read(self) -> DataFrame:
        return self.result.read().drop(MODE_PARTITION_COLUMN)

    def _current_modes(self) -> IntervalIndex:
        """Return the index from timestamp to run and mode, rebuilding it only when the mode records have changed."""
        run_modes = self.archive.table("run_modes")
        digest_exprs = count("*").alias("n_stays"), bit_xor(
            xxhash64(*run_modes.columns)
        ).alias("checksum")
        if (
            self._modes is None
            or run_modes.agg(*digest_exprs).first().asDict() != self._modes_digest
        ):
            observation = Observation()
            snapshot = checkpoint_table(run_modes.observe(observation, *digest_exprs))
            self._modes, self._modes_digest = (
                _build_mode_periods(snapshot, observation.get["n_stays"]),
                observation.get,
            )
        return self._modes


def _build_mode_periods(run_modes: DataFrame, n_rows: int) -> IntervalIndex:
    """Split the full timeline into disjoint intervals, each with its run, mode and partition value, if any.

    This takes several passes. Small inputs are coalesced to one partition so that no pass needs a shuffle.
    """

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return (
            df.coalesce(1)
            if n_rows <= get_min_split_rows(run_modes.sparkSession)
            else df
        )

    intervals = build_disjoint_timeline(
        coalesce_if_small(run_modes), ["run_no", "mode_name"]
    ).withColumn(MODE_PARTITION_COLUMN, mode_partition_value(col("mode_name")))
    return IntervalIndex.of(coalesce_if_small(checkpoint_table(intervals)))


def _append_new_rows(table: PartitionedTable, df: DataFrame, batch_id: int) -> None:
    """Append the distinct rows not yet in the table, scanning only the overlapping partitions and time ranges."""
    append(
        table,
        df.distinct().join(read_overlapping_range(table, df), WRITE_KEYS, "left_anti"),
        None,
        batch_id,
    )
