"""Base class and helpers for live tables: consuming a stream and writing micro-batches to partitioned tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from signalloom.functions.instants import DAY, TimeWindow, floor_div
from signalloom.functions.names import any_of
from signalloom.sources.table import PartitionedTable

MergeFunction = Callable[[DataFrame], DataFrame]


class LiveTable(ABC):
    """A result that is updated incrementally from a stream. Its data and checkpoint are stored under ``path``.

    Subclasses set ``result`` to one of their tables. A batch counts as processed once every table has committed it.
    """

    result: PartitionedTable

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._tables: list[PartitionedTable] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream. Doing this here rather than per batch allows pushdown to the file scan."""
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. Must be idempotent, so it can be retried after a partial failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last batch."""

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint. Runs until caught up or, with ``every='1 minute'``, indefinitely."""
        for table in self._tables:
            table.settle()
        writer = self.prepare(stream).writeStream.foreachBatch(self._absorb_once)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.path}/progress").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the result."""
        self.follow(stream).awaitTermination()
        return self.read()

    def table(
        self, name: str, schema: str, partition_by: Sequence[str] = ("day",)
    ) -> PartitionedTable:
        """Register and return a partitioned table under this path."""
        self._tables.append(
            PartitionedTable(self.spark, f"{self.path}/{name}", partition_by, schema)
        )
        return self._tables[-1]

    def _absorb_once(self, batch: DataFrame, batch_id: int) -> None:
        if not all(table.has_batch(batch_id) for table in {self.result, *self._tables}):
            self.absorb(batch, batch_id)


def epoch_day(ts: Column | str) -> Column:
    """Return the partition column ``day``: whole UTC days since the Unix epoch."""
    return floor_div(col(ts) if isinstance(ts, str) else ts, DAY).alias("day")


def collect_distinct_days(df: DataFrame, day_col: Column | str = "day") -> set[int]:
    """Collect the distinct days in ``df``. The result has one value per day partition, regardless of row count."""
    return {row[0] for row in df.select(day_col).distinct().collect()}


def read_overlapping_range(
    table: PartitionedTable, df: DataFrame, tolerance_ns: int = 0
) -> DataFrame:
    """Read the table partitions that ``df`` touches, filtered to the per-partition timestamp ranges of ``df``.

    A tolerance widens the ranges, including into neighbouring days, and requires a table partitioned by day.
    """
    partition_bounds = df.groupBy(table.partition_by[0]).agg(
        F.min("ts_ns") - tolerance_ns, F.max("ts_ns") + tolerance_ns
    )
    ranges = partition_bounds.collect() if table.partitions() else []
    partitions = {partition for partition, _, _ in ranges}
    if tolerance_ns:
        partitions = {
            day
            for _, first_ns, last_ns in ranges
            for day in range(first_ns // DAY, last_ns // DAY + 1)
        }
    return table.read(partitions).where(
        any_of(TimeWindow(*bounds).holds() for _, *bounds in ranges)
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for the duration of the context. Lost blocks are recomputed from the source."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def append(
    table: PartitionedTable,
    changes: DataFrame,
    merge: MergeFunction | None,
    batch_id: int,
    *,
    is_merged: bool = False,
) -> None:
    """Append changes unless this batch is already committed. Readers apply the same ``merge`` across appends.

    ``merge`` reduces rows to an equivalent, smaller set, and must give the same result however they are batched.
    ``is_merged`` indicates that merging these changes would be a no-op.
    """
    if not table.has_batch(batch_id):
        table.write(
            merge(changes) if merge and not is_merged else changes, batch_id=batch_id
        )
        table.compact(table.fragmented(), merge)


def read_merged(table: PartitionedTable, merge: MergeFunction) -> DataFrame:
    """Read a table, merging only partitions with multiple writes. ``merge`` must not combine rows across partitions."""
    stored_df = table.read()
    # Check after listing the files, so that a concurrent append can't be left unmerged.
    needs_merge = col(table.partition_by[0]).isin(table.written_repeatedly())
    return stored_df.where(~needs_merge).unionByName(
        merge(stored_df.where(needs_merge))
    )


def upsert(
    table: PartitionedTable, changes: DataFrame, merge: MergeFunction, batch_id: int
) -> None:
    """Merge changes into the affected partitions unless this batch is already committed.

    ``merge`` receives the union of the stored and new rows, and returns one row per key.
    """
    if not table.has_batch(batch_id):
        affected_partitions = table.partitions_hit_by(changes)
        table.write(
            merge(changes.unionByName(table.read(affected_partitions))),
            affected_partitions,
            batch_id,
        )
