"""A partitioned Parquet table with atomic partition appends and overwrites.

Spark's overwrite modes delete before committing, leave stale sub-partitions that are absent from the new
data, and can't distinguish partial writes from complete ones. Here, data is written to a hidden staging
directory, committed by publishing a small manifest, and only then moved to its final location::

    <path>/run_no=3101/mode=RAMP/part-....parquet
    <path>/_staging/<write>/    in-progress or failed writes
    <path>/_history/<write>/    partitions replaced by a write
    <path>/_manifests/000000000007.json

Between writes, the directory is a plain Parquet table. If a job fails during the move, this class reads committed
rows from their current location, and the next writer completes the move. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalloom.functions.names import quoted
from signalloom.session import create_small_df
from signalloom.sources.files import HadoopFileSystem

MANIFESTS = "_manifests"
STAGING = "_staging"
HISTORY = "_history"
MIN_APPENDS_TO_COMPACT = 16


class _PartitionMetadata(NamedTuple):
    """Counts of writes merged by a partition's last compaction and appended since, and its sole writer, if any."""

    merged: int = 0
    appended: int = 0
    sole_writer: str | None = None


@dataclass(frozen=True)
class _Manifest:
    """Table state after a commit. ``write`` is the commit ID and ``replaced`` lists the partitions it overwrote."""

    version: int = 0
    schema: StructType = field(default_factory=StructType)
    partitions: dict[int, _PartitionMetadata] = field(default_factory=dict)
    write: str = ""
    replaced: Sequence[int] = ()
    batch_id: int = -1
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> _Manifest:
        data = json.loads(text)
        partitions = {
            int(partition): _PartitionMetadata(*state)
            for partition, state in data["partitions"].items()
        }
        return cls(
            **data
            | {"schema": StructType.fromJson(data["schema"]), "partitions": partitions}
        )

    def text(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})


class PartitionedTable:
    """A table that is read and updated at partition granularity.

    An overwritten partition is deleted only if this instance was its sole writer. Data from other writers,
    including earlier jobs, is always retained as history.

    Args:
        spark: The Spark session.
        path: Root directory of the table; it need not exist yet.
        partition_by: The partition columns. The first must be a non-null integer and is the unit of update.
        schema: The initial schema. Writes may add columns.
        sort_by: Columns to sort by within each file, so readers can skip row groups.
        keep_history: Also retain overwritten partitions that this instance wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        schema: str,
        sort_by: Sequence[str] = (),
        *,
        keep_history: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.keep_history = keep_history
        self._files = HadoopFileSystem(spark, self.path)
        self._writer = uuid.uuid4().hex
        self._seen = _Manifest(schema=StructType.fromDDL(schema))

    def schema(self) -> StructType:
        """Return the table schema, merged across all writes."""
        return self._manifest().schema

    def notes(self) -> dict[str, Any]:
        """Return the custom table metadata saved by writers."""
        return self._manifest().notes

    def partitions(self) -> set[int]:
        """Return the non-empty partitions, ignoring uncommitted writes."""
        return set(self._manifest().partitions)

    def partitions_hit_by(self, rows: DataFrame) -> set[int]:
        """Return the existing partitions that writing ``rows`` would affect."""
        existing = self.partitions()
        if not existing:
            return set()
        return existing & {
            row[0] for row in rows.select(self.partition_by[0]).distinct().collect()
        }

    def written_repeatedly(self) -> set[int]:
        """Return the partitions that contain rows from more than one write."""
        return {
            partition
            for partition, state in self._manifest().partitions.items()
            if state.merged + state.appended > 1
        }

    def fragmented(self) -> set[int]:
        """Return the partitions due for compaction, based on appends relative to the writes last compacted.

        Compacting only these keeps write amplification within 2x over time.
        """
        states = self._manifest().partitions.items()
        return {
            partition
            for partition, state in states
            if state.appended >= max(MIN_APPENDS_TO_COMPACT, state.merged)
        }

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch ID, or a later one, has been committed."""
        return batch_id <= self._manifest().batch_id

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Columns missing from a partition are null.

        Later appends don't affect the result. If one of its partitions is overwritten, it fails and must be re-read.
        """
        manifest = self._manifest()
        selected = manifest.partitions.keys() & (
            manifest.partitions if partitions is None else set(partitions)
        )
        paths = [self._folder(self.path, partition) for partition in selected]
        if self._is_unsettled(manifest):
            staging_dir = self._staging(manifest)
            final_paths = [
                self._folder(self.path, partition)
                for partition in selected.difference(self._in_the_way(manifest))
            ]
            paths = list(
                filter(
                    self._files.exists,
                    final_paths
                    + [self._folder(staging_dir, partition) for partition in selected],
                )
            )
        dfs = [
            self.spark.read.schema(manifest.schema)
            .option("basePath", root)
            .parquet(*child_paths)
            for root in (self.path, self._staging(manifest))
            if (
                child_paths := [
                    path for path in paths if path.rpartition("/")[0] == root
                ]
            )
        ] or [create_small_df(self.spark, [], manifest.schema)]
        stored_df = dfs[0] if len(dfs) == 1 else dfs[0].unionByName(dfs[1])
        return stored_df.selectExpr(*map(quoted, manifest.schema.names))

    def write(
        self,
        rows: DataFrame,
        replace: Iterable[int] = (),
        batch_id: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> set[int]:
        """Append ``rows`` and remove the existing data of the partitions in ``replace``, in a single commit.

        Spark splits large partitions across tasks and writes small ones as a single file. Returns the
        partitions that received rows. ``batch_id`` and ``notes`` are saved in the same commit.
        """
        before = self._manifest()
        batch_id = before.batch_id if batch_id is None else batch_id
        return self._commit(
            rows,
            dict.fromkeys(replace, 0),
            batch_id=batch_id,
            notes={**before.notes, **(notes or {})},
        )

    def compact(
        self,
        partitions: Iterable[int],
        merge_func: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the small files left by appends, optionally applying ``merge_func`` to the partitions' rows."""
        states = self._manifest().partitions
        write_counts = {
            partition: states[partition].merged + states[partition].appended
            for partition in states.keys() & set(partitions)
        }
        if write_counts:
            self.settle()
            df = self.read(write_counts)
            self._commit(merge_func(df) if merge_func else df, write_counts)

    def settle(self) -> None:
        """Finalize the last commit by moving any remaining staged files to their final location.

        Only the table's writer may call this, and it must do so before reading data that it will write back.
        """
        manifest = self._manifest()
        staging_dir = self._staging(manifest)
        if stale_partitions := self._in_the_way(manifest):
            for partition in stale_partitions:
                self._files.merge(
                    self._folder(self.path, partition),
                    self._folder(self._history(manifest), partition),
                )
            self._files.mark(self._cleared_mark(manifest))
        for partition in self._partitions_in(staging_dir):
            self._files.merge(
                self._folder(staging_dir, partition), self._folder(self.path, partition)
            )

    def _commit(
        self, rows: DataFrame, replaced: Mapping[int, int], **manifest_updates: Any
    ) -> set[int]:
        """Stage, commit and finalize a write. ``replaced`` maps overwritten partitions to their merged write counts."""
        self.settle()
        before = self._manifest()
        after = replace(
            before,
            version=before.version + 1,
            schema=_merge_schemas(before.schema, rows.schema),
            write=f"{before.version + 1:06d}-{uuid.uuid4().hex[:12]}",
            replaced=sorted(before.partitions.keys() & replaced.keys()),
            partitions={
                partition: state
                for partition, state in before.partitions.items()
                if partition not in replaced
            },
            **manifest_updates,
        )
        sorted_df = rows.hint("rebalance", *self.partition_by).sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )
        sorted_df.write.partitionBy(*self.partition_by).parquet(self._staging(after))

        written_partitions = self._partitions_in(self._staging(after))
        for partition in written_partitions:
            state = after.partitions.get(
                partition,
                _PartitionMetadata(replaced.get(partition, 0), 0, self._writer),
            )
            sole_writer = self._writer if state.sole_writer == self._writer else None
            after.partitions[partition] = _PartitionMetadata(
                state.merged, state.appended + 1, sole_writer
            )
        self._files.publish(self._manifest_file(after.version), after.text())
        self.settle()
        self._discard_own(before, after)
        return written_partitions

    def _discard_own(self, before: _Manifest, after: _Manifest) -> None:
        """Clean up the commit's staging directory and the overwritten partitions that only this instance wrote."""
        self._files.remove(self._staging(after))
        owned = [
            partition
            for partition in after.replaced
            if before.partitions[partition].sole_writer == self._writer
        ]
        if owned and not self.keep_history:
            history_dir = self._history(after)
            for path in (
                [history_dir]
                if owned == after.replaced
                else [self._folder(history_dir, partition) for partition in owned]
            ):
                self._files.remove(path)

    def _is_unsettled(self, manifest: _Manifest) -> bool:
        return bool(
            self._in_the_way(manifest) or self._partitions_in(self._staging(manifest))
        )

    def _in_the_way(self, manifest: _Manifest) -> Sequence[int]:
        """Return the overwritten partitions, unless a marker file confirms they were all moved to history."""
        return (
            manifest.replaced
            if manifest.replaced
            and not self._files.exists(self._cleared_mark(manifest))
            else ()
        )

    def _cleared_mark(self, manifest: _Manifest) -> str:
        return f"{self.path}/{MANIFESTS}/{manifest.version:012d}.cleared"

    def _staging(self, manifest: _Manifest) -> str:
        return f"{self.path}/{STAGING}/{manifest.write}"

    def _history(self, manifest: _Manifest) -> str:
        return f"{self.path}/{HISTORY}/{manifest.write}"

    def _folder(self, root: str, partition: int) -> str:
        return f"{root}/{self.partition_by[0]}={partition}"

    def _partitions_in(self, directory: str) -> set[int]:
        prefix = f"{self.partition_by[0]}="
        return {
            int(name.removeprefix(prefix))
            for name in self._files.names(directory)
            if name.startswith(prefix)
        }

    def _manifest_file(self, version: int) -> str:
        return f"{self.path}/{MANIFESTS}/{version:012d}.json"

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._seen.version, 1
        while step:
            if self._files.exists(self._manifest_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._seen.version:
            self._seen = _Manifest.parse(self._files.read(self._manifest_file(version)))
        return self._seen


def _merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Merge two schemas. Raise ``TypeError`` if a column's type would change."""
    existing_types = {column.name: column.dataType.simpleString() for column in schema}
    for column in other:
        incoming_type = column.dataType.simpleString()
        if existing_types.get(column.name, incoming_type) != incoming_type:
            raise TypeError(
                f"column {column.name!r} is stored as {existing_types[column.name]}, not as {incoming_type}"
            )
    return StructType(
        [
            *schema,
            *(
                column
                for column in other.toNullable()
                if column.name not in existing_types
            ),
        ]
    )
