"""Handing documents to tasks, and the Arrow batches in which tasks get them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)

from signalloom.functions.names import named

# Working arrays are some tens of times larger than the text from which they come.
CHUNK_BYTES = 1 << 20
TASK_BYTES = 64 << 20


def select_texts(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and ``text``, the latter never null."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def sanitize_text(column: str = "text") -> Column:
    """A text as tasks get it: empty if null, and with U+FFFD for bytes that aren't UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_as_struct(docs: DataFrame) -> Column:
    """All columns as one struct ``row``, in which their names can't clash with working columns."""
    return struct(*map(named, docs.columns)).alias("row")


def count_text_bytes(texts: DataFrame) -> int:
    """The size of all texts, counting one byte more for each."""
    return texts.agg(F.sum(octet_length("text").cast("long") + 1)).first()[0] or 0


def estimate_task_count(table: DataFrame, n_bytes: int) -> int:
    """Enough tasks to keep each within ``TASK_BYTES``, and to use every core unless there is very little to do."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(n_bytes / TASK_BYTES), min(cores, n_bytes // CHUNK_BYTES))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a text or binary column holds about ``size`` bytes in each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(chunk_offsets_by_size(sizes, size)):
            yield batch.slice(start, end - start)


def chunk_offsets_by_size(sizes: np.ndarray, total: int) -> np.ndarray:
    """The offsets of stretches of items whose sizes, the last item aside, add up to less than ``total``."""
    return run_offsets(lengths_to_offsets(sizes)[:-1] // total)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by an integer key so that no group is split; give the groups' offsets too."""
    held: list[pa.RecordBatch] = []

    def released() -> tuple[pa.RecordBatch, np.ndarray]:
        joined = pa.concat_batches(held)
        held.clear()
        return joined, run_offsets(joined[key].to_numpy())

    for batch in filter(len, batches):
        last_start = run_offsets(batch[key].to_numpy())[-2]
        if last_start or (held and held[-1][key][-1] != batch[key][0]):
            held.append(batch.slice(0, last_start))
            yield released()
        held.append(batch.slice(last_start))
    if held:
        yield released()


def dedup_consecutive_ids(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop every row that has the ``doc_id`` of the row before it."""
    previous = None
    for batch in filter(len, batches):
        ids = batch["doc_id"].to_numpy()
        is_first = np.append(ids[0] != previous, ids[1:] != ids[:-1])
        previous = ids[-1]
        yield batch if is_first.all() else batch.filter(is_first)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and last the number of values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some lists starts when they are laid end to end, and last where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of lists that lie end to end, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def unpack_binary(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """A text or binary column without nulls as one array of numbers, and the offsets of its rows in that."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    numbers = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return numbers, (offsets - offsets[0]) // numbers.itemsize


def pack_binary(
    numbers: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """The inverse of :func:`unpacked`: a binary column, or one of another ``kind`` with the same layout."""
    buffers = [
        None,
        pa.py_buffer((offsets * numbers.itemsize).astype(np.int32)),
        pa.py_buffer(numbers),
    ]
    return pa.Array.from_buffers(kind or pa.binary(), len(offsets) - 1, buffers)
