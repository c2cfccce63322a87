"""Pack tokenised documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from signalloom.llm.batches import (
    split_batches,
    dedup_consecutive_ids,
    lengths_to_offsets,
    pack_binary,
    estimate_task_count,
    count_text_bytes,
    select_texts,
    rebatch_by_group,
)
from signalloom.llm.tokens import ENCODE_BYTES, TOKEN_TYPE, Encoder, broadcast_tokenizer

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` in the document with index ``document``."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    *,
    top_up: bool = True,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenise documents and assign every token to exactly one sequence of at most ``capacity`` tokens.

    Documents are hash-partitioned into shards by ``doc_id``, and each shard is packed in ``doc_id`` order,
    so the result is deterministic regardless of input partitioning or task retries.

    A null or empty text produces only the EOS token. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the text that sorts first. Empty input produces no pieces.

    Args:
        docs: The documents to pack.
        tokenizer_file: Path to a JSON file in the ``tokenizers`` library format.
        eos_id: The token id appended to every document.
        capacity: The maximum sequence length in tokens.
        top_up: Whether to fill each shard's partial sequences by splitting the shortest ones, leaving at most
            one partial sequence per shard. Otherwise only documents longer than ``capacity`` are split.
        shard_bytes: The target average shard size, in bytes of text.

    Returns:
        One row per piece: ``doc_id``; ``start``, its token offset in the document; ``length``;
        ``doc_tokens``; ``sequence_id``, unique but not consecutive; ``offset`` in that sequence; and ``ids``
        as little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = select_texts(docs).where(col("doc_id").isNotNull())
    n_bytes = count_text_bytes(texts)
    n_shards = max(1, math.ceil(n_bytes / shard_bytes))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value, eos_id)
        for shards, offsets in rebatch_by_group(
            dedup_consecutive_ids(split_batches(batches)), "shard"
        ):
            for start, end in pairwise(offsets):
                yield from _pack_shard(shards[start:end], encoder, capacity, top_up)

    return (
        texts.withColumn("shard", pmod(xxhash64("doc_id"), lit(n_shards)).cast("int"))
        .repartitionById(min(n_shards, estimate_task_count(texts, n_bytes)), "shard")
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_partition, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    padding = lit(np.array([pad_id], TOKEN_TYPE).tobytes())
    ordered_ids = sort_array(collect_list(struct("offset", "ids"))).ids
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.withColumn(
        "ids", rpad("ids", padded_length * F.length(padding), padding)
    )


def pack_by_sum_of_squares(sizes: Iterable[int], capacity: int) -> Iterator[int]:
    """Yield the bin index assigned to each item, in input order.

    Each placement minimises the sum, over all fill levels, of the squared number of partially filled bins at
    that level. Ties go to the fullest bin. Balancing the bin counts across levels makes an exact fit likely
    for subsequent items.
    """
    bins_by_level: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares when a bin exits or enters a level. Empty and full bins are excluded.
    exit_cost = np.full(capacity + 1, np.inf)
    entry_cost = np.ones(capacity + 1)
    exit_cost[0] = entry_cost[capacity] = 0
    n_bins = 0
    for size in sizes:
        max_level = capacity - size
        level = max_level - int(
            (exit_cost[: max_level + 1] + entry_cost[size:])[::-1].argmin()
        )
        bin_index = bins_by_level[level].pop() if level else n_bins
        n_bins += level == 0
        bins_by_level[level + size].append(bin_index)
        for changed_level in {level, level + size} - {0, capacity}:
            count = len(bins_by_level[changed_level])
            exit_cost[changed_level], entry_cost[changed_level] = (
                1 - 2 * count if count else np.inf
            ), 1 + 2 * count
        yield bin_index


def plan_sequences(
    lengths: list[int], capacity: int, top_up: bool
) -> list[list[Piece]]:
    """Return each sequence's pieces, splitting long documents into full sequences and bin-packing the remainders."""
    full_sequences, remainders = [], []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        full_sequences += [
            [Piece(doc_index, start, capacity)]
            for start in range(0, length - remainder, capacity)
        ]
        if remainder:
            remainders.append(Piece(doc_index, length - remainder, remainder))
    bins: dict[int, list[Piece]] = defaultdict(list)
    for piece, bin_index in zip(
        remainders,
        pack_by_sum_of_squares((piece.length for piece in remainders), capacity),
        strict=True,
    ):
        bins[bin_index].append(piece)
    return full_sequences + list(
        _top_up_windows(bins.values(), capacity) if top_up else bins.values()
    )


def _top_up_windows(
    bins: Iterable[list[Piece]], capacity: int
) -> Iterator[list[Piece]]:
    """Fill the fullest bins with tokens from the emptiest, splitting pieces as needed."""

    def count_tokens(pieces: list[Piece]) -> int:
        return sum(piece.length for piece in pieces)

    pending = deque(sorted(bins, key=count_tokens))
    while pending:
        current_bin = pending.pop()
        free_space = capacity - count_tokens(current_bin)
        while free_space and pending:
            doc_index, start, length = pending[0].pop()
            n_moved = min(free_space, length)
            current_bin.append(Piece(doc_index, start, n_moved))
            free_space -= n_moved
            if n_moved < length:
                pending[0].append(Piece(doc_index, start + n_moved, length - n_moved))
            elif not pending[0]:
                pending.popleft()
        yield current_bin


def _pack_shard(
    shard: pa.RecordBatch, encoder: Encoder, capacity: int, top_up: bool
) -> Iterator[pa.RecordBatch]:
    documents: list[np.ndarray] = []
    for chunk in split_batches([shard], size=ENCODE_BYTES):
        ids, counts = encoder.encode(chunk["text"])
        documents += np.split(ids, np.cumsum(counts[:-1]))
    doc_tokens = np.array([len(ids) for ids in documents])
    sequences = plan_sequences(doc_tokens.tolist(), capacity, top_up)
    base_id = shard["shard"][0].as_py() << 32
    for batch_start in range(0, len(sequences), SEQUENCES_PER_BATCH):
        rows, token_slices = [], []
        for sequence_id, sequence in enumerate(
            sequences[batch_start : batch_start + SEQUENCES_PER_BATCH],
            base_id + batch_start,
        ):
            offset = 0
            for piece in sequence:
                rows.append((*piece, sequence_id, offset))
                token_slices.append(
                    documents[piece.document][piece.start : piece.start + piece.length]
                )
                offset += piece.length
        doc_indexes, starts, lengths, sequence_ids, offsets = np.array(rows).T
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(doc_indexes),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indexes],
                "sequence_id": sequence_ids,
                "offset": offsets,
                "ids": pack_binary(
                    np.concatenate(token_slices), lengths_to_offsets(lengths)
                ),
            }
        )
