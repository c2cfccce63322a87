"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each of several hash functions, group a text's subsequences by min-hash into compact windows.
2. Link every window to the first window in the corpus with the same min-hash, so that the number of links grows
   linearly rather than quadratically with the number of documents that contain a passage.
3. Use an interval join to keep the links of subsequences that collide under enough hash functions.
4. Join each document to the source shingles around its links, and verify them with exact Jaccard similarity.
5. The first occurrence of a min-hash may be only a short quote or a loose variant, so recheck subsequences that are
   not fully removed against all other distinct windows that share enough min-hashes. This runs in *tiles*, each a
   block of query windows and a block of candidate windows, which emit matched passages and never window pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    exists,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from signalloom.llm.batches import (
    split_batches,
    dedup_consecutive_ids,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    select_texts,
    unpack_binary,
    rebatch_by_group,
)
from signalloom.llm.compact_windows import (
    find_overlap_intervals,
    compact_windows,
    overlap_mask,
    start_intervals,
)
from signalloom.llm.words import (
    GOLDEN_GAMMA,
    mix64,
    permutation_multipliers,
    hash_shingles,
    split_words,
)
from signalloom.operators.skew import (
    join_lookup,
    with_bloom_filter_flag,
    measure_load,
    apply_bloom_filter,
)
from signalloom.session import written

# Number of source shingles per shuffled block.
BLOCK_SIZE = 64
# Fraction of documents sampled to detect hot min-hashes. Does not affect results.
LOAD_SHARE = 0.02
# A min-hash with more query or candidate windows than this is split across several tiles.
TILE_SIDE = 4096
# Number of earliest candidates to check before the rest. Does not affect results.
FIRST_LOOK = 16
# A shingle is common if it occurs in more than this many candidate windows of a tile. Does not affect results.
COMMON = 64

# ``place`` is bit-packed to keep the largest shuffle narrow: the window's centre in the upper 32 bits, then
# 16 bits each for the distances back to the starts of its first and last subsequences.
WINDOW_SCHEMA = "min_hash long, doc_id long, place long"
# A document's request for a source block, covering its windows with centres from ``low`` to ``high``.
REQUEST_SCHEMA = "doc_id long, source_id long, block long, low long, high long"
# A duplicate word range or, if ``source_id`` is null, a range of starts of subsequences that are not fully removed.
MATCH_SCHEMA = "doc_id long, text_hash long, start long, end long, source_id long, similarity double"
# A window, and the min-hash of a ``partner`` window that shares a subsequence with it.
WINDOW_PAIR_SCHEMA = f"{WINDOW_SCHEMA}, partner long, asks boolean"
# The shingles around a window's centre, starting at ``origin``. Query windows have a non-null ``fresh`` mask of the
# uncovered shingles, i.e. those with a word outside all matched passages. ``offers`` marks candidate sources.
CONTEXT_SCHEMA = "min_hash long, doc_id long, text_hash long, origin long, shingles binary, fresh binary, offers boolean"
PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "source_id": pa.int64(),
        "similarity": pa.float64(),
    }
)
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_removed_words": pa.int64(),
        "passages": pa.list_(PASSAGE_TYPE),
        "text": pa.string(),
    }
)


class Passage(NamedTuple):
    """A word range ``[start, end)`` that duplicates a passage in another document."""

    start: int
    end: int
    source_id: int
    similarity: float


def dedup_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    n_hashes: int = 6,
    min_agreeing: int = 2,
) -> DataFrame:
    """Remove passages whose word shingles are similar to those of a passage in a document with a smaller id.

    Words are split on ASCII whitespace and compared case-insensitively. Duplicates within one document are kept.
    Every removal is verified, and no passage remains verbatim in two documents. A near duplicate is missed if it
    shares too few min-hashes with every source; at the threshold, the miss rate for a given source is under 0.2%.

    A null text is treated as empty, and rows with a null id are dropped; every other row yields one output row. Rows
    that share an id aren't compared with each other, and only the one whose text sorts first can be a source.

    Args:
        docs: Documents to deduplicate.
        min_words: Minimum passage length in words.
        threshold: Minimum Jaccard similarity.
        shingle_words: Number of words per shingle.
        n_hashes: Number of hash functions.
        min_agreeing: Number of hash functions under which a subsequence must match an earlier one to be verified.

    Returns:
        ``doc_id``; ``n_removed_words``; ``passages``, which may overlap, each with ``start`` and ``end`` as character
        offsets into the original text, ``source_id`` and ``similarity``; and the remaining ``text``.
    """
    if not (
        1 <= shingle_words <= min_words < 2**16
        and 1 <= min_agreeing <= n_hashes
        and 0 < threshold <= 1
    ):
        raise ValueError(
            "need shingle_words <= min_words < 65536, min_agreeing <= n_hashes and 0 < threshold <= 1"
        )
    search = _PassageSearch(
        shingle_words, min_words - shingle_words + 1, threshold, n_hashes, min_agreeing
    )
    texts = select_texts(docs).where(col("doc_id").isNotNull())

    links = _link_to_first_window(texts, search)
    source_links = links.selectExpr(
        "doc_id",
        "place",
        "first.doc_id AS source_id",
        "shiftright(first.place, 32) AS source_centre",
    )
    requests = written(
        _partition_by_document(source_links).mapInArrow(search.requests, REQUEST_SCHEMA)
    )
    first_pass = written(
        _join_requested_blocks(texts, requests, search).mapInArrow(
            search.findings, MATCH_SCHEMA
        )
    )
    duplicates = first_pass.where("source_id IS NOT NULL")
    windows = _find_windows_to_recheck(
        links, first_pass.where("source_id IS NULL"), search
    )
    second_pass = _assign_tiles(
        _attach_window_shingles(texts, windows, duplicates, search)
    ).mapInArrow(search.further_findings, MATCH_SCHEMA)
    return _remove_repeats(
        texts, duplicates.unionByName(_drop_nested_passages(second_pass))
    )


def _partition_by_document(rows: DataFrame) -> DataFrame:
    return rows.repartition("doc_id").sortWithinPartitions("doc_id")


def _join_requested_blocks(
    texts: DataFrame, requests: DataFrame, search: _PassageSearch
) -> DataFrame:
    """Return the texts that have requests, with those requests and their source blocks collected in ``evidence``."""
    doc_ids = requests.select("doc_id").union(requests.select("source_id"))
    # Both joins below reuse this shuffle of the texts. Each block is extracted once, however often it is requested.
    partitioned_texts = apply_bloom_filter(texts, doc_ids, ["doc_id"]).repartition(
        "doc_id"
    )
    requested_blocks = requests.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    sources = partitioned_texts.join(requested_blocks, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    blocks = sources.mapInArrow(
        search.blocks, "source_id long, block long, shingles binary"
    )
    requests_with_blocks = join_lookup(
        requests, blocks, ["source_id", "block"], small=False
    )
    evidence = sort_array(
        collect_list(struct("source_id", "block", "low", "high", "shingles"))
    )
    evidence_by_doc = requests_with_blocks.groupBy("doc_id").agg(
        evidence.alias("evidence")
    )
    return partitioned_texts.join(evidence_by_doc, "doc_id").withColumn(
        "text_hash", xxhash64("text")
    )


def _find_windows_to_recheck(
    links: DataFrame, remaining: DataFrame, search: _PassageSearch
) -> DataFrame:
    """Collect per document the ``windows`` on both sides of min-hash matches between remaining and earlier passages.

    The first window of each min-hash is excluded, since all others have already been compared with it.
    """
    first, last = (
        expr(f"shiftright(place, 32) - (shiftright(place, {bits}) & 65535)")
        for bits in (16, 0)
    )
    starts = remaining.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias("starts")
    )
    is_query = exists(
        "starts", lambda span: (span.start <= last) & (first < span.end)
    ).eqNullSafe(True)

    def with_query_flag(windows: DataFrame) -> DataFrame:
        return windows.join(starts, "doc_id", "left").select(
            *_column_names(WINDOW_SCHEMA), is_query.alias("asks")
        )

    # A window appears in several pairs, so filter before pairing. Use an exact join: a Bloom filter would saturate.
    shared_windows = with_query_flag(
        _filter_shared_keys(links, with_query_flag(links), ["min_hash"])
    )
    pairs = written(
        _partition_by_document(shared_windows).mapInArrow(
            search.couples, WINDOW_PAIR_SCHEMA
        )
    )
    matched = _filter_shared_keys(pairs, pairs, ["min_hash", "partner"])
    roles = expr("bool_or(asks AND doc_id > first_id) AS asks"), expr(
        "bool_or(doc_id < last_id) AS offers"
    )
    windows = collect_list(struct("min_hash", "place", "asks", "offers")).alias(
        "windows"
    )
    return written(
        matched.groupBy(_column_names(WINDOW_SCHEMA))
        .agg(*roles)
        .groupBy("doc_id")
        .agg(windows)
    )


def _filter_shared_keys(
    rows: DataFrame, flagged_rows: DataFrame, key: list[str]
) -> DataFrame:
    """Keep rows whose key is queried by a later document, from ``first_id`` to the last querying one, ``last_id``.

    ``flagged_rows`` holds the same rows with the ``asks`` query flag. It is read only once.
    """
    last_query_id = F.max(when(col("asks"), col("doc_id")))
    id_ranges = flagged_rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), last_query_id.alias("last_id")
    )
    return join_lookup(rows, written(id_ranges.where("first_id < last_id")), key).where(
        "doc_id <= last_id"
    )


def _attach_window_shingles(
    texts: DataFrame, windows: DataFrame, duplicates: DataFrame, search: _PassageSearch
) -> DataFrame:
    """Return the windows with their surrounding shingles."""
    removed = duplicates.groupBy("doc_id").agg(
        collect_set(struct("text_hash", "start", "end")).alias("removed")
    )
    filtered = apply_bloom_filter(texts, windows, ["doc_id"]).repartition("doc_id")
    joined = (
        filtered.join(windows, "doc_id")
        .join(removed, "doc_id", "left")
        .sortWithinPartitions("doc_id", "text")
    )
    return written(
        joined.withColumn("text_hash", xxhash64("text")).mapInArrow(
            search.contexts, CONTEXT_SCHEMA
        )
    )


def _assign_tiles(contexts: DataFrame) -> DataFrame:
    """Partition windows by ``tile``, so that each query is co-located once with every candidate for its min-hash."""
    hot_hashes = written(
        contexts.groupBy("min_hash").count().where(col("count") > TILE_SIDE)
    )
    regular, skewed = (
        join_lookup(contexts, hot_hashes, ["min_hash"], how)
        for how in ("left_anti", "left_semi")
    )
    tiled = regular.withColumnRenamed("min_hash", "tile").unionByName(
        _tile_skewed_hashes(skewed)
    )
    return tiled.repartition("tile").sortWithinPartitions("tile", "doc_id", "shingles")


def _tile_skewed_hashes(skewed: DataFrame) -> DataFrame:
    """Split skewed min-hashes across tiles as needed. Identical candidates are deduplicated to the first document."""
    is_query = col("fresh").isNotNull()
    candidates = (
        skewed.where("offers")
        .groupBy("min_hash", "shingles", "offers")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    queries = skewed.where(is_query).withColumn("offers", lit(False))
    contexts = written(queries.unionByName(candidates, allowMissingColumns=True))
    sides = {"n_rows": is_query, "n_columns": ~is_query}
    n_blocks = (
        ceil(count_if(side) / TILE_SIDE).alias(name) for name, side in sides.items()
    )
    grid_sizes = written(
        contexts.groupBy("min_hash").agg(*n_blocks).where("n_rows * n_columns > 1")
    )

    def explode_block_ids(name: str) -> Column:
        count = coalesce(name, lit(1))
        assigned_block = array(pmod(xxhash64("doc_id", "origin", "shingles"), count))
        return explode(
            when(sides[name], assigned_block).otherwise(sequence(lit(0), count - 1))
        )

    with_sizes = join_lookup(contexts, grid_sizes, ["min_hash"], "left")
    tiled = with_sizes.withColumn("row", explode_block_ids("n_rows")).withColumn(
        "column", explode_block_ids("n_columns")
    )
    return tiled.select(
        xxhash64("min_hash", "row", "column").alias("tile"),
        *_column_names(CONTEXT_SCHEMA)[1:],
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are contained in another passage of the same text."""
    spec = Window.partitionBy("doc_id", "text_hash").orderBy(
        "start", desc("end"), "source_id", desc("similarity")
    )
    max_prev_end = F.max("end").over(spec.rowsBetween(Window.unboundedPreceding, -1))
    return (
        passages.withColumn("reached", max_prev_end)
        .where("reached IS NULL OR reached < end")
        .drop("reached")
    )


def _remove_repeats(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return every text with its duplicate passages removed. Only texts that may contain one are shuffled."""

    def apply_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words, (data, bounds), rows = (
                split_words(chunk["text"]),
                unpack_binary(chunk["text"]),
                [],
            )
            for i, row in enumerate(chunk.select(["doc_id", "passages"]).to_pylist()):
                starts = (
                    np.append(
                        words.starts[words.offsets[i] : words.offsets[i + 1]],
                        bounds[i + 1],
                    )
                    - bounds[i]
                )
                passages = [Passage(**passage) for passage in row["passages"] or ()]
                rows.append(
                    row
                    | _remove_passages(
                        passages, data[bounds[i] : bounds[i + 1]], starts
                    )
                )
            yield pa.RecordBatch.from_pylist(rows, RESULT_SCHEMA)

    passages_agg = sort_array(collect_set(struct(*Passage._fields))).alias("passages")
    removals = written(duplicates.groupBy("doc_id", "text_hash").agg(passages_agg))
    schema = from_arrow_schema(RESULT_SCHEMA)
    flagged = with_bloom_filter_flag(
        texts, removals, ["doc_id"], "in_doubt"
    ).withColumn("text_hash", xxhash64("text"))
    deduped = (
        flagged.where("in_doubt")
        .join(removals, ["doc_id", "text_hash"], "left")
        .mapInArrow(apply_removals, schema)
    )
    no_passages = array().cast(schema["passages"].dataType)
    return deduped.union(
        flagged.where("NOT in_doubt").select("doc_id", lit(0), no_passages, "text")
    )


def _link_to_first_window(texts: DataFrame, search: _PassageSearch) -> DataFrame:
    """Return all but the first window of each min-hash, with that window's ``doc_id`` and ``place`` in ``first``."""
    sampled_windows = texts.sample(LOAD_SHARE, seed=0).mapInArrow(
        search.windows, WINDOW_SCHEMA
    )
    load = measure_load(sampled_windows, ["min_hash"], share=LOAD_SHARE)
    is_hot = load.is_hot() if load.hot_hashes else lit(False)
    salt = when(is_hot, pmod(xxhash64("doc_id"), lit(max(1, load.n_slices)))).otherwise(
        0
    )
    spec = (
        Window.partitionBy("min_hash", salt)
        .orderBy("doc_id", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first = struct(
        *(F.first(name).over(spec).alias(name) for name in ("doc_id", "place"))
    )
    is_later = struct("doc_id", "place") != col("first")
    links = written(
        texts.mapInArrow(search.windows, WINDOW_SCHEMA)
        .withColumn("first", first)
        .where(is_later | is_hot)
    )
    if load.hot_hashes:
        # Small enough to broadcast: one row per hot min-hash, and there are at most a few of those per task.
        global_first = (
            links.where(is_hot)
            .groupBy("min_hash")
            .agg(F.min("first").alias("very_first"))
        )
        links = links.join(broadcast(global_first), "min_hash", "left")
        links = links.withColumn("first", coalesce("very_first", "first"))
    return links.where(is_later).select(*_column_names(WINDOW_SCHEMA), "first")


@dataclass(frozen=True)
class _PassageSearch:
    """The ``mapInArrow`` steps that run on executors. ``length`` is the minimum passage length in shingles."""

    shingle_words: int
    length: int
    threshold: float
    n_hashes: int
    min_agreeing: int

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the compact windows of each text for every hash function."""
        for chunk in split_batches(batches):
            tokens, offsets = hash_shingles(
                split_words(chunk["text"]), self.shingle_words
            )
            for multiplier in permutation_multipliers(self.n_hashes):
                hashes = tokens * multiplier
                windows = compact_windows(hashes, offsets, self.length)
                centre, (first, last) = windows[1], start_intervals(
                    windows, self.length
                )
                rows = np.searchsorted(offsets, centre, side="right") - 1
                place = (
                    (centre - offsets[rows]) << 32
                    | (centre - first) << 16
                    | (centre - last)
                )
                yield pa.record_batch(
                    {
                        "min_hash": hashes[centre].view(np.int64),
                        "doc_id": chunk["doc_id"].take(rows),
                        "place": place,
                    }
                )

    def requests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter each document's links with an interval join, and request the source blocks around those kept."""
        for links, offsets in rebatch_by_group(batches, "doc_id"):
            place = links["place"].to_numpy()
            first, last = _global_start_intervals(place, offsets)
            cross_doc = np.flatnonzero(
                pc.not_equal(links["doc_id"], links["source_id"])
            )
            overlapping = cross_doc[
                overlap_mask(first[cross_doc], last[cross_doc], self.min_agreeing)
            ]
            matched = (
                pa.table(links).append_column("centre", [place >> 32]).take(overlapping)
            )
            source_centre = matched["source_centre"].to_numpy()
            first_block = np.maximum(source_centre - self.length, 0) // BLOCK_SIZE
            n_blocks = (source_centre + self.length) // BLOCK_SIZE - first_block + 1
            exploded = matched.take(
                offsets_to_parent_indices(lengths_to_offsets(n_blocks))
            ).append_column("block", [concat_ranges(first_block, n_blocks)])
            groups = exploded.group_by(
                ["doc_id", "source_id", "block"], use_threads=False
            )
            block_requests = groups.aggregate([("centre", "min"), ("centre", "max")])
            yield from block_requests.rename_columns(
                _column_names(REQUEST_SCHEMA)
            ).to_batches()

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the requested blocks from source texts. 32-bit hashes suffice to compare shingles in a passage."""
        for chunk in split_batches(dedup_consecutive_ids(batches)):
            tokens, offsets = hash_shingles(
                split_words(chunk["text"]), self.shingle_words
            )
            rows = offsets_to_parent_indices(
                lengths_to_offsets(pc.list_value_length(chunk["blocks"]).to_numpy())
            )
            block_ids = chunk["blocks"].flatten().to_numpy()
            starts = offsets[rows] + block_ids * BLOCK_SIZE
            lengths = np.clip(offsets[rows + 1] - starts, 0, BLOCK_SIZE)
            shingles = pack_binary(
                tokens[concat_ranges(starts, lengths)].astype(np.uint32),
                lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {
                    "source_id": chunk["doc_id"].take(rows),
                    "block": block_ids,
                    "shingles": shingles,
                }
            )

    def findings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify texts against their source blocks. Yield matches and the starts of subsequences not fully removed."""
        for chunk in split_batches(batches):
            tokens, offsets = hash_shingles(
                split_words(chunk["text"]), self.shingle_words
            )
            tokens = tokens.astype(np.uint32)
            results = []
            by_text = [[] for _ in range(len(chunk))]
            for row, source_id, low, high, source in _merge_consecutive_blocks(
                chunk["evidence"]
            ):
                low = max(0, low - self.length)
                query_tokens = tokens[offsets[row] : offsets[row + 1]][
                    low : high + self.length
                ]
                for start, end, similarity in find_similar_spans(
                    query_tokens, source, self.length, self.threshold
                ):
                    by_text[row].append(
                        Passage(
                            low + start,
                            low + end + self.shingle_words - 1,
                            source_id,
                            similarity,
                        )
                    )
            for row, (size, passages) in enumerate(
                zip(np.diff(offsets).tolist(), by_text, strict=True)
            ):
                results += [(row, passage) for passage in passages]
                results += [
                    (row, (start, end, None, None))
                    for start, end in self._remaining(size, passages)
                ]
            yield _to_match_batch(chunk, results)

    def couples(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each pair of windows that share a subsequence, yield the one with the smaller min-hash.

        If ``min_agreeing`` is 1, each window is paired with itself.
        """
        for windows, offsets in rebatch_by_group(batches, "doc_id"):
            first, last = _global_start_intervals(windows["place"].to_numpy(), offsets)
            left = right = order = np.argsort(first)
            if self.min_agreeing > 1:
                next_idx = np.arange(1, len(order) + 1)
                n_partners = (
                    first[order].searchsorted(last[order], side="right") - next_idx
                )
                left = order.repeat(n_partners)
                right = order[concat_ranges(next_idx, n_partners)]
            hashes = windows["min_hash"].to_numpy()
            is_query = windows["asks"].to_numpy(zero_copy_only=False)
            selected = windows.select(_column_names(WINDOW_SCHEMA)).take(
                np.where(hashes[left] < hashes[right], left, right)
            )
            partners = np.maximum(hashes[left], hashes[right])
            yield pa.record_batch(
                [*selected.columns, partners, is_query[left] & is_query[right]],
                _column_names(WINDOW_PAIR_SCHEMA),
            )

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the shingles around each text's ``windows``."""
        prev_id = None
        for chunk in split_batches(batches):
            tokens, offsets = hash_shingles(
                split_words(chunk["text"]), self.shingle_words
            )
            ids = chunk["doc_id"].to_numpy()
            sizes = np.diff(offsets)
            masks = []
            is_source = np.append(ids[0] != prev_id, ids[1:] != ids[:-1])
            prev_id = ids[-1]
            for size, row in zip(
                sizes, chunk.select(["text_hash", "removed"]).to_pylist(), strict=True
            ):
                removed_spans = [
                    span
                    for span in row["removed"] or ()
                    if span["text_hash"] == row["text_hash"]
                ]
                masks.append(
                    self._fresh(
                        size, [(span["start"], span["end"]) for span in removed_spans]
                    )
                )
            uncovered = np.concatenate(masks)
            rows = offsets_to_parent_indices(chunk["windows"].offsets.to_numpy())
            columns = chunk["windows"].flatten().flatten()
            min_hash, place, is_query, is_candidate = (
                column.to_numpy(zero_copy_only=False) for column in columns
            )
            origin = np.maximum((place >> 32) - self.length, 0)
            lengths = np.minimum((place >> 32) + self.length + 1, sizes[rows]) - origin
            is_candidate = is_candidate & is_source[rows]
            # Check the length because a window may come from a longer text with the same id.
            valid = np.flatnonzero((is_query | is_candidate) & (lengths >= self.length))
            token_idx = concat_ranges(
                offsets[rows[valid]] + origin[valid], lengths[valid]
            )
            bounds = lengths_to_offsets(lengths[valid])
            location_cols = (
                ids[rows[valid]],
                chunk["text_hash"].take(rows[valid]),
                origin[valid],
            )
            mask = pc.if_else(
                is_query[valid],
                pack_binary(uncovered[token_idx].view(np.uint8), bounds),
                None,
            )
            shingles = pack_binary(tokens[token_idx].astype(np.uint32), bounds)
            yield pa.record_batch(
                [min_hash[valid], *location_cols, shingles, mask, is_candidate[valid]],
                _column_names(CONTEXT_SCHEMA),
            )

    def further_findings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Verify each query window against the candidates from earlier documents in the same tile."""
        for windows, tile_offsets in rebatch_by_group(batches, "tile"):
            deduped = _dedup_candidates(windows, tile_offsets)
            tile, ids, origins = (
                deduped[name].to_numpy(zero_copy_only=False)
                for name in ("tile", "doc_id", "origin")
            )
            index = _CandidateIndex(
                deduped, run_offsets(tile), self.length, self.threshold
            )
            cache = {}
            results = []
            for query in index.promising():
                # Cache the matches, since a periodic text issues the same query in every period.
                cache_key = (
                    tile[query.row],
                    ids[query.row],
                    deduped["shingles"][query.row].as_py(),
                    bytes(query.fresh),
                )
                if cache_key not in cache:
                    cache[cache_key] = list(index.matches(query))
                origin = int(origins[query.row])
                for start, end, *match in cache[cache_key]:
                    results.append(
                        (
                            query.row,
                            Passage(
                                origin + start,
                                origin + end + self.shingle_words - 1,
                                *match,
                            ),
                        )
                    )
            yield _to_match_batch(deduped, results)

    def _fresh(self, n_shingles: int, passages: list[tuple]) -> np.ndarray:
        """Return a mask of the shingles that contain a word not covered by ``passages``."""
        uncovered_words = np.ones(n_shingles + self.shingle_words - 1, bool)
        for start, end, *_ in passages:
            uncovered_words[start:end] = False
        return _window_sums(uncovered_words, self.shingle_words) > 0

    def _remaining(
        self, n_shingles: int, passages: list[Passage]
    ) -> list[tuple[int, int]]:
        """Return the half-open start ranges of the subsequences that contain a word not covered by ``passages``."""
        removed: list[list[int]] = []
        for start, end, *_ in sorted(passages):
            if removed and start <= removed[-1][1]:
                removed[-1][1] = max(removed[-1][1], end)
            else:
                removed.append([start, end])
        n_words, bounds = self.length + self.shingle_words - 1, [0]
        for start, end in removed:
            bounds += start, end - n_words + 1
        bounds.append(n_shingles - self.length + 1)
        return [
            (start, end)
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            if start < end
        ]


class _Query(NamedTuple):
    """A query window in a tile.

    Attributes:
        row: Row index of the window in the batch.
        own: The window's slice of the batch's flattened token array.
        fresh: Mask of the tokens that contain a word not yet covered by a matched passage.
        previous: Position of each token's previous occurrence, or -1.
        starts: Start positions of the subsequences that a similar span may contain.
        n_required: For each start, the number of distinct tokens that the source of such a span must share.
    """

    row: int
    own: slice
    fresh: np.ndarray
    previous: np.ndarray
    starts: np.ndarray
    n_required: np.ndarray

    @property
    def is_first(self) -> np.ndarray:
        """Mask of the first occurrence of each token."""
        return self.previous < 0


class _CandidateIndex:
    """An inverted index of the candidate windows in a batch of tiles. Each tile must be sorted by document."""

    def __init__(
        self,
        windows: pa.RecordBatch,
        tile_offsets: np.ndarray,
        length: int,
        threshold: float,
    ):
        self._length = length
        self._threshold = threshold
        self._needed = _needed(length, threshold)
        self._tokens, self._offsets = unpack_binary(windows["shingles"], np.uint32)
        self._ids, window_idx = windows["doc_id"].to_numpy(), offsets_to_parent_indices(
            self._offsets
        )
        self._is_asking = (
            windows["fresh"].is_valid().to_numpy(zero_copy_only=False)[window_idx]
        )
        self._fresh = np.zeros(len(window_idx), bool)
        self._fresh[self._is_asking] = unpack_binary(
            windows["fresh"].drop_null(), bool
        )[0]
        sorted_keys = np.sort(
            self._tokens.astype(np.int64) << 31 | np.arange(len(window_idx))
        )
        order = sorted_keys & (2**31 - 1)
        window_idx = window_idx[order]
        # A posting is encoded as the token's base, constant within a tile, plus the row of a candidate containing it.
        runs = run_offsets(
            sorted_keys - order + offsets_to_parent_indices(tile_offsets)[window_idx]
        )
        bases = offsets_to_parent_indices(runs) * len(windows)
        is_repeat = np.diff(bases + window_idx, prepend=-1) == 0
        self._has_repeats = (
            np.bincount(window_idx[is_repeat], minlength=len(windows)) > 0
        )
        is_indexed = (
            windows["offers"].to_numpy(zero_copy_only=False)[window_idx] & ~is_repeat
        )
        self._postings = (bases + window_idx)[is_indexed]
        posting_offsets = lengths_to_offsets(is_indexed)
        doc_runs = run_offsets(
            bases + offsets_to_parent_indices(run_offsets(self._ids))[window_idx]
        )
        first = posting_offsets[runs[:-1]].repeat(np.diff(runs))
        self._bases, self._first, self._n_earlier, self._flag_rows = np.empty(
            (4, len(window_idx)), np.int64
        )
        self._bases[order], self._first[order] = bases, first
        self._n_earlier[order] = (
            posting_offsets[doc_runs[:-1]].repeat(np.diff(doc_runs)) - first
        )

        # Common tokens also get a bitmap row, with one flag per window in the tile, to avoid a binary search.
        n_postings = np.diff(posting_offsets[runs])
        rows = np.where(n_postings > COMMON, np.cumsum(n_postings > COMMON) - 1, -1)
        self._flag_rows[order], posting_rows = rows.repeat(np.diff(runs)), rows.repeat(
            n_postings
        )
        self._place_in_tile = (
            np.arange(len(windows))
            - tile_offsets[offsets_to_parent_indices(tile_offsets)]
        )
        self._flags = np.zeros((rows.max() + 1, np.diff(tile_offsets).max()), bool)
        self._flags[
            posting_rows[posting_rows >= 0],
            self._place_in_tile[window_idx[is_indexed][posting_rows >= 0]],
        ] = True

    def promising(self) -> Iterator[_Query]:
        """Yield the queries in which the combined candidates from earlier documents could match an uncovered token."""
        ranges = _find_candidate_ranges(
            self._is_asking & (self._n_earlier > 0),
            self._offsets,
            self._length,
            self._needed,
        )
        cum_uncovered = lengths_to_offsets(self._fresh)
        for row, low, high in ranges.T[
            cum_uncovered[ranges[2]] > cum_uncovered[ranges[1]]
        ].tolist():
            token_slice = self._extent(row)
            starts = np.arange(low, high - self._length + 1) - token_slice.start
            previous, n_distinct = _distinct_token_stats(
                self._tokens[token_slice], self._length
            )
            n_required = np.ceil(n_distinct[starts] * self._threshold - 1e-9).astype(
                int
            )
            yield _Query(
                row,
                token_slice,
                self._fresh[token_slice].copy(),
                previous,
                starts,
                n_required,
            )

    def matches(self, query: _Query) -> Iterator[Passage]:
        """Yield a query's similar spans as token ranges. Skip a candidate only if it can't match an uncovered token.

        Candidates that span the most uncovered tokens go first, with ties going to the earliest. As a fast path, a few
        early ones are checked while no other could outrank them. They usually suffice in a near-duplicate cluster.
        """
        counts = self._probes(query)
        if counts.max() > FIRST_LOOK**2:
            earliest = self._holders(query.own, np.minimum(counts, FIRST_LOOK))[
                :FIRST_LOOK
            ]
            yield from self._verified(
                query,
                earliest,
                slice(*_trim_span(self._n_earlier[query.own], 0, len(counts))),
            )
            counts = self._probes(query)
        if counts.any():
            yield from self._verified(query, self._holders(query.own, counts), slice(0))

    def _probes(self, query: _Query) -> np.ndarray:
        """Return posting counts for rare probe tokens, and 0 for the rest. Every useful candidate contains a probe."""
        counts = self._n_earlier[query.own]
        uncovered = query.fresh
        max_missing = self._length - self._needed
        # A span starts and ends with source tokens. To add coverage, it must match or bridge an uncovered token.
        after_gap = np.logical_or.accumulate(
            uncovered & np.logical_or.accumulate(~uncovered)
        )
        relevant_counts = counts * (uncovered | after_gap)
        if relevant_counts.max() <= COMMON:
            return relevant_counts
        n_required = query.n_required[
            _window_sums(uncovered, self._length)[query.starts] > 0
        ]
        if not len(n_required):
            return np.zeros_like(counts)
        # A relevant token is in a subsequence where the source lacks at most ``max_missing``, so probe one more.
        is_possible = _window_sums(counts > 0, self._length) >= self._needed
        starts = np.flatnonzero(
            is_possible & (_window_sums(relevant_counts > 0, self._length) > 0)
        )[:, None]
        rarest = (
            starts
            + counts[starts + np.arange(self._length)].argpartition(max_missing)[
                :, : max_missing + 1
            ]
        )
        rare_counts = np.zeros_like(counts)
        rare_counts[rarest] = counts[rarest]
        # Prefix filtering: a source that must share k distinct tokens is still found without the k - 1 most common.
        prefix_counts = counts * query.is_first
        prefix_counts[np.argsort(-prefix_counts)[: max(n_required.min() - 1, 0)]] = 0
        return min(relevant_counts, rare_counts, prefix_counts, key=np.max)

    def _holders(self, token_slice: slice, counts: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct candidate rows in the first ``counts`` postings of each token."""
        (probed,) = counts.nonzero()
        first, unique_idx = np.unique(
            self._first[token_slice][probed], return_index=True
        )
        return _distinct(
            self._postings[concat_ranges(first, counts[probed[unique_idx]])]
            % len(self._ids)
        )

    def _verified(
        self, query: _Query, sources: np.ndarray, required: slice
    ) -> Iterator[Passage]:
        """Verify candidates while they span all uncovered tokens in ``required``, marking matched spans as covered."""
        tokens = self._tokens[query.own]
        uncovered = query.fresh
        size = len(query.fresh)
        found = self._found(query.own, sources)
        rows, *bounds = _find_candidate_ranges(
            found.ravel(),
            np.arange(len(sources) + 1) * size,
            self._length,
            self._needed,
        )
        start, end = bounds - rows * size
        cum_uncovered = lengths_to_offsets(uncovered)
        (eligible,) = (cum_uncovered[end] > cum_uncovered[start]).nonzero()
        if len(eligible) and not query.is_first.all():
            eligible = eligible[
                self._share_enough(
                    query,
                    found[rows[eligible]],
                    start[eligible, None],
                    end[eligible, None],
                )
            ]
        if not len(eligible):
            return
        sources = sources[rows[eligible]]
        found = found[rows[eligible]]
        start = start[eligible]
        end = end[eligible]
        low = found.argmax(axis=1)
        high = size - found[:, ::-1].argmax(axis=1)
        signatures = sources.copy()
        for n_tried in range(len(sources)):
            gains = (cum_uncovered[high] - cum_uncovered[low]) * (
                cum_uncovered[end] > cum_uncovered[start]
            )
            best = gains.argmax()
            if gains[best] < max(np.count_nonzero(uncovered[required]), 1):
                return
            if n_tried == 1 and len(rest := gains.nonzero()[0]) > 2:
                signatures[rest] = self._shapes(
                    query, sources[rest], start[rest], end[rest]
                )
            end[signatures == signatures[best]], source = (
                0,
                self._tokens[self._extent(sources[best])],
            )
            for *span, similarity in _find_target_spans(
                tokens, source, found[best], self._length, self._threshold, uncovered
            ):
                uncovered[slice(*span)] = False
                cum_uncovered = lengths_to_offsets(uncovered)
                yield Passage(*span, int(self._ids[sources[best]]), similarity)

    def _share_enough(
        self, query: _Query, found: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Flag candidates that share enough distinct tokens with a not fully covered subsequence of a repetitive query."""
        positions = np.arange(len(query.fresh))
        n_shared = (
            found & (query.previous < start) & (start <= positions) & (positions < end)
        ).sum(axis=1, keepdims=True)
        can_match = (
            (start <= query.starts)
            & (query.starts + self._length <= end)
            & (n_shared >= query.n_required)
        )
        return can_match @ (_window_sums(query.fresh, self._length)[query.starts] > 0)

    def _found(self, token_slice: slice, sources: np.ndarray) -> np.ndarray:
        """For each earlier candidate in ``sources``, return a mask of the query tokens it contains."""
        rows = self._flag_rows[token_slice]
        found = np.zeros((token_slice.stop - token_slice.start, len(sources)), bool)
        (common_idx,), (rare_idx,) = (rows >= 0).nonzero(), (
            (rows < 0) & (self._n_earlier[token_slice] > 0)
        ).nonzero()
        if len(common_idx):
            found[common_idx] = self._flags[rows[common_idx]].take(
                self._place_in_tile[sources], axis=1
            )
        found[rare_idx] = _isin_sorted(
            self._bases[token_slice][rare_idx, None] + sources, self._postings
        )
        return found.T.copy()

    def _shapes(
        self, query: _Query, sources: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return a signature per candidate, shared by those that yield the same spans between ``start`` and ``end``.

        Spans depend on where that range's tokens occur in a candidate. Its other tokens matter only if they repeat.
        """
        tokens = self._tokens[query.own]
        sizes = self._offsets[sources + 1] - self._offsets[sources]
        source_tokens = self._tokens[concat_ranges(self._offsets[sources], sizes)]
        rows = np.arange(len(sources)).repeat(sizes)
        order = tokens.argsort()
        positions = order.take(tokens[order].searchsorted(source_tokens), mode="clip")
        in_range = (start[rows] <= positions) & (
            positions < end[rows]
        ) | ~query.is_first.all()
        (match_idx,) = ((tokens[positions] == source_tokens) & in_range).nonzero()
        run_starts = run_offsets(rows[match_idx])[:-1]
        alignments = (
            match_idx - match_idx[run_starts][rows[match_idx]]
        ) << 32 | positions[match_idx]
        signatures = np.add.reduceat(
            mix64(alignments.view(np.uint64) + GOLDEN_GAMMA), run_starts
        ).view(np.int64)
        return np.where(self._has_repeats[sources], sources, signatures)

    def _extent(self, row: int) -> slice:
        return slice(self._offsets[row], self._offsets[row + 1])


def find_similar_spans(
    tokens: np.ndarray, source: np.ndarray, length: int, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield spans of at least ``length`` tokens that match a span of ``source``, with their Jaccard similarity.

    Each span starts and ends with a token found in the source, so that text around a duplicate is not included.
    """
    if (
        len(tokens) >= length
        and source.tobytes().find(tokens.tobytes()) % tokens.itemsize == 0
    ):
        yield 0, len(tokens), 1.0
    elif np.count_nonzero(found := _isin(tokens, source)) >= _needed(length, threshold):
        yield from _find_target_spans(tokens, source, found, length, threshold, found)


def _find_target_spans(
    tokens: np.ndarray,
    source: np.ndarray,
    found: np.ndarray,
    length: int,
    threshold: float,
    is_target: np.ndarray,
) -> Iterator[tuple[int, int, float]]:
    """Like :func:`find_similar_spans`, but only for spans with a target token. ``found`` flags tokens in the source."""
    (candidates,) = (
        _window_sums(found, length) >= _needed(length, threshold)
    ).nonzero()
    (gaps,) = (candidates[1:] - candidates[:-1] > length).nonzero()
    pending = [
        candidates[low:high]
        for low, high in pairwise([0, *(gaps + 1).tolist(), len(candidates)])
        if low < high
    ]
    similarities: dict[tuple[int, int], float] = {}
    while pending:
        starts = pending.pop()
        start, end = _trim_span(found, starts[0], starts[-1] + length)
        if end - start < length or not np.count_nonzero(is_target[start:end]):
            continue
        if (start, end) not in similarities:
            similarities[start, end] = _best_similarity(tokens[start:end], source)
        if similarities[start, end] >= threshold:
            yield start, end, similarities[start, end]
        elif len(starts) > 1:
            mid = (len(starts) + 1) // 2
            pending += starts[:mid], starts[mid:]


def _find_candidate_ranges(
    found: np.ndarray, offsets: np.ndarray, length: int, min_overlap: int
) -> np.ndarray:
    """Return a 3-row array of list index, start and end for the ranges where :func:`_find_target_spans` could match."""
    starts = np.flatnonzero(_window_sums(found, length) >= min_overlap)
    first = starts.searchsorted(offsets[:-1])
    last = starts.searchsorted(offsets[1:] - length, side="right") - 1
    rows = np.flatnonzero(first <= last)
    positions = np.flatnonzero(found)
    low = positions[positions.searchsorted(starts[first[rows]])]
    high = positions[positions.searchsorted(starts[last[rows]] + length) - 1] + 1
    return np.array([rows, low, high])[:, high - low >= length]


def _dedup_candidates(
    windows: pa.RecordBatch, tile_offsets: np.ndarray
) -> pa.RecordBatch:
    """Deduplicate identical candidates within each tile, keeping the first. All query windows are retained."""
    candidate_rows = np.flatnonzero(windows["offers"].to_numpy(zero_copy_only=False))
    is_first = np.zeros(len(windows), bool)
    is_query = windows["fresh"].is_valid().to_numpy(zero_copy_only=False)
    dedup_keys = (
        offsets_to_parent_indices(tile_offsets) << 32
        | windows["shingles"].dictionary_encode().indices.to_numpy()
    )
    is_first[
        candidate_rows[np.unique(dedup_keys[candidate_rows], return_index=True)[1]]
    ] = True
    return (
        windows.drop_columns("offers")
        .append_column("offers", pa.array(is_first))
        .filter(is_first | is_query)
    )


def _distinct_token_stats(
    tokens: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each token's previous occurrence (or -1) and each subsequence's distinct token count."""
    order = tokens.argsort(kind="stable")
    positions = np.arange(len(tokens))
    previous = np.full(len(tokens), -1)
    is_repeat = tokens[order[1:]] == tokens[order[:-1]]
    previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    first_counted_start = np.maximum(previous, positions - length) + 1
    n_distinct = (
        np.bincount(first_counted_start, minlength=len(tokens)).cumsum() - positions
    )
    return previous, n_distinct[: len(tokens) - length + 1]


def _best_similarity(span: np.ndarray, source: np.ndarray) -> float:
    """Return the Jaccard similarity of ``span`` to the equal-length source span with the most matching tokens."""
    if span.tobytes() in source.tobytes():
        return 1.0
    is_shared = _isin(source, span)
    size = min(len(span), len(source))
    best = _window_sums(is_shared, size).argmax()
    source_span = source[slice(*_trim_span(is_shared, best, best + size))]
    union_size = _n_distinct(np.concatenate([span, source_span]))
    return (_n_distinct(span) + _n_distinct(source_span) - union_size) / union_size


def _merge_consecutive_blocks(
    evidence: pa.ListArray,
) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """Merge each run of consecutive source blocks into (requesting row, ``source_id``, ``low``, ``high``, tokens)."""
    *numeric_cols, shingles = evidence.flatten().flatten()
    source_id, block, low, high = (column.to_numpy() for column in numeric_cols)
    rows, (tokens, bounds) = offsets_to_parent_indices(
        evidence.offsets.to_numpy()
    ), unpack_binary(shingles, np.uint32)
    runs = _distinct(
        np.concatenate(
            [
                run_offsets(key)
                for key in (rows, source_id, block - np.arange(len(block)))
            ]
        )
    )
    first = runs[:-1]
    columns = (
        rows[first],
        source_id[first],
        np.minimum.reduceat(low, first),
        np.maximum.reduceat(high, first),
    )
    sources = (tokens[start:end] for start, end in pairwise(bounds[runs].tolist()))
    return zip(*(column.tolist() for column in columns), sources, strict=True)


def _column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def _needed(length: int, threshold: float) -> int:
    """Return the minimum number of tokens that two spans of this length must share to reach the threshold."""
    return math.ceil(length * 2 * threshold / (1 + threshold) - 1e-9)


def _global_start_intervals(
    place: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first and last subsequence start, offset so that documents occupy disjoint ranges."""
    centre = offsets_to_parent_indices(offsets) << 32 | place >> 32
    return centre - (place >> 16 & 0xFFFF), centre - (place & 0xFFFF)


def _to_match_batch(
    rows: pa.RecordBatch, found: list[tuple[int, tuple]]
) -> pa.RecordBatch:
    """Build a ``MATCH_SCHEMA`` batch from (row index, passage) pairs, taking the text keys from ``rows``."""
    keys = rows.select(["doc_id", "text_hash"]).take(
        np.array([row for row, _ in found], int)
    )
    passages = pa.array([passage for _, passage in found], PASSAGE_TYPE)
    return pa.record_batch(
        [*keys.columns, *passages.flatten()], _column_names(MATCH_SCHEMA)
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _n_distinct(values: np.ndarray) -> int:
    ordered = np.sort(values)
    return len(values) - int(np.count_nonzero(ordered[1:] == ordered[:-1]))


def _isin(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    return _isin_sorted(values, np.sort(lookup_values))


def _isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(values.shape, bool)
    return ordered.take(ordered.searchsorted(values), mode="clip") == values


def _window_sums(mask: np.ndarray, length: int) -> np.ndarray:
    prefix_sums = np.zeros(len(mask) + 1, np.int32)
    prefix_sums[1:] = mask
    np.add.accumulate(prefix_sums, out=prefix_sums)
    return prefix_sums[length:] - prefix_sums[:-length]


def _trim_span(mask: np.ndarray, start: int, end: int) -> tuple[int, int]:
    (positions,) = mask[start:end].nonzero()
    return int(start + positions[0]), int(start + positions[-1] + 1)


def _remove_passages(
    passages: list[Passage], text: np.ndarray, word_starts: np.ndarray
) -> dict[str, Any]:
    """Remove passages from a UTF-8 text and return the result fields. Whitespace after a removed word is dropped."""
    removed_words = np.zeros(len(word_starts), bool)
    keep_bytes = np.ones(len(text), bool)
    for start, end, *_ in passages:
        removed_words[start:end] = True
        keep_bytes[word_starts[start] : word_starts[end]] = False
    continuation_bytes = np.flatnonzero(text >> 6 == 0b10)
    char_offsets = (
        word_starts - np.searchsorted(continuation_bytes, word_starts)
    ).tolist()
    return {
        "n_removed_words": int(removed_words.sum()),
        "passages": [
            (char_offsets[start], char_offsets[end], *rest)
            for start, end, *rest in passages
        ],
        "text": text[keep_bytes].tobytes().decode(),
    }
