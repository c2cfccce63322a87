"""Jaccard similarity self-join on word shingles, using the Chosen Path algorithm.

Exact duplicates are collapsed into one shingle set. The final buckets are split into *tiles* (pairs of blocks),
which are compared by brute force: first on sketches, then exactly on the texts of the remaining candidates.
A pair is counted only in its lowest-numbered shared bucket. Tiles emit link counts and spanning stars instead
of all pairs, so no table grows quadratically with the size of a near-duplicate cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from signalloom.llm.batches import (
    split_batches,
    offsets_to_parent_indices,
    run_offsets,
    select_texts,
    unpack_binary,
    rebatch_by_group,
    row_as_struct,
)
from signalloom.llm.chosen_path import SKETCH_SIZE, SKETCH_SCHEMA, ChosenPathSearch
from signalloom.llm.words import hash_shingles, split_words
from signalloom.operators.components import component_roots
from signalloom.operators.skew import (
    join_lookup,
    with_bloom_filter_flag,
    apply_bloom_filter,
)
from signalloom.session import written

# Prune a pair only if its sketch match count is this many standard deviations below the mean at the threshold.
SKETCH_MARGIN = 4.5
MATRIX_CELLS = 1 << 22
# Tile sides: BOTH for a block compared with itself, LEFT and RIGHT for two blocks compared with each other.
BOTH, LEFT, RIGHT = range(3)
TILE_MEMBER_SCHEMA = "tile long, side int, doc_id long, text_hash long, copies long, smaller_buckets array<long>"


def cluster_similar_documents(
    docs: DataFrame, search: ChosenPathSearch | None = None
) -> DataFrame:
    """Link documents whose shingle Jaccard similarity meets the threshold, and cluster them by connected component.

    Text is split on ASCII whitespace, and case is ignored. A text shorter than a shingle is linked only to its
    duplicates, and a null text or one without words is never linked. Rows with a null id are dropped. Rows that
    share an id are deduplicated, keeping the text with the smallest hash. Empty input returns no rows.

    Returns:
        One row per ``doc_id``, with ``class_id``, the smallest id in its connected component, and ``n_links``,
        the number of documents directly linked to it, including exact duplicates.
    """
    search = search or ChosenPathSearch()
    texts = (
        select_texts(docs)
        .where(col("doc_id").isNotNull())
        .withColumn("text_hash", xxhash64("text"))
    )
    sketches = written(
        _min_row_per_key(
            texts.mapInArrow(search.sketches, SKETCH_SCHEMA), "doc_id"
        ).drop("copies")
    )
    distinct_sets = written(
        _min_row_per_key(sketches.where("n_shingles > 0"), "digest")
    )

    tiles = _partition_by_tile(
        _assign_tiles(search.final_buckets(distinct_sets), distinct_sets)
    )
    candidates = written(
        tiles.mapInArrow(partial(_filter_by_sketch, search), TILE_MEMBER_SCHEMA)
    )
    candidate_texts = _partition_by_tile(
        candidates.join(
            apply_bloom_filter(texts, candidates, ["doc_id"]), ["doc_id", "text_hash"]
        )
    )
    links = written(
        candidate_texts.mapInArrow(
            partial(_verified, search), "doc_id long, n_links long, centre long"
        )
    )

    roots = component_roots(
        links.selectExpr("doc_id AS a", "centre AS b")
    ).withColumnRenamed("node", "doc_id")
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    clusters = (
        distinct_sets.select("doc_id", "digest", "copies")
        .join(roots, "doc_id", "left")
        .join(degrees, "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(root, doc_id) AS class_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    members = join_lookup(
        sketches.select("doc_id", "digest"), clusters, ["digest"], "left", small=False
    )
    return members.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathSearch | None = None
) -> DataFrame:
    """Keep one row, with all columns, for the smallest id in each cluster from :func:`cluster_similar_documents`."""
    rows = docs.select(col("doc_id").cast("long"), row_as_struct(docs)).where(
        col("doc_id").isNotNull()
    )
    near_duplicate_ids = written(
        cluster_similar_documents(docs, search)
        .where("doc_id != class_id")
        .select("doc_id")
    )
    non_unique_ids = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Use a Bloom filter so that only rows whose id may be affected are shuffled.
    flagged = with_bloom_filter_flag(
        rows, near_duplicate_ids.union(non_unique_ids), ["doc_id"], "in_doubt"
    )
    candidates = flagged.where("in_doubt").join(
        near_duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = candidates.groupBy("doc_id").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    return (
        flagged.where("NOT in_doubt")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum row for each key, with the key's row count as ``copies``."""
    min_row = F.min(struct(*df.columns)).alias("row")
    return (
        df.groupBy(key)
        .agg(min_row, count("*").alias("copies"))
        .select("row.*", "copies")
    )


def _assign_tiles(buckets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Explode each shingle set into one row per tile that contains its block, across all of its buckets."""
    buckets_by_doc = buckets.groupBy("doc_id").agg(
        collect_set(struct("bucket", "n_blocks")).alias("homes")
    )
    block = pmod(xxhash64("doc_id"), col("n_blocks"))
    other_block = col("other")
    return (
        buckets_by_doc.join(
            distinct_sets.select("doc_id", "text_hash", "copies", "sketch"), "doc_id"
        )
        .select("*", inline("homes"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            when(block == other_block, BOTH)
            .when(block < other_block, LEFT)
            .otherwise(RIGHT)
            .alias("side"),
            "doc_id",
            "text_hash",
            "copies",
            F.filter("homes.bucket", lambda bucket_id: bucket_id < col("bucket")).alias(
                "smaller_buckets"
            ),
            "sketch",
        )
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "side", "doc_id")


def _filter_by_sketch(
    search: ChosenPathSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the members whose sketches indicate a possible match within their tile."""
    stddev = math.sqrt(SKETCH_SIZE * search.threshold * (1 - search.threshold))
    min_matches = SKETCH_SIZE * search.threshold - SKETCH_MARGIN * stddev
    for members, offsets in rebatch_by_group(batches, "tile"):
        sketches = unpack_binary(members["sketch"])[0].reshape(-1, SKETCH_SIZE)
        sides = members["side"].to_numpy()
        is_candidate = np.zeros(len(members), bool)
        for start, end in pairwise(offsets.tolist()):
            left, right = _split_tile_sides(sides[start:end])
            pair_mask = (
                _count_sketch_matches(
                    sketches[start:end][left], sketches[start:end][right]
                )
                >= min_matches
            )
            if left == right:
                np.fill_diagonal(pair_mask, False)
            if pair_mask.any():
                pair_mask &= _pair_ownership_mask(
                    members["smaller_buckets"][start:end], left, right
                )
                is_candidate[start:end][left], is_candidate[start:end][right] = (
                    pair_mask.any(axis=1),
                    pair_mask.any(axis=0),
                )
        yield members.drop_columns("sketch").filter(is_candidate)


def _verified(
    search: ChosenPathSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact Jaccard similarity, yielding each match's link count and star centre per tile."""
    for members, offsets in rebatch_by_group(split_batches(batches), "tile"):
        for start, end in pairwise(offsets.tolist()):
            tile = members.take(
                start + run_offsets(members["doc_id"].to_numpy()[start:end])[:-1]
            )
            ids = tile["doc_id"].to_numpy()
            copy_counts = tile["copies"].to_numpy()
            left, right = _split_tile_sides(tile["side"].to_numpy())
            intersections, sizes = _count_intersections(
                *hash_shingles(split_words(tile["text"]), search.shingle_words),
                left,
                right,
            )
            pair_mask = (
                intersections / (sizes[left, None] + sizes[right] - intersections)
                >= search.threshold
            )
            pair_mask &= _pair_ownership_mask(tile["smaller_buckets"], left, right) & (
                ids[left, None] != ids[right]
            )
            n_links = np.zeros(len(tile), np.int64)
            n_links[left], n_links[right] = (
                pair_mask @ copy_counts[right],
                copy_counts[left] @ pair_mask,
            )
            centres = _min_connected_ids(ids, pair_mask, left, right)
            yield pa.record_batch(
                {"doc_id": ids, "n_links": n_links, "centre": centres}
            ).filter(n_links > 0)


def _split_tile_sides(sides: np.ndarray) -> tuple[slice, slice]:
    """Return the slices of a tile's members that form the rows and the columns of its pair matrix."""
    if sides[0] == BOTH:
        return slice(None), slice(None)
    right_start = sides.searchsorted(RIGHT)
    return slice(right_start), slice(right_start, None)


def _count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching byte positions for each pair of left and right sketches."""
    counts = np.empty((len(left), len(right)), np.uint8)
    chunk_size = max(1, MATRIX_CELLS // max(1, right.size))
    for row in range(0, len(left), chunk_size):
        matches = left[row : row + chunk_size, None] == right
        matches.view(np.uint8).sum(
            axis=2, dtype=np.uint8, out=counts[row : row + chunk_size]
        )
    return counts


def _pair_ownership_mask(
    smaller_buckets: pa.ListArray, left: slice, right: slice
) -> np.ndarray:
    offsets = smaller_buckets.offsets.to_numpy()
    return (
        _count_intersections(
            smaller_buckets.flatten().to_numpy(), offsets, left, right
        )[0]
        == 0
    )


def _count_intersections(
    values: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set intersection size for each pair of left and right lists, and each list's distinct count."""
    n_lists = len(offsets) - 1
    order = np.argsort(values)
    cells = np.sort(
        offsets_to_parent_indices(run_offsets(values[order])) * n_lists
        + offsets_to_parent_indices(offsets)[order]
    )
    ranks, list_indices = np.divmod(cells[run_offsets(cells)[:-1]], n_lists)
    sizes = np.bincount(list_indices, minlength=n_lists)

    is_shared = np.bincount(ranks)[ranks] > 1
    list_indices = list_indices[is_shared]
    value_offsets = run_offsets(ranks[is_shared])
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    chunk_size = max(1, MATRIX_CELLS // n_lists)
    for start in range(0, len(value_offsets) - 1, chunk_size):
        chunk_offsets = value_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((n_lists, len(chunk_offsets) - 1), np.float32)
        incidence[
            list_indices[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_parent_indices(chunk_offsets),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections, sizes


def _min_connected_ids(
    ids: np.ndarray, pair_mask: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Find the smallest id in each tile member's connected component, using label propagation."""
    labels, max_id = ids.copy(), ids.max()
    while True:
        previous_labels = labels.copy()
        for dst, src, adjacency in (
            (left, right, pair_mask),
            (right, left, pair_mask.T),
        ):
            min_src_labels = np.where(adjacency, labels[src], max_id).min(
                axis=1, initial=max_id
            )
            labels[dst] = np.minimum(labels[dst], min_src_labels)
        if (labels == previous_labels).all():
            return labels
