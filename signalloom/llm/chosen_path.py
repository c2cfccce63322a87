"""Chosen-path bucketing (Christiani, Pagh and Sivertsen, 2018): group similar sets by recursive partitioning.

A bucket is split by sampling ``1 / threshold`` MinHash functions on average and, for each one, assigning every set
to the child bucket keyed by its hash value. Two sets at the threshold therefore share one child on average, while
dissimilar sets separate quickly. Splitting stops once brute force is cheaper, and is repeated in independent runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from signalloom.llm.batches import split_batches, pack_binary
from signalloom.llm.words import (
    mix64,
    permutation_multipliers,
    hash_shingles,
    split_words,
)
from signalloom.operators.skew import join_lookup
from signalloom.session import written

SKETCH_SIZE = 128
# Number of 1-bit MinHash values used to estimate the mean similarity within a bucket.
DENSITY_BITS = 32
# Approximate maximum number of shingles per block in brute-force comparison.
BLOCK_SHINGLES = 250_000

SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, digest binary, sketch binary, bits long, roots array<long>"


@dataclass(frozen=True)
class ChosenPathSearch:
    """Configuration for the chosen-path similarity search.

    Attributes:
        threshold: Minimum Jaccard similarity of a pair.
        shingle_words: Number of words per shingle.
        recall: Minimum probability that a pair at the threshold shares a bucket, even if all its buckets are
            split ``max_depth`` times. Most buckets are split only once, so their pairs are almost always found.
        bucket_size: Maximum number of dissimilar sets to compare by brute force instead of splitting again.
        max_depth: Maximum number of splits before a bucket falls back to brute force.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    bucket_size: int = 1024
    max_depth: int = 10

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("need 0 < threshold <= 1 and 0 < recall < 1")
        if min(self.shingle_words, self.bucket_size, self.max_depth) < 1:
            raise ValueError(
                "shingle_words, bucket_size and max_depth must be at least 1"
            )

    def runs(self) -> int:
        """Return the number of runs needed to reach the target recall. All runs share the same Spark jobs."""
        n_children, extra_child_prob = divmod(1 / self.threshold, 1)
        collision_prob = 1.0
        for _ in range(self.max_depth):
            miss_prob = 1 - self.threshold * collision_prob
            collision_prob = 1 - miss_prob**n_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        n_runs = 1
        while 1 - (1 - collision_prob) ** n_runs < self.recall:
            n_runs += 1
        return n_runs

    def sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's shingle ``digest``, MinHash sketch (one byte per hash) and first-level buckets."""
        n_roots = math.ceil(self.runs() / self.threshold)
        multipliers = permutation_multipliers(max(SKETCH_SIZE, n_roots))
        for chunk in split_batches(batches):
            shingles, offsets = hash_shingles(
                split_words(chunk["text"]), self.shingle_words
            )
            non_empty = np.flatnonzero(np.diff(offsets))
            minhashes = np.zeros((len(chunk), len(multipliers)), np.uint64)
            permuted = np.empty_like(shingles)
            for i, multiplier in enumerate(multipliers):
                minhashes[non_empty, i] = np.minimum.reduceat(
                    np.multiply(shingles, multiplier, permuted), offsets[non_empty]
                )
            sketch = mix64(minhashes[:, :SKETCH_SIZE]).astype(np.uint8)
            rows = np.arange(len(chunk) + 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end].tobytes())
                        for start, end in pairwise(offsets)
                    ],
                    "sketch": pack_binary(sketch.ravel(), rows * SKETCH_SIZE),
                    "bits": (sketch[:, -DENSITY_BITS:] & 1)
                    @ (1 << np.arange(DENSITY_BITS)),
                    "roots": pa.ListArray.from_arrays(
                        rows * n_roots, minhashes[:, :n_roots].ravel().view(np.int64)
                    ),
                }
            )

    def final_buckets(self, sketches_df: DataFrame) -> DataFrame:
        """Return a row for each ``doc_id`` and final ``bucket`` that it shares with other documents.

        ``n_blocks`` is the number of blocks to split the bucket into so that any two fit in one task.
        """
        frontier_df = sketches_df.select(
            explode("roots").alias("bucket"), "doc_id", "n_shingles"
        )
        final_dfs = []
        for depth in range(1, self.max_depth + 1):
            level_df = written(
                join_lookup(
                    frontier_df,
                    self._shared_buckets(frontier_df, depth),
                    ["bucket"],
                    small=False,
                )
            )
            final_dfs.append(
                level_df.where("is_final").select("bucket", "doc_id", "n_blocks")
            )
            oversized_df = level_df.where("NOT is_final")
            if oversized_df.isEmpty():
                break
            if depth == 1:
                # Most sets are in singleton buckets after the first split, so joining late avoids shuffling their sketches.
                oversized_df = oversized_df.join(
                    sketches_df.select("doc_id", "sketch", "bits"), "doc_id"
                )
            child_buckets = explode(self._children()).alias("bucket")
            frontier_df = oversized_df.select(
                child_buckets, "doc_id", "n_shingles", "sketch", "bits"
            )
        return reduce(DataFrame.union, final_dfs)

    def _shared_buckets(self, frontier_df: DataFrame, depth: int) -> DataFrame:
        size = count("*")
        agreement_expr = " + ".join(
            f"pow(2 * avg(getbit(bits, {bit})) - 1, 2)" for bit in range(DENSITY_BITS)
        )
        mean_similarity = expr(agreement_expr) / DENSITY_BITS if depth > 1 else lit(0)
        # The closer a bucket's mean similarity is to the threshold, the fewer candidate pairs a split would prune.
        is_final = (
            size * (1 - mean_similarity / self.threshold) <= self.bucket_size
        ) | lit(depth == self.max_depth)
        n_blocks = ceil(
            greatest(size / self.bucket_size, F.sum("n_shingles") / BLOCK_SHINGLES)
        )
        bucket_stats_df = frontier_df.groupBy("bucket").agg(
            size.alias("size"),
            is_final.alias("is_final"),
            least(n_blocks, size).alias("n_blocks"),
        )
        return bucket_stats_df.where("size > 1").drop("size")

    def _children(self) -> Column:
        """Return a set's child buckets. Sampling is seeded by the bucket id, so it is identical for all members."""

        def hash_child_bucket(branch: Column) -> Column:
            hash_idx = pmod(xxhash64("bucket", branch), lit(SKETCH_SIZE)).cast("int")
            return xxhash64("bucket", branch, substring("sketch", hash_idx + 1, lit(1)))

        random_fraction = pmod(xxhash64("bucket"), lit(1024)) / 1024
        return transform(
            sequence(lit(1), floor(1 / self.threshold + random_fraction)),
            hash_child_bucket,
        )
