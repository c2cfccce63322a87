"""Data skew handling: balance tasks when a hot key holds a large share of the rows.

Operators that shuffle by key first inspect a small sample of their input. The sample affects only
the partitioning: every row is processed, and results never depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    size,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from signalloom.functions.names import named, quoted
from signalloom.session import (
    get_broadcast_threshold,
    get_min_split_rows,
    get_shuffle_partitions,
)

# Hash of the key columns. Used as the leading sort key, so Spark compares integers instead of long strings.
KEY_HASH_COLUMN = "_key_hash"

MAX_TASKS = 32_768
SAMPLE_ROWS_PER_TASK = 64
MIN_SAMPLE_ROWS = 4_096
FULLY_SAMPLED_ROWS = 2_048
SLICES_PER_TASK = 4
# Enough bits to index all slice boundaries, yet few enough to fit exactly in a double with 32 bits of the key hash.
BOUNDARY_BITS = 20
BLOOM_WORD_BYTES = 24


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a DataFrame's rows across its keys.

    Attributes:
        keys: The key columns.
        hot_hashes: The hashes of the keys to split. Empty unless some key has more rows than an average
            task, in which case every key larger than a *slice* (a quarter of a task) is hot.
        cuts: The slice boundaries of each hot key: the start position of every slice after the first.
        has_hot_position: Whether any single key and position has more duplicate rows than fit in a slice.
    """

    keys: tuple[str, ...]
    hot_hashes: tuple[int, ...] = ()
    cuts: tuple[tuple[float, ...], ...] = ()
    has_hot_position: bool = False

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return expr(
            f"{_key_hash_sql(self.keys)} IN ({', '.join(f'{value}L' for value in self.hot_hashes)})"
        )

    @property
    def n_slices(self) -> int:
        """The total number of slices across all hot keys."""
        return sum(len(boundaries) + 1 for boundaries in self.cuts)

    def with_slices(self, rows: DataFrame, /, **positions: Column) -> DataFrame:
        """Add a slice index column per position, valid for rows with a hot key. Each key's indices are consecutive.

        Positions are first bucketed by the boundaries of all keys, then by those of the row's own key.
        """
        all_boundaries = sorted(
            {boundary for boundaries in self.cuts for boundary in boundaries}
        )
        bucketed_df = with_range_index(rows, all_boundaries, **positions)
        if len(self.hot_hashes) == 1:
            return bucketed_df
        index_by_boundary = {
            boundary: index for index, boundary in enumerate(all_boundaries, start=1)
        }
        slice_starts = [
            (hot_hash >> 32 << BOUNDARY_BITS) + index
            for hot_hash, boundaries in zip(self.hot_hashes, self.cuts, strict=True)
            for index in (0, *map(index_by_boundary.get, boundaries))
        ]
        key_offset = shiftleft(shiftright(key_hash(self.keys), 32), BOUNDARY_BITS)
        return with_range_index(
            bucketed_df,
            slice_starts,
            **{name: key_offset + col(name) for name in positions},
        )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns."""
    return expr(_key_hash_sql(keys))


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for sort-based aggregation of strings, vectors, structs or sketches."""
    grouped = rows.groupBy(key_hash(keys).alias(KEY_HASH_COLUMN), *keys)
    return grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).drop(KEY_HASH_COLUMN)


def measure_load(
    rows: DataFrame,
    keys: Sequence[str],
    order: str | None = None,
    *,
    share: float = 1.0,
) -> KeyDistribution:
    """Detect hot keys in one pass, using a sample whose size depends only on the number of tasks.

    If the input is expensive to compute, pass a random sample as ``rows`` and its sampling fraction as ``share``.
    """
    spark, keys = rows.sparkSession, tuple(keys)
    n_tasks = min(get_shuffle_partitions(spark), MAX_TASKS)
    positions_df = rows.select(
        key_hash(keys).alias("key"),
        (named(order) if order else lit(0)).alias("position"),
    )
    sample = _collect_weighted_sample(
        positions_df, max(MIN_SAMPLE_ROWS, SAMPLE_ROWS_PER_TASK * n_tasks)
    )
    sample["weight"] /= share

    rows_per_task = max(
        sample["weight"].sum() / max(n_tasks, 2), get_min_split_rows(spark)
    )
    rows_per_slice = rows_per_task / SLICES_PER_TASK
    rows_per_key = sample.groupby("key")["weight"].transform("sum")
    if not (rows_per_key > rows_per_task).any():
        return KeyDistribution(keys)
    # Positions that are equal as doubles can't be split across slices, so treat them as one.
    hot_sample = (
        sample[rows_per_key > rows_per_slice]
        .astype({"position": float})
        .sort_values(["key", "position"])
    )
    hot_sample["slice"] = (
        hot_sample.groupby("key")["weight"].cumsum() - hot_sample["weight"]
    ) // rows_per_slice
    slice_starts = (
        hot_sample.drop_duplicates(["key", "slice"])
        .groupby("key")["position"]
        .agg(list)
    )
    rows_per_position = hot_sample.groupby(["key", "position"])["weight"].sum()
    return KeyDistribution(
        keys,
        hot_hashes=tuple(slice_starts.index.tolist()),
        cuts=tuple(tuple(positions[1:]) for positions in slice_starts),
        has_hot_position=bool(rows_per_position.max() > rows_per_slice),
    )


def with_range_index(
    rows: DataFrame, cuts: Iterable[float], **values: Column
) -> DataFrame:
    """Add a bucket index column for each value, using ``cuts`` as the range boundaries.

    Bucketing uses binary search on doubles, so indices are monotonic but a boundary may be off by a
    few hundred nanoseconds. Use the indices to co-locate rows, not to determine results.
    """
    splits = [
        -math.inf,
        *sorted({float(boundary) for boundary in cuts} or {0.0}),
        math.inf,
    ]
    bucketizer = Bucketizer(splits=splits, inputCol="_searched", outputCol="_found")
    for name, value in values.items():
        bucketed_df = bucketizer.transform(rows.withColumn("_searched", value))
        # Make the index non-nullable, or a join on it would rerun the search just for the null check.
        rows = bucketed_df.withColumn(name, expr("coalesce(int(_found), 0)")).drop(
            "_searched", "_found"
        )
    return rows


def estimate_column_bytes(df: DataFrame) -> list[Column]:
    """Return one expression per column that estimates its size in bytes for each row."""
    return [
        _estimate_value_bytes(named(field.name), field.dataType) for field in df.schema
    ]


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame to check whether its estimated size is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        threshold >= 0
        and (df.agg(F.sum(sum(estimate_column_bytes(df), lit(8)))).first()[0] or 0)
        <= threshold
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    small: bool | None = None,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table of any size.

    The lookup is broadcast if it fits the threshold. Otherwise both sides are shuffled: hot keys are
    salted across many tasks, and only their lookup rows are replicated for each salt.

    Args:
        rows: The large side of the join.
        lookup_df: The lookup table. It is read twice, so checkpoint it if it is expensive to compute.
        keys: The join keys.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        small: The result of :func:`fits_broadcast`, if already known.
        spread_like: A DataFrame with the same hot keys as ``rows`` that is cheaper to sample.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return rows.join(broadcast(lookup_df), list(keys), how)
    distribution = measure_load(rows if spread_like is None else spread_like, keys)
    if not distribution.hot_hashes:
        return rows.join(lookup_df, list(keys), how)
    n_salts = max(map(len, distribution.cuts)) + 1
    # Salting by input partition also spreads exact duplicates, which a row hash would not.
    salt = when(distribution.is_hot(), spark_partition_id() % n_salts).otherwise(0)
    salts = sequence(lit(0), when(distribution.is_hot(), n_salts - 1).otherwise(0))
    salted_df = rows.withColumn("_salt", salt)
    return salted_df.join(
        lookup_df.withColumn("_salt", explode(salts)), [*keys, "_salt"], how
    ).drop("_salt")


def with_bloom_filter_flag(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to mark rows whose keys may be in ``lookup_df``, without shuffling the rows.

    The lookup can be any size, as the Bloom filter is capped at the session's broadcast threshold. There are no
    false negatives, but the false positive rate grows as the filter saturates.
    """
    n_words = get_broadcast_threshold(rows.sparkSession) // BLOOM_WORD_BYTES
    if n_words < 1:
        return rows.withColumn(flag_col, lit(True))
    hash_sql = _key_hash_sql(keys)
    word_index = expr(f"pmod({hash_sql}, {n_words})").alias("_word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_df = lookup_df.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    probed_df = rows.select("*", word_index).join(broadcast(bloom_df), "_word", "left")
    return probed_df.withColumn(
        flag_col, col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_word", "_bits")


def apply_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep only rows flagged by :func:`with_bloom_filter_flag`, so a join to ``lookup_df`` shuffles less data."""
    return (
        with_bloom_filter_flag(rows, lookup_df, keys, "_is_candidate")
        .where("_is_candidate")
        .drop("_is_candidate")
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *map(quoted, keys)])})"


def _collect_weighted_sample(rows: DataFrame, sample_size: int) -> pd.DataFrame:
    """Collect up to ``sample_size`` random rows, each weighted by the number of input rows it represents.

    No upfront count is needed: each task lowers its sampling probability as it reads and weights rows
    by the inverse. Weighted sampling then picks one of those rows for each of ``sample_size`` slots.
    """
    row_index_sql = "monotonically_increasing_id() % shiftleft(1L, 33)"
    candidates_df = (
        rows.selectExpr(
            "*", f"greatest({row_index_sql} / {FULLY_SAMPLED_ROWS}, 1D) AS weight"
        )
        .where("rand(1000000) * weight < 1")
        .selectExpr(
            "*",
            f"floor(rand(2000000) * {sample_size}) AS slot",
            "log1p(-rand(3000000)) / weight AS ticket",
        )
    )
    sample_exprs = [max_by(name, "ticket").alias(name) for name in rows.columns]
    return (
        candidates_df.groupBy("slot")
        .agg(F.sum("weight").alias("weight"), *sample_exprs)
        .toArrow()
        .to_pandas()
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(16),
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return greatest(size(value), lit(0)) * 8 + 24
    if isinstance(data_type, ArrayType | BinaryType | MapType | StringType):
        return coalesce(octet_length(value.cast("string")), lit(0)) + 12
    return lit(8)
