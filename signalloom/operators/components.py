"""Distributed connected components for graphs that are too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from signalloom.operators.skew import fits_broadcast, join_lookup
from signalloom.session import checkpoint_table


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between ``a`` and ``b``.

    Root nodes have no output row. Nodes may be of any orderable type, including structs. The algorithm
    alternates large-star and small-star steps (Kiveris et al., 2014) until the graph converges to a
    star forest. The number of iterations is logarithmic in the length of the longest path.
    """
    directed_edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    current_edges = checkpoint_table(
        directed_edges.where(col("node") != col("root")).distinct()
    )
    # One size check is enough: neither step adds edges, and each lookup has at most one row per edge.
    can_broadcast = fits_broadcast(current_edges)
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_table(
            _small_star(_large_star(current_edges, can_broadcast), can_broadcast)
        )
    return current_edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    joined = join_lookup(
        edges, _min_neighbours(edges, "root"), ["root"], "left", small=can_broadcast
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = join_lookup(
        edges, _min_neighbours(edges, "node"), ["node"], small=can_broadcast
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree one."""
    endpoints = edges.select("node", lit(True).alias("is_upper")).union(
        edges.select("root", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_upper").alias("is_upper"), count("*").alias("degree")
    )
    return degrees.where(col("is_upper") & (col("degree") > 1)).isEmpty()
