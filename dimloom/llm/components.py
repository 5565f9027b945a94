"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.workspace import materialize


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node ID in each node's component, given edges between zero-based node IDs."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum neighbour of each edge's `node`. Uses a join to avoid window skew on high-degree nodes."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("least")), "least_neighbours"
    )
    return edges.join(min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    parents = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = edges.join(materialize(parents, "parents"), "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_min_neighbour(edges).select(
        new_node.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("side") == 0) & (F.col("edges") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the minimum ID in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which converges in few iterations even on
    long chains and never increases the edge count. Each iteration is materialized in the shared directory.
    """
    src, dst = (F.col(name) for name in edges.columns)
    edges = edges.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while not _is_star_forest(edges := materialize(edges.distinct(), "edges")):
        edges = _small_star(_large_star(edges))
    return edges
