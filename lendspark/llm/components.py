"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.frames import stage_and_clean_shuffles
from lendspark.operators.relational import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in component size. Each
    iteration aggregates minima and joins them back, so a high-degree node's neighbors are never
    collected in one place. Each iteration's result is staged to avoid recomputation.
    """
    node = F.greatest(*edge_list.columns).alias("node")
    root = F.least(*edge_list.columns).alias("root")
    edges = stage_and_clean_shuffles(
        edge_list.select(node, root).where("node > root").distinct()
    )
    while not _is_star_forest(edges):
        edges = stage_and_clean_shuffles(_small_star(_large_star(edges)))
    return edges


def local_components(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, for a small symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.where("side = 0 AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its closed neighborhood."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = lookup_join(edges, min_neighbors, "root")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    neighbor_edges = (
        lookup_join(edges, min_neighbors, "node", "inner")
        .where("root > lowest")
        .select("root", "lowest")
    )
    return min_neighbors.union(neighbor_edges).toDF("node", "root").distinct()
