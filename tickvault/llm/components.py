"""Connected components, computed locally for a batch of edges or across the cluster for the full graph."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    posexplode,
    when,
)

from tickvault.scaling.keyed import join_lookup
from tickvault.scaling.scratch import materialize


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the edges ``left[i]``-``right[i]`` into ``roots``, which holds each node's smallest reachable node.

    Keeping only the roots lets a task emit one row per node, regardless of how many pairs it finds.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = [greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]
    return materialize(edges.where(src != dst).select(*endpoints).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") == 1) & (col("edges") > 1)).count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration shortcuts a node's smallest edge by one hop and moves
    its other edges to that smallest neighbour (Liu and Tarjan, 2019), so a chain converges in O(log n)
    iterations. No task has to collect all of a node's edges, and each iteration is materialized.
    """
    node = col("node")
    root = col("root")
    least = col("least")
    edges = _orient_edges(edge_list.toDF("node", "root"), node, root)
    while not _is_star_forest(edges):
        min_neighbours = materialize(
            edges.groupBy(node).agg(F.min(root).alias("least"))
        )
        joined = join_lookup(
            join_lookup(edges, min_neighbours, "node"),
            min_neighbours.toDF("root", "ahead"),
            "root",
        )
        edges = _orient_edges(
            joined, when(root == least, node).otherwise(least), coalesce("ahead", root)
        )
    return edges


def with_roots(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add a ``root`` column with the smallest ``key`` value in each row's connected component."""
    roots = connected_components(edges).toDF(key, "root")
    return join_lookup(df, roots, key).withColumn("root", coalesce("root", key))
