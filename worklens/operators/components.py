"""Connected components of a graph given as a table of edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.joins import join_lookup
from worklens.reporting import ObservedMetrics
from worklens.sources.scratch import materialise


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to ``num_nodes - 1`` to their component's minimum node id, within one task."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. Each iteration attaches nodes to their lowest neighbour,
    then contracts each tree into one node. Two iterations at least halve the number of nodes that
    still have edges. Adjacency lists are never collected: only the minimum neighbour is shuffled.
    """
    active_edges = _normalize_edges(edges, *edges.columns)
    roots = active_edges.toDF("node", "root").limit(0)
    while not active_edges.isEmpty():
        trees = find_forest_roots(active_edges.groupBy("high").agg(F.min("low")))
        roots = unite(roots, trees)
        active_edges = _normalize_edges(
            _map_to_roots(_map_to_roots(active_edges, "high", trees), "low", trees),
            "high",
            "low",
        )
    return roots


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping, given one edge per node to a lower-id parent."""
    roots = materialise(edges.toDF("node", "root"))
    while True:
        ancestors = join_lookup(roots, roots.toDF("root", "next"), ["root"], "left")
        ancestors = ObservedMetrics(ancestors, jumps=F.count("next"))
        roots = materialise(
            ancestors.rows.select("node", F.coalesce("next", "root").alias("root"))
        )
        if not ancestors.figures()["jumps"]:
            return roots


def unite(roots: DataFrame, root_updates: DataFrame) -> DataFrame:
    """Remap ``roots`` through ``root_updates``, append the updates and materialise the result."""
    return materialise(
        _map_to_roots(roots, "root", root_updates).unionByName(root_updates)
    )


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = join_lookup(df, roots.toDF(column, "next"), [column], "left")
    return joined.withColumn(column, F.coalesce("next", column)).select(*df.columns)


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops, orient each edge from ``high`` to ``low`` and materialise the result."""
    endpoints = F.greatest(src_col, dst_col).alias("high"), F.least(
        src_col, dst_col
    ).alias("low")
    return materialise(
        edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints)
    )
