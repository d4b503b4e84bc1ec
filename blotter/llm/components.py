"""Connected components: union-find within a task, and alternating large-star/small-star across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from blotter.operators.joins import join_lookup
from blotter.sources.scratch import Materializer


class UnionFind:
    """Vectorised union-find over nodes 0 to ``size`` - 1. The root of each tree is its smallest node."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        parents = self._parents[nodes]
        while not np.array_equal(grandparents := self._parents[parents], parents):
            self._parents[nodes] = parents = grandparents
        return parents

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left, right = (
                np.minimum(left, right)[is_disjoint],
                np.maximum(left, right)[is_disjoint],
            )
            np.minimum.at(self._parents, right, left)


def _with_min_parent(
    edges: DataFrame, join_key: str, materialize: Materializer
) -> DataFrame:
    """Add the minimum parent of ``join_key`` as ``least``. The lookup is materialized so the join can split skewed keys."""
    min_parents = materialize(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("parent").alias("least"))
    )
    return join_lookup(edges, min_parents, join_key, "left")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return node_stats.filter((col("is_child") == 1) & (col("degree") > 1)).count() == 0


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Reduce edges from ``node`` to a smaller ``parent`` to one edge from each non-root node to its component's minimum.

    Uses the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and beyond"
    (2014). The edge count never grows, and a high-degree node's neighbours are aggregated with ``min`` rather than
    collected into a list.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_parent(edges, "parent", materialize)
        large_star = large_star.select(
            "node", coalesce("least", "parent").alias("parent")
        )
        child = when(col("parent") == col("least"), col("node")).otherwise(
            col("parent")
        )
        small_star = _with_min_parent(large_star, "node", materialize)
        edges = materialize(
            small_star.select(
                child.alias("node"), col("least").alias("parent")
            ).distinct()
        )
    return edges
