"""Cluster near-duplicates by finding the connected components of their similarity graph."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from takthouse.operators.skew import join_aggregate
from takthouse.session import materialize


class UnionFind:
    """Union-find over the rows of a single task. Reduces any number of input edges to one per node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._place = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of the nodes at each pair of row indices."""
        left = self._place[left_rows]
        right = self._place[right_rows]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest node in each row's component."""
        return self._nodes[self._roots[self._place]]


def with_component_ids(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add `root` and `component_id`: the minimum `node` and `first_id` in each member's connected component.

    `members` has one row per `node`. `links` holds undirected (`node`, `other`) edges and may contain duplicates.
    """
    with_roots = members.join(find_component_roots(links), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_aggregate(with_roots, components, ["root"], "inner")


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map every non-root `node` to its `root`, the smallest node in its connected component.

    Each iteration hooks a node onto its smallest neighbour, moves its other edges to that neighbour, and applies one
    step of pointer jumping. The edge count never grows, paths shrink geometrically, and no task has to collect a
    whole component.
    """
    edges = _canonicalize_edges(links, col("node"), col("other"), moved=lit(True))
    while not edges.filter("moved").isEmpty():
        hooks = edges.groupBy("node").agg(F.min("parent").alias("hook"))
        with_hooks = join_aggregate(edges, hooks, ["node"], "inner")
        with_hooks = join_aggregate(
            with_hooks, hooks.toDF("parent", "parent_hook"), ["parent"], "left"
        )
        is_hook = col("parent") == col("hook")
        edges = _canonicalize_edges(
            with_hooks,
            when(is_hook, col("node")).otherwise(col("hook")),
            coalesce("parent_hook", "parent"),
            moved=~is_hook | col("parent_hook").isNotNull(),
        )
    return edges.select("node", col("parent").alias("root"))


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    edges = df.filter(src != dst).groupBy(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    return materialize(edges.agg(F.max(moved).alias("moved")), "links")
