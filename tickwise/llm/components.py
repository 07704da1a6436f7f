"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.texts import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a long, b long)`` with the smallest node it reaches.

    Returns ``node, root`` for each node on an edge between two different nodes; the
    root itself is included. Alternating large-star and small-star steps replace
    each edge by one that points closer to the smallest node, until every node
    points at its root. All steps are joins and aggregations, so neither the
    graph nor a component ever has to fit in one task.
    """
    current = cut_lineage(_ordered(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))).distinct())
    while not _settled(current):
        current = cut_lineage(_small_star(_large_star(current)).distinct())
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return leaves.union(roots)  # no root is a leaf


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge from its larger node ``u`` to its smaller node ``v``."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node points at one other node that points at none, so that all point at their roots."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out")).union(edges.select("v", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return nodes.where("out > 1 or (out = 1 and least = 0)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each larger neighbour of a node at the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _ordered(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _ordered(moved.union(least.select("u", F.col("m").alias("v"))))
