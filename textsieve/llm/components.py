"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.session import cut_lineage


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("m").alias("a"), "b").where("a <> b").distinct())


def _among_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(least, "b").select(F.col("m").alias("x"), F.col("a").alias("y"))
    own = least.select(F.col("m").alias("x"), F.col("b").alias("y"))
    return (moved.unionAll(own).where("x <> y")
            .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every node of the edges (``a``, ``b``).

    The component is the smallest id reachable from a node. Each round
    rewires every edge toward the smallest neighbour, so that a component
    ends as one star; the number of rounds grows with the logarithm of the
    component's size. Rounds are cut off by checkpoints, and only counts and
    sums reach the driver. Nodes are joined, never gathered, so that
    a component of any size is spread over tasks. Self-loops count as no edge.
    """
    edges = cut_lineage(edges.where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = cut_lineage(_among_smaller(_toward_smallest(edges)))
    return (edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
            .unionAll(edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()))
