"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.storage import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of every ``a``, itself included."""
    return edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, where the
    component is named after its smallest node.

    Alternates the large-star and small-star steps: each node hangs its larger
    neighbours, then its smaller ones, below the smallest neighbour, until
    nothing moves. Neighbour minima are aggregated before they are joined
    back, so a node with very many edges costs one small row per task. The
    number of steps grows with the logarithm of the graph's size. Edges with a
    missing end and edges from a node to itself connect nothing.
    """
    edges = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = _smallest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            low.select("a", F.col("m").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
