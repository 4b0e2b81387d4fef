"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); component is the smallest node reachable.

    Alternates two star operations: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of rounds
    grows with the logarithm of the longest path. Minima are aggregated before
    the shuffle, so a node with very many links costs one row per task.
    Repeated links, self links and an empty table are fine.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a"))
        edges = stored(_to_smallest(large.filter("a > b"), F.lit(True)).filter("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _to_smallest(edges: DataFrame, moved: Column) -> DataFrame:
    """Point each node's ``moved`` neighbours, and the node itself, at the smallest of its neighbourhood."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    neighbours = edges.filter(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return neighbours.union(smallest.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()
