"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import staged


def components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges (a, b)``: ``(node, component)``.

    ``component`` is the smallest node reachable.  Edges have no direction;
    null ends and loops are ignored, and a node needs an edge to appear.
    Each round hooks all larger neighbours of a node onto its smallest
    neighbour and then does the same with the smaller ones, so the number of
    rounds grows with the logarithm of the longest path.  The minimum is
    combined before its shuffle, and the joins are plain equi-joins whose hot
    keys adaptive execution splits.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                         (F.col("a").isNotNull() & F.col("b").isNotNull()).alias("whole"))
    edges = staged(edges.where("whole AND a != b").select("a", "b").distinct(), "edges")
    before = None
    while (now := _state(edges)) != before:
        before = now
        if not now[0]:
            break
        edges = staged(_hook_smaller(_hook_larger(edges)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hook_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # an edge (a, b) with a > b tells the smaller end's minimum to the larger end
    return edges.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b"))


def _hook_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
