"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.llm.storage import stored


def _hang_on_minimum(near: DataFrame, to: str) -> DataFrame:
    """For the neighbours ``v`` of each ``u``, edges from ``v`` to the least of them and ``u``."""
    least = stored(near.groupBy("u").agg(F.min("v").alias("least")), to)
    return near.join(least, "u").select("u", "v", F.least("u", "least").alias("least"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one parent at most and no parent has a parent."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    tangled = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below + above > 1")
    return tangled.isEmpty()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node with an edge.

    Alternates two steps, each a minimum per node and a join: hang larger
    neighbours on the least neighbour, then smaller ones. The depth of every
    tree shrinks by a constant factor a turn, and no node gathers its
    neighbours in one row. Ends when every tree is a star around its least node.
    """
    now = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "edges")
    while not _are_stars(now):
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stored(_hang_on_minimum(both, "least").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")), "edges")
        small = _hang_on_minimum(large, "least")
        now = stored(
            small.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(small.select("u", F.col("least").alias("v"))).where("u > v").distinct(), "edges")
    roots = now.select("v").distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))
