"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.llm.texts import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b``): ``node`` and ``root``, its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then links itself and its smaller neighbours
    to the smallest. Both are a grouped minimum and a join, so a node with very
    many neighbours never gathers in one task. Nodes without an edge don't appear.
    """
    current, before = saved(_smaller_to_smallest(edges)), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        before = state
        current = saved(_smaller_to_smallest(_larger_to_smallest(current)))


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (
        both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    )


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    smallest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()
