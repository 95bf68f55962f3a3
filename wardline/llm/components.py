"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.scratch import Scratch


def _is_finished(edges: DataFrame) -> bool:
    """Every child has one parent and no parent is a child."""
    roles = edges.select(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select(F.col("parent"), F.lit(0), F.lit(1))
    )
    nodes = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)`` that is not its component's
    smallest; the component is named by its smallest node.

    Each round points all larger neighbours of a node at its smallest one, then does the
    same for the smaller neighbours. Minima are combined before the shuffle and the
    neighbour joins can be split by adaptive execution, so a node with very many links
    needs no task of its own. Edges with a null end are ignored.
    """
    current = scratch.table(
        edges.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct()
    )
    while not _is_finished(current):
        both = current.union(current.select("parent", "child"))
        least = both.groupBy("child").agg(F.least("child", F.min("parent")).alias("least"))
        large = (
            both.join(least, "child").where("parent > child").select(F.col("parent").alias("child"), "least").distinct()
        )
        least = large.groupBy("child").agg(F.min("least").alias("parent"))
        small = (
            large.join(least, "child").where("least <> parent").select(F.col("least").alias("child"), "parent")
        )
        following = scratch.table(small.union(least).distinct())
        scratch.drop(current)
        current = following
    return current.select(F.col("child").alias("node"), F.col("parent").alias("component"))
