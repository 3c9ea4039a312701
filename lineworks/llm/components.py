"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.tables import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of each node to the smallest of them and the node.

    ``edges`` has ``u`` and ``v``. With ``larger_only``, edges in either
    direction count and the neighbours above the node are connected anew;
    otherwise ``u`` is the larger end, and all neighbours and the node are.
    """
    if larger_only:
        edges = edges.union(edges.select("v", "u"))
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u"), F.least("u", "m").alias("m"))
    joined = edges.join(least, "u")
    if larger_only:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"),
                                                             F.col("m").alias("v"))
    else:
        moved = joined.where(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return moved.where(F.col("u") != F.col("v"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node is either the centre ``v`` of its edges or has one edge, to a centre."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("v", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
            .where("up > 1 OR (up > 0 AND down > 0)").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has an edge.

    ``edges`` has two columns of nodes. Alternates two steps that bring every
    node closer to the smallest node of its component, until the edges form a
    star around it (Kiveris and others, 2014). A node's neighbours are only
    reduced to their minimum, never gathered, so a node may have any number.
    """
    u, v = edges.columns
    now = stored(edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
                 .where(F.col("u") != F.col("v")).distinct(), "edges")
    while not _are_stars(now):
        now = stored(_to_smallest(_to_smallest(now, True), False).distinct(), "edges")
    found = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.union(found.select("component", "component").distinct())
