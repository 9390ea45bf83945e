"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeinsight.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns a, b); a component is named by its smallest node.

    Each round points every node at the smallest node it can see, first from the larger side of its edges and
    then from the smaller, which shortens chains by half or more. Rounds end when all edges lead straight to the
    smallest node of their component. Edges with a null end or equal ends are ignored; an empty table gives an
    empty result.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "edges")
    while not _only_stars(now):
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        ends = small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        now = stored(ends.union(least).where("a <> b").distinct(), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has either a single edge, to a smaller node, or only edges to larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.max(F.when(F.col("up") > 0, F.col("up") + F.col("down")))).first()[0] in (None, 1)
