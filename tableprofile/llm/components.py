"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``; nodes share a root when a path joins them.

    In each round every node points to the neighbour that is first in a random
    order, and the graph is contracted along these pointers; a constant share of
    the nodes is expected to go each time, whatever the shape of the graph. Only
    minima are gathered for a node, so very frequent nodes are no problem. Which
    node becomes the root is arbitrary. Edges with a null end are ignored.
    """
    edges = stored(edges.select("a", "b").filter("a is not null and b is not null").distinct(), "edges")
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not (edges := edges.filter("a != b")).isEmpty():
        turn += 1
        rank = lambda c, t=turn: F.struct(F.xxhash64(F.lit(t), c).alias("place"), F.col(c).alias("node"))
        near = edges.select(F.col("a").alias("node"), rank("b").alias("next")).unionByName(
            edges.select(F.col("b").alias("node"), rank("a").alias("next")))
        best = near.groupBy("node").agg(F.min("next").alias("next"))
        best = stored(best.select("node", F.least("next", rank("node")).getField("node").alias("to")), "pointers")
        roots = stored(roots.join(best.withColumnRenamed("node", "root"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")), "roots")
        ends = edges.join(best.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
        ends = ends.join(best.select(F.col("node").alias("b"), F.col("to").alias("d")), "b")
        edges = stored(ends.select(F.col("c").alias("a"), F.col("d").alias("b")).distinct(), "edges")
    return roots
