"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decisio.llm.common import SideTables


def components(edges: DataFrame, side: SideTables | None = None) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a, b``); ``root`` is the smallest node reachable.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): each links nodes to
    the smallest one nearby, until nothing moves. The work per round follows
    the number of edges, and a node with very many edges is pre-aggregated.
    The tables between the rounds belong to ``side``, whose owner deletes them.
    """
    side = side or SideTables(edges.sparkSession, "components")
    now = side.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while (state := tuple(now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before = state
        # Large star: neighbours above a node move to its smallest neighbour.
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        now = side.keep(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # Small star: a node and its smaller neighbours move to the smallest of them.
        lowest = now.groupBy("a").agg(F.min("b").alias("low"))
        moved = now.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = side.keep(moved.where("a <> b").union(lowest).distinct())
    roots = now.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return roots.union(now.select("b", "b").distinct())
