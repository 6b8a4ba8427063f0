"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import materialised


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; ``root`` is the component's smallest node.

    Each round points every node at the smallest node among its neighbours and itself, then replaces
    each edge by one between the two smallest nodes known for its ends.  The number of rounds grows
    with the logarithm of the longest chain.  Rounds are saved, so a lost executor costs one round.
    """
    links = materialised(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while True:
        # Every larger end and its smallest neighbour; other neighbours are linked to that one instead.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("x"), F.col("low").alias("y")))
        large = large.where("x <> y").distinct()
        least = large.groupBy("x").agg(F.min("y").alias("low"))
        small = (large.join(least, "x").select(F.explode(F.array(
            F.struct(F.col("low").alias("a"), F.col("x").alias("b")),
            F.struct(F.col("low").alias("a"), F.col("y").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        after = materialised(small)
        same = (after.count() == links.count()) and after.join(links, ["a", "b"], "left_anti").isEmpty()
        links = after
        if same:
            break
    return links.groupBy("b").agg(F.min("a").alias("root")).withColumnRenamed("b", "node").unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
