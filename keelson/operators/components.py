"""Connected groups of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.tables import stored


def connected(links: DataFrame, purpose: str) -> DataFrame:
    """Connected groups of a graph: ``node`` and ``root``, the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b``; nodes without links are not
    returned.  Every round points nodes at smaller neighbours from both ends
    until the links form stars; the number of rounds grows with the logarithm of
    the longest path.  The smallest neighbours of all nodes are written before they
    are joined to the links, so that Spark can split the links of a node that has
    very many over several tasks.
    """
    def star(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = stored(edges.where("a <> b").distinct(), purpose)
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        return edges, tuple(seen)

    edges, seen = star(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), purpose)
        up = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = stored(up.where("a <> b").distinct(), purpose)
        lowest = stored(up.groupBy("a").agg(F.min("b").alias("m")), purpose)
        down = up.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, now = star(down.union(lowest.select("a", F.col("m").alias("b"))))
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(edges.select("b", "b").distinct())
