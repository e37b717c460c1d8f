"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.llm.batches import stored


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node reachable, for every node of edges (``a``, ``b``).

    Each round links a node's larger neighbours to the smallest node around it, then its smaller ones,
    which ends in stars after few rounds even for long chains.  Each round's edges are stored.
    """
    at_root = lambda pairs: pairs.where("a != b").distinct()
    current = stored(at_root(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "edges")
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = at_root(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(down.select("a", F.col("m").alias("b")))
        current = stored(at_root(small), "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select("b", "b").distinct())
