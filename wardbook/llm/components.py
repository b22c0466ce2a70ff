"""Connected components of a graph given as links, by alternating stars.

Each round reconnects every node's neighbours to the smallest of them, first the
larger ones, then the smaller ones. The links of a component shrink to one star
around its smallest node in about log(n) rounds. Only minima are gathered per node,
so a node with very many links needs no group in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import work


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``links``.

    ``links`` has two long columns ``a`` and ``b``. Repeated links, links of a node to
    itself and an empty table are fine.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = work.written(links.select(high.alias("a"), low.alias("b")).where("a <> b").distinct(),
                         "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        near = edges.join(least, "a")
        edges = (near.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(near.select("a", F.col("least").alias("b")))
                 .where("a <> b").distinct())
        edges = work.written(edges, "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
