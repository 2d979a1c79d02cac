"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm import corpus


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``links`` (``a, b``) reaches.

    Every round links all neighbours of a node to the smallest of them, first
    the larger neighbours and then the smaller, until each node hangs directly
    from its component's smallest. The number of rounds grows with the
    logarithm of the longest chain. Nodes without links do not appear.
    """
    links = corpus.saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = corpus.saved(links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
                             .unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
