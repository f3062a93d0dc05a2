"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import written


def _hook(links: DataFrame, up: bool) -> DataFrame:
    """Tie neighbours to the least one: those above each node (``up``), or the node with all below it."""
    both = links.select("a", "b")
    if up:
        both = both.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    tied = both.join(least, "a")
    if up:
        return tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    below = tied.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return below.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) that isn't the least of its component: ``id`` and ``component``, the least.

    Alternates two steps that tie neighbours to their least one until each component is a star.
    Links and labels stay in tables; the driver sees a count and a checksum for each step.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        links = written(_hook(written(_hook(links, up=True), "links"), up=False), "links")
