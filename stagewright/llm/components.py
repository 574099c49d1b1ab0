"""Connected components of a link table, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewright.llm.rows import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (long columns a and b); component is the smallest node reachable.

    Links are turned round until each node points at its component (alternating large and small
    stars), which takes few passes also for long chains. Links to a null are ignored; repeated
    links and links of a node to itself do no harm.
    """

    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        """Link each node's neighbours (only the larger ones, or the rest) to the smallest of them."""
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        seen = both if larger else both.where("b <= a")
        least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = seen.where("b > a") if larger else seen
        out = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            out = out.unionAll(least.select("a", F.col("least").alias("b")))
        return out.where("a != b").distinct()

    edges = links.where("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges = checkpointed(edges.distinct())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        edges = checkpointed(stars(stars(edges, True), False))
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(tops)
