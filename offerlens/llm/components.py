"""Connected components of a large set of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in the pairs ``a``, ``b`` of ``links``.

    Each step ties every id to the smallest neighbour it knows, until all links point to their component's smallest
    id. Repeated links, links to itself and an empty table are fine. No step gathers a component in one place, and
    each step's links are written, so a lost executor costs no earlier step.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.select(a, b).where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = stored(small.select("b", "low").where("b > low").union(small.select("a", "low")).distinct()
                       .toDF("a", "b"), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
