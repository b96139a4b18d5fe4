"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landbook.llm.store import stored


def pointed(links: DataFrame) -> DataFrame:
    """Each node's links from both ends, with the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b), the component named by its smallest node.

    Alternating star steps: larger neighbours are linked to the smallest
    neighbour, then smaller ones are, until each component is a star.  Links
    stay rows throughout; a node with many links is split like any skewed join.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        large = pointed(links).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = stored(
            small.select("a", F.col("least").alias("b"))
            .unionByName(small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(), "links")
