"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, component.

    ``links`` has columns a and b. Each round connects the larger neighbours of every node, then
    the smaller ones, to the smallest node around; rounds needed grow with the logarithm of the
    longest path. Tables between rounds are written to the shared folder, so no lineage builds
    up, and no part of the graph is collected. Links of a node to itself count for nothing.
    """
    links = stored(links.where("a != b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component_links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b != least").select(
                     F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        links = stored(small, "component_links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
