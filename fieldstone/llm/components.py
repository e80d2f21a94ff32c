"""Connected components of a graph whose links never leave the cluster.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn the links into stars around
each component's smallest id. A step needs each node's smallest neighbour,
which is aggregated before the shuffle and stored, so a node with very many
links costs one skewed join, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstone.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) for the ids of ``links(a, b)`` that have a link."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = scratch.store(links, "links-0")
    seen, step = None, 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        seen, step = state, step + 1

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = scratch.store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), f"large-{step}")
        large = scratch.store(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(),
                              f"joined-{step}")
        least = scratch.store(large.groupBy("a").agg(F.min("b").alias("m")), f"small-{step}")
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = scratch.store(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"links-{step}")
        for name in (f"large-{step}", f"joined-{step}", f"small-{step}", f"links-{step - 1}"):
            scratch.drop(name)
