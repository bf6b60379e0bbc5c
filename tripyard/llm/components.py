"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.common import matched, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node, as (node, component); ``component`` is its smallest node.

    Takes links (src, dst). Alternates two steps until nothing changes: first
    every node's larger neighbours, then its smaller ones, are linked to the
    smallest node it knows. Each step keeps the components and never adds
    links, and chains shrink by half or more, so few rounds are needed. A node
    with a large share of all links is spread over many tasks.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(links.where("src != dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct(), "links")
    before = state(edges)
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")).withColumn("low", F.least("a", "low"))
        large = stored(matched(both.where("b > a"), lowest, "a", "n", before[0]).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        small = (matched(large, lowest, "a", "n", before[0]).select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*").where("a != b").distinct())
        edges = stored(small, "links")
        if (now := state(edges)) == before:
            break
        before = now
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
