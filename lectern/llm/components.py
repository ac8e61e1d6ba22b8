"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b) with the smallest node they reach.

    Returns (id, component) for every node but the smallest of each component. Alternates
    the large-star and small-star steps, which shorten all paths without ever gathering
    a node's neighbours, until the edges stay the same.
    """
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "components")
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
