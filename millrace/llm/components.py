"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has a link.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats and loops don't matter. In each
    round every node passes the smallest node it knows first to its larger neighbours, then to its
    smaller ones (alternating large-star and small-star steps). Links turn into stars around each
    component's smallest node in a number of rounds that grows with the logarithm of the graph. Only
    a count and a checksum of the links reach the driver.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    stars = stored(stars.where("node <> low").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            return stars.select("node", F.col("low").alias("component")).union(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = tuple(state)
        stars = stored(_small_star(_large_star(stars)))


def _large_star(links: DataFrame) -> DataFrame:
    """Each link's larger end moves to the smallest node known to its smaller end."""
    least = links.groupBy("node").agg(F.min("low").alias("least")).withColumnRenamed("node", "low")
    moved = links.join(least, "low", "left")
    return moved.select("node", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least.withColumnRenamed("least", "low")).distinct()
