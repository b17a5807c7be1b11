"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.common import stored


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: a node's neighbours on one side are linked to its least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if larger else both.where("b < a")
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn(
        "least", F.least("a", "least"))
    met = sides.join(least, "a")
    moved = met.where("b > a") if larger else met
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:  # the node itself moves too
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the ``(a, b)`` links; the least node names it.

    Large-star and small-star steps alternate until the links no longer change, when each
    node hangs directly on the least node of its component. Each round is written to the
    shared folder.
    """
    links = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = stored(_towards_least(_towards_least(links, larger=True), larger=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
