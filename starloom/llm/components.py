"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for all nodes of ``links(a, b)``.

    Large-star and small-star steps take turns: each node hands its neighbours on to the
    smallest of them, until every tree is a star. Only minima are grouped, so a node with
    very many links needs no task that holds them all. Nodes that are their own root are
    not listed.
    """
    link = stored(_downward(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    state = None
    while True:
        both = link.unionByName(link.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _downward(both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v")))
        small = large.join(_least(large), "u")
        small = _downward(
            small.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(small.select("u", F.col("least").alias("v")))
        )
        link = stored(small, "links")
        now = link.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return link.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``u`` to its smaller node ``v``."""
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("least"))
