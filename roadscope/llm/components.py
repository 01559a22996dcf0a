"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadscope.llm.storage import written


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or its smaller) neighbours to the smallest node next to it."""
    near = _both_ways(links)
    least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    side = near.where("b > a" if larger else "b < a")
    moved = side.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of ids; direction, repeats and self-links do not
    matter, links with a null end are ignored.  Each round contracts stars
    twice and is written to the shared folder; the number of rounds grows with
    the logarithm of the longest chain.  Returns (node, component) for every
    node that is not itself the smallest of its component.
    """
    first, second = links.columns
    now = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    now = written(now.where(F.col("a") > F.col("b")).distinct(), "components")
    digest = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, state = None, now.agg(digest).first()[0]
    while state != before and state[0]:
        now = written(_star(_star(now, larger=True), larger=False), "components")
        before, state = state, now.agg(digest).first()[0]
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
