"""Connected components of a graph given as links, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(links: DataFrame) -> DataFrame:
    """Each (node, other) with the smallest of the node and all its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in `links` (two id columns of one type, in any order).

    Rounds of two steps pull links towards the smallest node around: first each
    node hands its larger neighbours to the smallest one, then its smaller ones.
    They end when every node links to its component's smallest node. The number
    of rounds grows with the logarithm of a component's size, not its diameter.
    Nulls and links from a node to itself are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    now = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select("node", F.col("other").alias("component")).union(now.select("other", "other").distinct())
        before = state
        both = now.union(now.select("other", "node"))
        larger = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        pulled = _with_least(larger)
        now = pulled.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")).where("node != other").distinct().checkpoint()
