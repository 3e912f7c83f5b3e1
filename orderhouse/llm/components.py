"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a"))
    least = down.groupBy("b").agg(F.min("a").alias("least"))
    moved = down.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(least.select(F.col("least").alias("a"), "b")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    `links` has integer columns a and b. Long chains shrink by a constant factor
    in every pass, and a node with very many links is reduced by partial minima
    before its rows meet. Each pass is written to the shared folder. Nodes
    without a link to another node are not returned.
    """
    now, before = stored(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        before, now = state, stored(_small_star(_large_star(now)), "links")
