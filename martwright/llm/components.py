"""Connected components of a graph given as a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """Every node with the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``links`` (``a``, ``b``).

    A pass points the larger neighbours of every node at its smallest neighbour, then the smaller
    ones; the links end as one star per component. The number of passes grows with the logarithm
    of the longest chain. Minima are combined before the shuffle, so a node with very many links
    is no burden, and each pass is written to the checkpoint folder, so a lost executor costs one pass.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        around = _both_ways(links)
        links = around.join(_nearest(around), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.where("a <> b").distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(low, "a")
        links = joined.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = links.select("x.*").where("a <> b").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
