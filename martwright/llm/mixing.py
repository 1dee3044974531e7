"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual
finish time is the number of words its source has sent once it is through,
divided by the source's weight; the mix is all queues merged by that time and cut
where the total budget is spent. Sources that run out start again, up to a set
number of passes, and what they then cannot use goes to the others by weight.

Running totals are taken per (source, shard) first and then over the shards'
sums, so a source with most of the documents never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _queue_lengths(queued: DataFrame, weights: tuple[int, ...], passes: int) -> DataFrame:
    """One row per (queue, shard): words ahead of the shard, and its source's size, weight and target.

    The budget is the sum of all sizes. A source stops at time ``passes * size / weight``;
    the budget is spent at the one time at which all sources together have sent it.
    """
    shards = queued.groupBy("queue", "shard").agg(F.first("source").alias("source"), F.sum("size").alias("in_shard"))
    sources = shards.groupBy("queue").agg(F.first("source").alias("source"), F.sum("in_shard").alias("source_size"))
    ranked = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (
            (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("stops_at", F.lit(passes) * F.col("source_size") / F.col("weight"))
    sooner = Window.orderBy("stops_at", "queue").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.lit(passes) * F.coalesce(F.sum("source_size").over(sooner), F.lit(0))
    still = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(sooner), F.lit(0))
    spent = ranked.withColumn("spent_at", left / still)
    end = F.min_by(F.when(F.col("spent_at") <= F.col("stops_at"), F.col("spent_at")),
                   F.when(F.col("spent_at") <= F.col("stops_at"), F.col("stops_at"))).over(everyone)
    targets = spent.select(
        "queue", "source_size", "weight",
        F.least(end * F.col("weight"), (F.lit(passes) * F.col("source_size")).cast("double")).alias("target"))
    ahead = Window.partitionBy("queue").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select(
        "queue", "shard", F.coalesce(F.sum("in_shard").over(ahead), F.lit(0)).alias("ahead")).join(targets, "queue")


def mix_sources(docs: DataFrame, source: Column, size: Column, shuffle_by: list[Column], *,
                weights: tuple[int, ...] = (1, 2, 3), passes: int = 3, shards: int = 2048) -> DataFrame:
    """How often the mix takes each document, and when.

    Returns one row per row of ``docs``: ``row`` (all its columns as a struct, so none can
    clash), ``size``, ``source_size``, ``target``, ``copies`` (0 to ``passes``), ``taken``
    (``copies * size``), ``finish_time`` (its virtual finish time in the first pass) and ``finish_times`` (those of
    the copies taken).

    Sources in code point order, NULL last, get ``weights`` in turn. Documents stay whole: the
    one on which a source's share ends is taken if at least half of it fits. A document of
    size 0 takes nothing from the budget. ``shuffle_by`` decides the shuffle; rows that agree in it
    are interchangeable. ``shards`` is the number of parts a source's running total is split into.
    """
    hashed = F.xxhash64(F.lit("shuffle"), *shuffle_by)
    queued = docs.select(
        F.struct("*").alias("row"), source.alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        hashed.alias("place")).withColumns({
            "queue": F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("none")),
            "shard": F.pmod(F.col("place"), F.lit(shards))})
    sent = Window.partitionBy("queue", "shard").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = queued.join(_queue_lengths(queued.drop("row"), weights, passes), ["queue", "shard"]).withColumn(
        "through", F.col("ahead") + F.sum("size").over(sent))
    fits = [F.when(F.lit(k) * F.col("source_size") + F.col("through") - F.col("size") / 2 <= F.col("target"),
                   (F.lit(k) * F.col("source_size") + F.col("through")) / F.col("weight")) for k in range(passes)]
    return placed.withColumn("finish_times", F.array_compact(F.array(*fits))).select(
        "row", "size", "source_size", "target", F.size("finish_times").alias("copies"),
        (F.size("finish_times") * F.col("size")).alias("taken"),
        (F.col("through") / F.col("weight")).alias("finish_time"), "finish_times")


def mixed_rows(mix: DataFrame) -> DataFrame:
    """The mix itself: every row of ``mix_sources`` as often as it is taken, sorted by virtual finish time."""
    return mix.select("row", F.explode("finish_times").alias("at")).orderBy("at").select("row.*")
