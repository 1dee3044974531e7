"""Rows in the order of their ids, each followed by the next one, also across partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def followed(docs: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """``doc_id``, ``text`` and ``guest``, laid out so that every row has its successor right behind it.

    Each partition holds ranges of ids in ascending order. The first row of the next range closes a range as a
    ``guest``; the very first row follows the very last. Ids are whole numbers; NULL ids come last, rows
    that share an id are ordered by their text's hash. Only the limits of the ranges pass through the driver.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text")).withColumn(
        "place", F.coalesce("doc_id", F.lit(2**63 - 1)))
    limits = sorted(set(rows.approxQuantile("place", [k / parts for k in range(1, parts)], 0.1 / parts))) or [0.0]
    ranged = rows.withColumn("part", F.size(F.filter(F.array(*[F.lit(int(min(x, 2.0**62))) for x in limits]), lambda x: x <= F.col("place"))))
    firsts = ranged.groupBy("part").agg(F.min("place").alias("place")).orderBy("part").collect()
    before = [(first["place"], firsts[k - 1]["part"]) for k, first in enumerate(firsts)]
    closing = F.broadcast(spark.createDataFrame(before, "place long, closes int"))  # one row for each range
    placed = ranged.join(closing, "place", "left").select("doc_id", "text", "place", F.explode(F.array_compact(F.array(
        F.struct("part", F.lit(False).alias("guest")),
        F.when(F.col("closes").isNotNull(), F.struct(F.col("closes").alias("part"), F.lit(True).alias("guest")))))).alias("to"))
    return placed.select("doc_id", "text", "place", "to.*").repartition(parts, "part").sortWithinPartitions(
        "part", "guest", "place", F.xxhash64("text")).select("doc_id", "text", "guest")
