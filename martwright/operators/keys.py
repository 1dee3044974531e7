"""Surrogate keys that are unique, stable, and grow with the day of creation.

New rows are spread over hash buckets of their business key; each bucket is
numbered on its own (one task per bucket, never one task for all rows), and a
bucket's offset is the running total of the bucket sizes before it. The offsets
come from one small aggregate of (day, bucket) counts. Keys of a day start above
every key of earlier days, and existing keys are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_BUCKETS = 256


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as the cluster shuffles into (at least 256), so numbering a large first load spreads over every task.

    Keys once given never change, so a different bucket count in a later run is harmless.
    """
    return max(MIN_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def keys_with_gaps(rows: DataFrame, key_col: str, base: int) -> DataFrame:
    """Adds ``key_col``: unique numbers above ``base`` that needn't be dense.

    Every task numbers the rows it has in a range of its own, so no row is moved or sorted for its key. The keys hold
    once the rows are written; working ``rows`` out again may number them differently.
    """
    return rows.withColumn(key_col, F.lit(base + 1).cast("bigint") + F.monotonically_increasing_id())


def assign_keys(new_rows: DataFrame, key_col: str, order_by, base: Column | int = 0,
                day: str | None = None, buckets: int | None = None) -> DataFrame:
    """Adds ``key_col`` to ``new_rows``: base + running position.

    ``order_by`` lists the business-key columns that fix the order within a
    bucket. With ``day``, rows of a later day get larger keys than rows of an
    earlier day. ``base`` is the largest key already given (0 when none).
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    buckets = buckets or bucket_count(new_rows.sparkSession)
    day_col = F.col(day) if day else F.lit(0)
    b = F.pmod(F.xxhash64(*[F.col(c) for c in order_by]), F.lit(buckets)).cast("int")
    rows = new_rows.withColumn("_day", day_col).withColumn("_bucket", b)
    sizes = rows.groupBy("_day", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most days x buckets rows: small enough to number in one window and broadcast.
    before = Window.orderBy("_day", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_day", "_bucket",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_day", "_bucket").orderBy(*order_by)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (rows.join(F.broadcast(offsets), ["_day", "_bucket"])
            .withColumn(key_col, (base_col + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_day", "_bucket", "_offset"))


def largest_key(df: DataFrame | None, key_col: str) -> int:
    """The largest key already given in ``df`` (0 for none); one number reaches the driver.

    Callers that wrote ``df`` themselves pass the value they observed instead.
    """
    if df is None:
        return 0
    v = df.agg(F.max(key_col)).first()[0]
    return int(v) if v is not None else 0
