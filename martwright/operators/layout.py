"""Physical layout of the sales fact: one partition folder per order year.

Rows are range-partitioned over (year, id, date_key) and sorted the same way
inside each task, the id being the store's, customer's or product's. Every file
of a year then holds a narrow band of ids and dates: a read of one id or a date
range skips most row groups by their min/max statistics, and a year filter prunes
whole folders. Range partitioning spreads a year or an id with a large share of
rows over many tasks; the line id splits even a single day of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import year_of_key


def write_by_year(sales: DataFrame, path: str, partitions: int, order: str = "store_id") -> None:
    """Writes the fact to ``path`` partitioned by year, ordered by ``order`` then date."""
    (sales.withColumn("year", year_of_key(F.col("date_key")))
     .repartitionByRange(partitions, "year", order, "date_key", "order_item_id")
     .sortWithinPartitions("year", order, "date_key")
     .write.partitionBy("year").parquet(path))


def read_by_year(spark, path: str, years=None) -> DataFrame:
    """Reads the yearly layout; ``years`` prunes partition folders."""
    df = spark.read.parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    return df
