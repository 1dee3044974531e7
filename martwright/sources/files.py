"""Readers for delivered feed files and for delivery tables.

Delivered files are read with every listed field as text: CSV by header name
(so column order in the file does not matter) and JSON either as one array of
objects or as JSON Lines. Fields missing from a file come back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.sources.feeds import Feed


def _text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _is_array(spark: SparkSession, path: str) -> bool:
    """Whether a JSON file begins with an array; only its first character reaches the driver."""
    begins = spark.read.text(path).select(F.substring(F.ltrim("value"), 1, 1).alias("sign")).where("sign <> ''").first()
    return begins is not None and begins["sign"] == "["


def read_json(spark: SparkSession, path: str, columns, multiline: bool | None = None) -> DataFrame:
    """Reads a JSON array of objects or JSON Lines, whichever the file holds unless ``multiline`` says.

    A file that breaks off or isn't JSON fails the job.
    """
    if multiline is None:
        multiline = _is_array(spark, path)
    return (spark.read
            .schema(_text_schema(columns))
            .option("mode", "FAILFAST")
            .option("multiLine", multiline)
            .option("primitivesAsString", True)
            .json(path)
            .select(*columns))


def read_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Reads a UTF-8 CSV with a header row, binding fields by header name.

    Doubled quotes inside quoted cells are unescaped; cells may hold newlines. A row with too few or too many
    cells, as where a file breaks off, fails the job.
    """
    df = (spark.read
          .option("header", True)
          .option("escape", '"')
          .option("multiLine", True)
          .option("inferSchema", False)
          .option("mode", "FAILFAST")
          .option("columnPruning", False)
          .csv(path))
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                       for c in columns])


def read_delivered_file(spark: SparkSession, feed: Feed, path: str, batch_id: str,
                        ingestion_ts) -> DataFrame:
    """One delivered file as a delivery: its fields plus the three delivery columns."""
    body = (read_json(spark, path, feed.fields) if feed.file_format == "json"
            else read_csv(spark, path, feed.fields))
    return body.select(
        *feed.fields,
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
        F.lit(ingestion_ts).cast("timestamp_ntz").alias("ingestion_timestamp"),
        F.lit(batch_id).alias("batch_id"))


def read_deliveries(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """All deliveries of a feed as one table (fields plus delivery columns)."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{feed.table}.parquet")
    return df.select(*feed.fields, "source_file", "ingestion_timestamp", "batch_id")
