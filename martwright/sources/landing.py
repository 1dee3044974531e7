"""Landing deliveries into the raw layer.

A delivery is one feed file of one day; all its rows share ``batch_id``,
``source_file`` and ``ingestion_timestamp``. Landing keeps every source field as
text (an empty string becomes NULL), stamps the source system, adds a record
hash for the hashed feeds, and for watermarked feeds keeps only rows newer than
the feed's watermark.

The watermark a delivery is compared with is the greatest ``updated_at``, cut to
the second, among rows landed from earlier deliveries. Because a row that does
not land is never later than the watermark it was compared with, that equals the
greatest second over *all* rows of earlier deliveries (and the stored mark of a
previous run). Landing many deliveries at once therefore needs only one
aggregate per delivery and a running maximum over the (few) deliveries, instead
of one pass per delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import parse
from martwright.sources.feeds import Feed


def with_lineage(df: DataFrame, feed: Feed) -> DataFrame:
    """Source fields as text with '' as NULL, plus the delivery columns and source system."""
    return df.selectExpr(*[f"nullif(`{c}`, '') AS `{c}`" for c in feed.fields],
                         "source_file", f"'{feed.source_system}' AS source_system",
                         "ingestion_timestamp", "batch_id")


def record_hash_sql(columns) -> str:
    """SHA-256 of the record as JSON with keys in sorted order, as a SQL expression.

    Two rows get the same hash exactly when their listed fields are equal, with
    NULL matching only NULL; the order the columns are listed in is irrelevant.
    """
    fields = ", ".join(f"`{c}`" for c in sorted(columns))
    return f"sha2(to_json(struct({fields}), map('ignoreNullFields', 'false')), 256)"


def record_hash(columns) -> Column:
    return F.expr(record_hash_sql(columns))


def with_record_hash(df: DataFrame, feed: Feed) -> DataFrame:
    return df.selectExpr("*", f"{record_hash_sql(feed.fields)} AS record_hash")


def updated_second(c: str = "updated_at") -> Column:
    """``updated_at`` parsed and cut to the whole second; NULL or non-ISO text fails."""
    return parse.to_second(parse.required_timestamp(c, c))


def newer_than(df: DataFrame, mark: dt.datetime | None, column: str = "updated_at") -> DataFrame:
    """Rows whose timestamp, cut to the second, is strictly after the mark (all rows if none)."""
    if mark is None:
        return df
    return df.where(updated_second(column) > F.lit(mark).cast("timestamp_ntz"))


def delivery_marks(deliveries: DataFrame, prior_mark: dt.datetime | None = None, second: Column | None = None) -> DataFrame:
    """One row per delivery: the watermark its rows are compared with and the mark after it.

    ``second`` is a row's timestamp, NULL if it should move no mark; by default every row must have one.
    Columns: batch_id, ingestion_timestamp, delivered_max, watermark, watermark_after.
    The window runs over one row per delivery (one per feed and day), never over rows.
    """
    per_delivery = (deliveries
                    .groupBy("batch_id", "ingestion_timestamp")
                    .agg(F.max(updated_second() if second is None else second).alias("delivered_max")))
    earlier = Window.orderBy("ingestion_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.lit(prior_mark).cast("timestamp_ntz")
    running = F.max("delivered_max").over(earlier)
    marks = per_delivery.withColumn("watermark", F.greatest(prior, running))
    return marks.withColumn("watermark_after", F.greatest(F.col("watermark"), F.col("delivered_max")))


def _split_by_mark(deliveries: DataFrame, feed: Feed, prior_mark):
    lined = with_lineage(deliveries, feed)
    marks = delivery_marks(lined, prior_mark).select("batch_id", "watermark")
    # One row per delivery: the set of deliveries is bounded by the days of the feed.
    joined = lined.join(F.broadcast(marks), "batch_id")
    lands = F.col("watermark").isNull() | (updated_second() > F.col("watermark"))
    return joined, lands


def land(deliveries: DataFrame, feed: Feed, prior_mark: dt.datetime | None = None) -> DataFrame:
    """Landed raw rows of a feed from any number of its deliveries.

    ``prior_mark`` is the feed's stored watermark from earlier runs, if any. Feeds
    without a watermark land every row of every delivery.
    """
    if feed.watermarked:
        joined, lands = _split_by_mark(deliveries, feed, prior_mark)
        df = joined.where(lands).drop("watermark")
    else:
        df = with_lineage(deliveries, feed)
    if feed.hashed:
        df = with_record_hash(df, feed)
    return df.select(*feed.landed_columns)


def unreadable_rows(deliveries: DataFrame, feed: Feed, prior_mark: dt.datetime | None = None) -> DataFrame:
    """Rows without a readable ``updated_at``, fields as delivered, with the mark that their delivery met."""
    readable = parse.readable_timestamp("updated_at")
    second = F.when(readable, parse.to_second(F.col("updated_at").try_cast("timestamp_ntz")))
    marks = delivery_marks(deliveries, prior_mark, second).select("batch_id", "watermark")
    return deliveries.where(~readable).join(F.broadcast(marks), "batch_id").select(  # one row per delivery
        F.lit(feed.source_system).alias("source_system"), "batch_id", "source_file", "ingestion_timestamp",
        F.nullif(F.col(feed.key), F.lit("")).alias("record_id"), "updated_at", "watermark",
        F.to_json(F.struct(*feed.fields), {"ignoreNullFields": "false"}).alias("record_payload"))


def skipped_rows(deliveries: DataFrame, feed: Feed, prior_mark: dt.datetime | None = None) -> DataFrame:
    """Delivered rows a watermarked feed does not land, with the mark they lost against."""
    joined, lands = _split_by_mark(deliveries, feed, prior_mark)
    return (joined.where(~lands)
            .select(F.lit(feed.source_system).alias("source_system"), "batch_id",
                    F.col(feed.key).alias("record_id"), "updated_at", "watermark"))


def delivery_report(deliveries: DataFrame, feed: Feed, prior_mark: dt.datetime | None = None) -> DataFrame:
    """Per delivery: rows delivered, rows landed and the feed's watermark after it."""
    lined = with_lineage(deliveries, feed)
    if feed.watermarked:
        marks = delivery_marks(lined, prior_mark)
        joined = lined.join(F.broadcast(marks.select("batch_id", "watermark")), "batch_id")
        lands = F.col("watermark").isNull() | (updated_second() > F.col("watermark"))
        counts = joined.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_delivered"),
                                                F.count_if(lands).alias("rows_landed"))
        out = counts.join(F.broadcast(marks.select("batch_id", "watermark_after")), "batch_id")
    else:
        out = (lined.groupBy("batch_id")
               .agg(F.count(F.lit(1)).alias("rows_delivered"))
               .withColumn("rows_landed", F.col("rows_delivered"))
               .withColumn("watermark_after", F.lit(None).cast("timestamp_ntz")))
    return out.select(F.lit(feed.source_system).alias("source_system"), "batch_id",
                      F.col("rows_delivered").cast("bigint"), F.col("rows_landed").cast("bigint"),
                      "watermark_after")
