"""Streaming landing lands each delivery exactly once across restarts."""

import datetime as dt

from pyspark.sql import functions as F

from martwright.session import fresh_folder
from martwright.sources import landing
from martwright.sources.feeds import CUSTOMERS
from martwright.streaming.deliveries import DeliveryStream


def test_restart_lands_every_delivery_once(spark, tiny):
    src = spark.read.parquet(f"{tiny}/raw_customers.parquet")
    batches = [r[0] for r in src.select("batch_id", "ingestion_timestamp").distinct()
               .orderBy("ingestion_timestamp").collect()]
    folder = fresh_folder(spark, "test-stream-src")
    # Deliveries arrive as one file each; the first half arrive before the stop.
    half = len(batches) // 2
    for b in batches[:half]:
        src.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{folder}/{b.replace(':', '')}")
    root = fresh_folder(spark, "test-stream")
    sources = {CUSTOMERS.table: f"{folder}/*"}
    DeliveryStream(spark, sources, root, (CUSTOMERS,), files_per_trigger=3).run()
    for b in batches[half:]:
        src.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{folder}/{b.replace(':', '')}")
    s = DeliveryStream(spark, sources, root, (CUSTOMERS,), files_per_trigger=3).run()
    # Replaying an already landed micro-batch lands nothing.
    everything = spark.read.parquet(f"{folder}/*")
    s.land_batch(everything.select(F.lit("customers").alias("feed"),
                                   F.to_json(F.struct(*CUSTOMERS.fields), {"ignoreNullFields": "false"}).alias("payload"),
                                   "source_file", "ingestion_timestamp", "batch_id"), 999999)
    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    got = sorted((tuple(r) for r in s.landed(CUSTOMERS).collect()), key=key)
    want = sorted((tuple(r) for r in landing.land(src, CUSTOMERS).collect()), key=key)
    assert got == want
    total = s.totals().collect()[0]
    assert total["watermark"] == landing.delivery_report(src, CUSTOMERS).agg(F.max("watermark_after")).first()[0]
    assert isinstance(total["watermark"], dt.datetime)


def test_streaming_mart_ends_as_the_batch_build(spark, tiny):
    from martwright.plans import queries
    from martwright.streaming.daily_sales import MART_FEEDS, StreamingDailySales
    folder = fresh_folder(spark, "test-stream-mart-src")
    waves = {}
    for f in MART_FEEDS:
        src = spark.read.parquet(f"{tiny}/{f.table}.parquet")
        days = sorted(r[0] for r in src.select(F.to_date("ingestion_timestamp")).distinct().collect())
        waves[f.table] = (src, days[len(days) // 2] if len(days) > 1 else days[0])
    root = fresh_folder(spark, "test-stream-mart")
    sources = {t: f"{folder}/{t}/*" for t in waves}
    for first in (True, False):
        for t, (src, cut) in waves.items():
            part = src.where(F.to_date("ingestion_timestamp") < cut) if first else \
                src.where(F.to_date("ingestion_timestamp") >= cut)
            part.write.parquet(f"{folder}/{t}/{'a' if first else 'b'}")
        mart = StreamingDailySales(spark, sources, root).run().daily_sales()
    batch = queries.daily_sales(spark, tiny)

    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    assert sorted(map(tuple, mart.collect()), key=key) == sorted(map(tuple, batch.collect()), key=key)


def test_a_delivery_in_two_files_lands_whole(spark):
    """Made-up customers; the second file holds a row that is older than the first file's latest."""
    folder, root = fresh_folder(spark, "test-two-files-src"), fresh_folder(spark, "test-two-files")
    at = dt.datetime(2026, 5, 2, 3)

    def arrive(name, batch, hour, *rows):
        fields = [(i, *["x"] * (len(CUSTOMERS.fields) - 2), t, name, at + dt.timedelta(hours=hour), batch) for i, t in rows]
        spark.createDataFrame(fields, ", ".join(f"{c} string" for c in (*CUSTOMERS.fields, "source_file")) + ", ingestion_timestamp timestamp_ntz, "
                              "batch_id string").coalesce(1).write.parquet(f"{folder}/{name}")
        return DeliveryStream(spark, {CUSTOMERS.table: f"{folder}/*"}, root, (CUSTOMERS,)).run()

    arrive("a", "b1", 0, ("C1", "2026-05-01T10:00:00"))
    arrive("b", "b2", 1, ("C2", "2026-05-02T12:00:00"))
    s = arrive("c", "b2", 1, ("C3", "2026-05-02T11:00:00"), ("C4", "2026-05-01T09:00:00"))
    assert sorted(r["customer_id"] for r in s.landed(CUSTOMERS).collect()) == ["C1", "C2", "C3"]
    assert s.totals().first()["watermark"] == dt.datetime(2026, 5, 2, 12)
