"""Landing feed deliveries as streams, exactly once across restarts.

All feeds are read as file streams and projected to one envelope (feed name,
the source fields as a JSON object, and the delivery columns), so one streaming
query with one checkpoint carries every feed. Each micro-batch is landed with
``foreachBatch`` into the warehouse store: per feed, deliveries already landed
are skipped (a replayed micro-batch lands nothing twice), the rest land behind
the feed's stored watermark exactly as the batch ingest lands them, and a commit
record per feed and micro-batch makes the landing durable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.plans.store import Record, TableStore
from martwright.sources import landing
from martwright.sources.feeds import ALL_FEEDS, Feed

ENVELOPE = ("feed", "payload", "source_file", "ingestion_timestamp", "batch_id")


def delivery_schema(feed: Feed) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in feed.fields]
    return T.StructType(fields + [T.StructField("source_file", T.StringType()),
                                  T.StructField("ingestion_timestamp", T.TimestampNTZType()),
                                  T.StructField("batch_id", T.StringType())])


def envelope(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select(F.lit(feed.name).alias("feed"),
                     F.to_json(F.struct(*feed.fields), {"ignoreNullFields": "false"}).alias("payload"),
                     "source_file", "ingestion_timestamp", "batch_id")


def unpack(env: DataFrame, feed: Feed) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in feed.fields])
    return (env.where(F.col("feed") == feed.name)
            .select(F.from_json("payload", schema).alias("p"), "source_file", "ingestion_timestamp", "batch_id")
            .select(*[F.col(f"p.{c}").alias(c) for c in feed.fields], "source_file", "ingestion_timestamp",
                    "batch_id"))


class DeliveryStream:
    """Streams the delivery files of ``feeds`` found at ``sources`` into the store at ``root``.

    ``sources`` maps each feed's raw table name to a file or folder of delivery
    files. ``on_batch`` is called after each landed micro-batch (to refresh marts).
    """

    def __init__(self, spark: SparkSession, sources: dict[str, str], root: str, feeds=ALL_FEEDS,
                 on_batch=None, files_per_trigger: int | None = None):
        self.spark = spark
        self.sources = sources
        self.root = root.rstrip("/")
        self.feeds = tuple(feeds)
        self.on_batch = on_batch
        self.files_per_trigger = files_per_trigger

    def _stream(self) -> DataFrame:
        out = None
        for f in self.feeds:
            reader = self.spark.readStream.schema(delivery_schema(f))
            if self.files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
            env = envelope(reader.parquet(self.sources[f.table]), f)
            out = env if out is None else out.unionByName(env)
        return out

    def land_batch(self, batch: DataFrame, epoch: int) -> None:
        store = TableStore(self.spark, self.root)  # re-read: the log is the only state
        batch = batch.persist()
        try:
            for f in self.feeds:
                before = store.records("delivery", f.table)
                files, met = sorted({name for r in before for name in r.files}), {b: m for r in before for b, m in r.met_by.items()}
                rows = unpack(batch, f)
                if files:
                    rows = rows.where(~F.col("source_file").isin(files))
                found = rows.groupBy("batch_id", "source_file").agg(F.count(F.lit(1)).alias("n")).collect()
                prior = max((r.mark for r in before if r.mark), default=None)
                # A later file of a delivery meets the watermark that its first file met.
                begun = sorted({r["batch_id"] for r in found} & set(met))
                for batches, mark in [(sorted({r["batch_id"] for r in found} - set(met)), prior), *(([b], met[b]) for b in begun)]:
                    if batches:
                        self._land(store, f, rows.where(F.col("batch_id").isin(batches)), [r for r in found if r["batch_id"] in batches], mark, epoch)
        finally:
            batch.unpersist()
        if self.on_batch is not None:
            self.on_batch(epoch)

    def _land(self, store: TableStore, f: Feed, rows: DataFrame, found: list, prior: str | None, epoch: int) -> None:
        """Lands the new files of some deliveries behind the watermark ``prior``, and notes what each delivery met."""
        mark, extra = dt.datetime.fromisoformat(prior) if prior else None, []
        met = {r["batch_id"]: prior for r in found}
        if f.watermarked:
            extra = [F.max(landing.updated_second()).alias("m")]
            if len(met) > 1:
                marks = landing.delivery_marks(landing.with_lineage(rows, f), mark).select("batch_id", "watermark").collect()
                met = {r["batch_id"]: r["watermark"].isoformat() if r["watermark"] else None for r in marks}
        tag = f"e{epoch:06d}"
        path, m = store.write(f.table, tag, landing.land(rows, f, mark), *extra)
        mark = max([x for x in (mark, m.get("m")) if x is not None], default=None)
        store.commit(Record("delivery", f.table, tag, [path], rows=m["rows"], delivered=sum(r["n"] for r in found), batches=sorted(met),
                            files=sorted({r["source_file"] for r in found}), met_by=met, mark=mark.isoformat() if mark else None))

    def run(self) -> "DeliveryStream":
        """Processes every delivery available now, then stops; a rerun resumes from the checkpoint."""
        q = (self._stream().writeStream
             .foreachBatch(self.land_batch)
             .option("checkpointLocation", f"{self.root}/_stream")
             .trigger(availableNow=True)
             .start())
        q.awaitTermination()
        return self

    def totals(self) -> DataFrame:
        """Per source system: rows landed in total and the final watermark."""
        store = TableStore(self.spark, self.root)
        rows = []
        for f in self.feeds:
            recs = store.records("delivery", f.table)
            marks = [r.mark for r in recs if r.mark]
            rows.append((f.source_system, sum(r.rows for r in recs),
                         dt.datetime.fromisoformat(max(marks)) if (f.watermarked and marks) else None))
        return self.spark.createDataFrame(rows, "source_system string, rows_landed bigint, watermark timestamp_ntz")

    def landed(self, feed: Feed) -> DataFrame | None:
        store = TableStore(self.spark, self.root)
        recs = [r for r in store.records("delivery", feed.table) if r.paths]
        paths = [p for r in recs for p in r.paths]
        return store.read(paths, recs[0].schemas.get(paths[0])) if recs else None
