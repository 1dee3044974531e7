"""Keeping the daily sales mart current while deliveries stream in.

After each landed micro-batch the warehouse is built again over everything
landed so far (staging upserted over the previous micro-batch's tables, the
type 2 dimensions evolving) and the daily sales mart is rewritten from sales
facts bound to the current versions. Facts are recomputed rather than upserted,
so an order that later moves to an unknown store, a line that arrives before
its order, or a customer that arrives after their orders all end exactly as in
a single batch build over the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martwright.context import DEFAULT_RUN_DATE, RunContext
from martwright.plans import warehouse as wh
from martwright.plans.store import Record, TableStore
from martwright.sources.feeds import FEEDS
from martwright.streaming.deliveries import DeliveryStream

MART_FEEDS = tuple(FEEDS[n] for n in ("customers", "products", "stores", "orders", "order_items"))
STATE_TABLES = ("customers_clean", "products_clean", "orders_clean", "order_items_clean",
                "dim_store", "dim_customer", "dim_product")


class _Sink(wh.Sink):
    def __init__(self, store: TableStore, tag: str, keep):
        self.store, self.tag, self.keep = store, tag, keep
        self.written: dict[str, str] = {}

    def table(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.keep:
            return df
        path, m = self.store.write(name, self.tag, df)
        self.written[name] = path
        return self.store.read([path], self.store.schema_of(path))


class StreamingDailySales:
    """Streams five feeds from ``sources`` and keeps ``daily_sales`` current below ``root``."""

    def __init__(self, spark: SparkSession, sources: dict[str, str], root: str,
                 run_date: dt.date = DEFAULT_RUN_DATE, files_per_trigger: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_date = run_date
        self.stream = DeliveryStream(spark, sources, root, MART_FEEDS, on_batch=self.refresh,
                                     files_per_trigger=files_per_trigger)

    def refresh(self, epoch: int) -> None:
        store = TableStore(self.spark, self.root)
        tag = f"e{epoch:06d}"
        if store.done("table", "daily_sales", tag):
            return
        raw = {}
        for f in MART_FEEDS:
            recs = [r for r in store.records("delivery", f.table) if r.paths]
            paths = [p for r in recs for p in r.paths]
            raw[f.table] = store.read(paths, recs[0].schemas.get(paths[0])) if recs else None
        if any(v is None for v in raw.values()):
            return
        prior = {n: store.read_record(store.latest(n)) for n in STATE_TABLES if store.latest(n)}
        sink = _Sink(store, tag, set(STATE_TABLES) | {"fact_sales", "daily_sales"})
        ctx = RunContext(self.run_date, batch_id=f"stream_{tag}")
        # Facts are not in the prior state, so they are recomputed in full, never upserted.
        w = wh.Warehouse(self.spark, raw, ctx, prior, sink)
        for name in STATE_TABLES + ("fact_sales", "daily_sales"):
            w[name]
        for name, path in sink.written.items():
            store.commit(Record("table", name, tag, [path]))

    def run(self) -> "StreamingDailySales":
        self.stream.run()
        return self

    def daily_sales(self) -> DataFrame:
        store = TableStore(self.spark, self.root)
        return store.read_record(store.latest("daily_sales")).select(*wh.MART_COLUMNS["daily_sales"])
