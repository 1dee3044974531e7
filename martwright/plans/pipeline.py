"""The daily pipeline: land, build and refresh once per delivery day, resumable.

For each delivery day in order the pipeline lands that day's deliveries of all
seven feeds, builds the warehouse over everything landed so far with the day as
run date (keeping staging, dimension and fact state from the day before), then
refreshes the marts and appends a run record. Every table write is committed
through the store's log, so the pipeline can be stopped anywhere and started
again on the same folder: it skips committed steps, reuses this day's committed
tables, and reaches exactly the state of an uninterrupted run.

Deliveries are known by their batch id. One that comes for a day that has already
run lands with the next day that runs, or else in a further run of the last day.

Steps without a dependency between them run as concurrent Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.context import RunContext
from martwright.functions import parse
from martwright.plans import warehouse as wh
from martwright.plans.changes import CHANGES, DailyChanges
from martwright.plans.store import HASH, Record, TableStore, files
from martwright.session import without_compiling
from martwright.sources import landing
from martwright.sources.feeds import ALL_FEEDS, CUSTOMERS, Feed
from martwright.sources.files import read_deliveries, read_delivered_file

# Tables that depend on landed feeds alone; without a new delivery of these, a run keeps the last version.
FEEDS_OF = {"dim_date": (), "dim_sales_channel": (), "dim_order_status": (), "dim_store": ("raw_stores",),
            "fact_sales_target": ("raw_stores", "raw_sales_targets")}
# Build steps in dependency levels; the steps of one level run concurrently.
BUILD_LEVELS = (
    ("customers_clean", "products_clean", "dim_date", "dim_sales_channel", "dim_order_status", "dim_store"),
    ("orders_clean", "dim_customer", "dim_product", "fact_sales_target"),
    ("order_items_clean",),
    ("returns_clean", "fact_sales"),
    ("fact_returns", "rejected_records"),
)
KEPT_TABLES = wh.STAGING_TABLES + wh.DIMENSION_TABLES + wh.FACT_TABLES + wh.MART_TABLES + CHANGES

#: Days that a catch-up builds side by side, and how many delivered rows still count as few.
DAYS_AT_ONCE = 3
FEW_ROWS = 500_000


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt the pipeline (used to test restarts)."""


def _parallel(fns):
    with ThreadPoolExecutor(max_workers=max(1, len(fns))) as pool:
        for f in [pool.submit(fn) for fn in fns]:
            f.result()


class EarlierTables(Mapping):
    """The tables that a run finds: stored ones, or those of a ``previous`` day that is still being built."""

    def __init__(self, store: TableStore, day: str, previous: wh.Warehouse | None):
        self.store, self.day, self.previous = store, day, previous
        self._own: dict[str, DataFrame] = {}  # read, or added by this run
        building = set() if previous is None else {*wh.BUILD_TABLES, *(CHANGES if isinstance(previous, DailyChanges) else ())}
        self._names = building | {r.name for r in store.records("table") if r.day < day}

    def record(self, name: str) -> Record | None:
        """The last version's record, once it exists."""
        if self.previous is not None and name in (*KEPT_TABLES, "rejected_records"):
            self.previous[name]
        return self.store.latest(name, before=self.day)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._own:
            rec = self.record(name)
            self._own[name] = self.store.appended(name, before=self.day) if name == "rejected_records" else self.store.read_record(rec)
        return self._own[name]

    def __setitem__(self, name: str, table: DataFrame) -> None:
        self._own[name] = table
        self._names.add(name)

    def __contains__(self, name) -> bool:
        return name in self._names

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def release(self) -> None:
        """Lets go of the day before, which is complete."""
        self.previous = None


class KeyBases(Mapping):
    """The largest surrogate key of each earlier table."""

    def __init__(self, prior: EarlierTables):
        self.prior = prior

    def __getitem__(self, name: str) -> int:
        if name not in self.prior or (rec := self.prior.record(name)) is None or rec.max_key is None:
            raise KeyError(name)
        return rec.max_key

    def __iter__(self):
        return iter(n for n in wh.KEY_COLUMNS if n in self.prior)

    def __len__(self) -> int:
        return len(list(iter(self)))


class StoreSink(wh.Sink):
    """Writes each table of one run day into the store and commits it."""

    def __init__(self, pipeline: "DailyPipeline", day: str):
        self.p = pipeline
        self.day = day

    def _failed(self, name: str, started: str, err: Exception) -> None:
        self.p.store.commit(Record("table", name, self.day, status="FAILED", error=str(err),
                                   started_at=started))

    def table(self, name: str, df: DataFrame) -> DataFrame:
        started = dt.datetime.now().isoformat()
        try:
            return self._table(name, df, started)
        except StopRequested:
            raise
        except Exception as err:
            self._failed(name, started, err)
            raise

    def _table(self, name: str, df: DataFrame, started: str) -> DataFrame:
        key = wh.KEY_COLUMNS.get(name)
        extra = [F.max(key).alias("max_key")] if key else []
        if name == "rejected_records":
            extra = [F.count_if(F.col("source_table") == t).alias(t) for t in wh.SOURCE_TABLES.values()]
        path, m = self.p.store.write(name, self.day, df, *extra)
        mk = m.get("max_key")
        by = {t: int(m[t]) for t in wh.SOURCE_TABLES.values() if t in m}
        rec = self.p.commit(Record("table", name, self.day, [path], rows=m["rows"], started_at=started,
                                   max_key=int(mk) if mk is not None else (0 if key else None),
                                   rejected_by=by))
        return self.p.store.read_record(rec)


class DailyPipeline:
    """Daily runs over the delivery tables in ``data_dir``, with state below ``root``.

    ``source`` gives a feed's deliveries if they don't lie in such a table. With ``quarantine``, rows without a
    readable ``updated_at`` are set aside instead of failing the landing. A run works on what its deliveries change; with
    ``rescan`` it stages all landed rows and binds all facts again, with the same result.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str, stop_hook=None, eager: bool = True, *,
                 feeds: tuple[Feed, ...] = ALL_FEEDS, source: Callable[[Feed], DataFrame] | None = None,
                 quarantine: bool = False, rescan: bool = False):
        self.spark = spark
        self.eager = eager  # start each step when its inputs exist, instead of level by level
        self.data_dir = data_dir
        self.store = TableStore(spark, root)
        self.stop_hook = stop_hook  # called with each record before it is committed
        self.feeds = feeds
        self.deliveries = source or (lambda feed: read_deliveries(spark, data_dir, feed))
        self.quarantine = quarantine
        self.rescan = rescan
        self._schedule = None
        self._scheduling = threading.Lock()  # feeds land side by side, and one of them asks first

    # -- log
    def commit(self, rec: Record) -> Record:
        if self.stop_hook is not None:
            self.stop_hook(rec)
        return self.store.commit(rec)

    # -- deliveries
    def schedule(self) -> dict[str, dict[str, list[tuple[str, int]]]]:
        """Per feed table and day: the deliveries (batch id, rows), from one small aggregate per feed."""
        with self._scheduling:
            if self._schedule is None:
                out: dict[str, dict] = {}
                for f in self.feeds:
                    rows = (self.deliveries(f)
                            .groupBy(F.to_date("ingestion_timestamp").alias("day"), "batch_id", "ingestion_timestamp")
                            .count().orderBy("ingestion_timestamp").collect())
                    per_day: dict[str, list] = {}
                    for r in rows:
                        per_day.setdefault(r["day"].isoformat(), []).append((r["batch_id"], int(r["count"])))
                    out[f.table] = per_day
                self._schedule = out
        return self._schedule

    def days(self) -> list[str]:
        return sorted({d for per_day in self.schedule().values() for d in per_day})

    def _mark(self, feed: Feed) -> dt.datetime | None:
        return max((dt.datetime.fromisoformat(r.mark) for r in self.store.records("delivery", feed.table) if r.mark), default=None)

    def due(self, feed: Feed, through: str) -> list[tuple[str, str, int]]:
        """(day, batch id, rows) of every delivery that came by the day ``through`` and hasn't landed."""
        landed = {b for r in self.store.records("delivery", feed.table) for b in r.batches}
        return [(day, batch, rows) for day, arrived in sorted(self.schedule()[feed.table].items()) if day <= through
                for batch, rows in arrived if batch not in landed]

    def land_feed(self, feed: Feed, through: str, run_day: str = "") -> None:
        """Lands all deliveries that are due, in one job.

        Rows are written and committed by the day on which they came, or by ``run_day`` if that is later. Every
        delivery meets the watermark that the ones before it left.
        """
        due = self.due(feed, through)
        if not due:
            return
        started = dt.datetime.now().isoformat()
        first, last = due[0][0], due[-1][0]
        batches = [batch for _, batch, _ in due]
        low = dt.datetime.fromisoformat(first)
        high = dt.datetime.fromisoformat(last) + dt.timedelta(days=1)
        rows = self.deliveries(feed).where(
            (F.col("ingestion_timestamp") >= F.lit(low).cast("timestamp_ntz"))
            & (F.col("ingestion_timestamp") < F.lit(high).cast("timestamp_ntz")) & F.col("batch_id").isin(batches))
        prior, parts = self._mark(feed), {}
        if self.quarantine and feed.watermarked:
            parts = self._write_by_day(f"{feed.table}_quarantine", landing.unreadable_rows(rows, feed, prior), first, last, run_day)
            rows = rows.where(parse.readable_timestamp("updated_at"))
        landed = self._write_by_day(feed.table, landing.land(rows, feed, prior), first, last, run_day)
        marks = {}
        if feed.watermarked:
            marks = {r["batch_id"]: r["watermark_after"] for r in landing.delivery_marks(landing.with_lineage(rows, feed), prior).collect()}
        for day in sorted({max(d, run_day) for d, _, _ in due}):
            of_day = [(batch, n) for d, batch, n in due if max(d, run_day) == day]
            path, rows_of = landed.get(day, (None, {}))
            mark, by_batch = self._mark(feed), {}
            for batch, n in of_day:
                mark = max((m for m in (mark, marks.get(batch)) if m), default=None)
                by_batch[batch] = [n, rows_of.get(batch, 0), mark.isoformat() if mark else None]
            self.commit(Record("delivery", feed.table, day, [path] if path else [], rows=sum(rows_of.values()),
                               delivered=sum(n for _, n in of_day), batches=[b for b, _ in of_day], by_batch=by_batch,
                               mark=mark.isoformat() if mark else None, started_at=started,
                               parts={"quarantine": parts[day][0]} if day in parts else {}))

    def _write_by_day(self, name: str, rows: DataFrame, first: str, last: str, run_day: str) -> dict[str, tuple[str, dict[str, int]]]:
        """Writes rows by landing day; the folder of each day that has any, and its rows per delivery.

        Record hashes follow from the stored fields, so they take no room.
        """
        path, rows = self.store.new_path(name, f"{first}_{last}"), rows.drop(HASH)
        if (only := max(first, run_day)) == max(last, run_day):  # all rows land on one day, so none has to move or be sorted
            files(rows).parquet(f"{path}/landing_day={only}")
            return self._landed_by_day(path, rows.schema)
        day = F.greatest(F.date_format("ingestion_timestamp", "yyyy-MM-dd"), F.lit(run_day))
        # Without the hint every task writes a file for every day; large days are still split.
        by_day = rows.withColumn("landing_day", day).hint("rebalance", F.col("landing_day"))
        files(by_day).partitionBy("landing_day").parquet(path)
        return self._landed_by_day(path, rows.schema)

    def _landed_by_day(self, path: str, schema: T.StructType) -> dict[str, tuple[str, dict[str, int]]]:
        written = self.spark.read.schema(T.StructType([*schema, T.StructField("landing_day", T.StringType())])).parquet(path)
        found: dict[str, tuple[str, dict[str, int]]] = {}
        for r in written.groupBy("landing_day", "batch_id").count().collect():
            if r["landing_day"] not in found:
                part = f"{path}/landing_day={r['landing_day']}"
                self.store.describe(part, schema)
                found[r["landing_day"]] = (part, {})
            found[r["landing_day"]][1][r["batch_id"]] = int(r["count"])
        return found

    def land_file(self, feed: Feed, path: str, batch_id: str, ingestion_ts: dt.datetime) -> Record | None:
        """Lands one delivered file (JSON array for customers and orders, CSV otherwise).

        A file that has already landed is skipped. Another lands behind the feed's stored watermark, or behind the one
        that the first file of its delivery met, and is committed with the mark after it.
        """
        name = path.rstrip("/").rsplit("/", 1)[-1]
        before = [r for r in self.store.records("delivery", feed.table) if batch_id in r.batches]
        if any(name in r.files for r in before):
            return None
        day = ingestion_ts.date().isoformat()
        started = dt.datetime.now().isoformat()
        rows = read_delivered_file(self.spark, feed, path, batch_id, ingestion_ts)
        stored = self._mark(feed)
        met = before[0].met if before else stored.isoformat() if stored else None
        landed = landing.land(rows, feed, dt.datetime.fromisoformat(met) if met else None)
        extra = [F.max(landing.updated_second()).alias("m")] if feed.watermarked else []
        out, m = self.store.write(feed.table, day, landed.drop(HASH), *extra)
        mark = max([x for x in (stored, m.get("m")) if x is not None], default=None) if feed.watermarked else None
        return self.commit(Record("delivery", feed.table, day, [out], rows=m["rows"], batches=[batch_id], files=[name], met=met,
                                  mark=mark.isoformat() if mark else None, started_at=started))

    def catch_up(self, through: str, run_day: str = "") -> None:
        """Lands everything that came by the day ``through`` and hasn't landed yet, each feed in one job."""
        _parallel([lambda f=f: self.land_feed(f, through, run_day) for f in self.feeds])

    def ingest(self) -> "DailyPipeline":
        """Lands every delivery that hasn't landed yet, with a run record for each delivery day; builds nothing."""
        started = dt.datetime.now().isoformat()
        if days := self.days():
            self.catch_up(days[-1])
        for day in sorted({r.day for r in self.store.records("delivery")}):
            logged = self.store.done("run", "ingest", day)
            new = [r for r in self.store.records("delivery", day=day) if logged is None or r.seq > logged.seq]
            if new:
                landed = sum(r.rows for r in new)
                self.commit(Record("run", "ingest", day, rows=landed, delivered=landed, started_at=started, batches=[f"ingest_{day}"]))
        return self

    def quarantined(self) -> DataFrame:
        """Every row set aside so far."""
        found = [r for f in self.feeds for r in self.store.records("delivery", f.table) if "quarantine" in r.parts]
        if not found:
            return landing.unreadable_rows(self.deliveries(CUSTOMERS), CUSTOMERS).limit(0)
        return self.store.read([r.parts["quarantine"] for r in found], found[0].schemas[found[0].parts["quarantine"]])

    # -- build and refresh
    def raw_tables(self, through: str, only: bool = False) -> dict[str, DataFrame]:
        """Landed raw rows of every feed through day ``through`` (or of that day alone)."""
        out = {}
        for f in ALL_FEEDS:
            recs = [r for r in self.store.records("delivery", f.table)
                    if (r.day == through if only else r.day <= through) and r.paths]
            paths = [p for r in recs for p in r.paths]
            if recs:
                rows = self.store.read(paths, recs[0].schemas.get(recs[0].paths[0]), without=(HASH,))
                out[f.table] = landing.with_record_hash(rows, f) if f.hashed else rows
            else:
                out[f.table] = None if only else self.spark.createDataFrame([], ", ".join(
                    f"{c} {'timestamp_ntz' if c == 'ingestion_timestamp' else 'string'}" for c in f.landed_columns))
        return out

    def warehouse(self, day: str, previous: wh.Warehouse | None = None) -> wh.Warehouse:
        """The warehouse of ``day``: the last run's tables as prior, today's committed ones as seed.

        ``previous`` is the day before if it is still being built; its tables are then awaited one by one.
        """
        seed = {name: self.store.read_record(rec) for name in (*KEPT_TABLES, "rejected_records") if (rec := self.store.latest(name, on=day))}
        prior = EarlierTables(self.store, day, previous)
        landed_today = {r.name for r in self.store.records("delivery", day=day)}
        unchanged = {name for name, feeds in FEEDS_OF.items() if name in prior and not landed_today & set(feeds)}
        ctx = RunContext(run_date=dt.date.fromisoformat(day[:10]), batch_id=f"run_{day}")
        args = (self.spark, self.raw_tables(day), ctx, prior, StoreSink(self, day), seed, KeyBases(prior))
        if self.rescan or not all(name in prior for name in wh.BUILD_TABLES if name != "rejected_records"):
            return wh.Warehouse(*args, self.raw_tables(day, only=True) if prior else None, unchanged)
        earlier = previous.day if previous else max(r.day for r in self.store.records("table") if r.day < day)
        landed = {b for r in self.store.records("delivery") if r.day < day for b in r.batches}
        again = any(b in landed for r in self.store.records("delivery", day=day) for b in r.batches)
        return DailyChanges(*args, self.raw_tables(day, only=True), unchanged, last_run=earlier[:10],
                            history=lambda: self.raw_tables(earlier), landed_again=again)

    def build_day(self, day: str, refresh: bool = True, w: wh.Warehouse | None = None) -> wh.Warehouse:
        """Builds (and refreshes) one day. Every step starts as soon as its inputs are
        written, as its own Spark job; the warehouse builds each table once."""
        w = w or self.warehouse(day)
        if self.eager:
            names = [n for level in BUILD_LEVELS for n in level] + (list(wh.MART_TABLES) if refresh else [])
            _parallel([lambda n=n: w[n] for n in names])
        else:
            for level in BUILD_LEVELS + ((wh.MART_TABLES,) if refresh else ()):
                _parallel([lambda n=n: w[n] for n in level])
        if isinstance(w, DailyChanges):
            w.close()
        return w

    def run_day(self, day: str) -> None:
        if not self.store.done("run", "daily", day):
            self.catch_up(day[:10], day)
            self._run_days([day])

    def _run_days(self, days: list[str]) -> None:
        """Builds and refreshes landed days, up to ``DAYS_AT_ONCE`` side by side.

        A day's step starts when its own inputs and the day before's version of its table exist. Runs are recorded in order.
        """
        previous, recorded = None, None
        with ThreadPoolExecutor(max_workers=DAYS_AT_ONCE) as pool:
            running: list[Future] = []
            for day in days:
                if len(running) >= DAYS_AT_ONCE:
                    running[-DAYS_AT_ONCE].result()
                w = self.warehouse(day, previous)
                w.day = day
                recorded = pool.submit(self._finish, day, w, recorded)
                running.append(recorded)
                previous = w
            for run in running:
                run.result()

    def _finish(self, day: str, w: wh.Warehouse, before: Future | None) -> None:
        started = dt.datetime.now().isoformat()
        self.build_day(day, refresh=True, w=w)
        if before is not None:
            before.result()
        w.prior.release()
        landed = sum(r.rows for r in self.store.records("delivery", day=day))
        self.commit(Record("run", "daily", day, rows=landed, delivered=landed, started_at=started, batches=[f"run_{day}"]))

    def run(self, through: str | None = None) -> "DailyPipeline":
        """Runs every delivery day after the last one that ran, in order (up to ``through``)."""
        runs = [r.day for r in self.store.records("run") if r.name != "ingest"]
        last = max(runs, default="")
        pending = [d for d in self.days() if d > last[:10] and (through is None or d <= through)]
        if not pending and last and (any(self.due(f, last[:10]) for f in self.feeds)
                       or any(r.day > last and r.day[:10] == last[:10] for r in self.store.records("delivery"))):
            pending = [f"{last[:10]}.{sum(d[:10] == last[:10] for d in runs):03d}"]  # sorts between the last day and the next
        pending = [day for day in pending if not self.store.done("run", "daily", day)]
        if pending:
            self.catch_up(pending[-1][:10], pending[0])
            few = sum(n for per_day in self.schedule().values() for arrived in per_day.values() for _, n in arrived) <= FEW_ROWS
            with without_compiling(self.spark) if few else nullcontext():
                self._run_days(pending)
        return self

    def run_single(self, run_date: dt.date) -> "DailyPipeline":
        """One build run from empty over every delivery landed up to ``run_date``.

        All deliveries of each feed land at once (the watermark is still applied
        delivery by delivery), then the warehouse is built and the marts refreshed.
        """
        day = run_date.isoformat()
        if not self.store.done("run", "build", day):
            started = dt.datetime.now().isoformat()
            self.catch_up(day, day)
            self.build_day(day, refresh=True)
            landed = sum(r.rows for r in self.store.records("delivery", day=day))
            self.commit(Record("run", "build", day, rows=landed, delivered=landed, started_at=started))
        return self

    # -- results
    def table(self, name: str) -> DataFrame | None:
        if name == "rejected_records":
            return self.store.appended("rejected_records")
        rec = self.store.latest(name)
        return self.store.read_record(rec) if rec else None

    def versions(self, name: str) -> list[tuple[str, DataFrame]]:
        """(run day, table) of every committed version of ``name``, oldest first."""
        return [(r.day, self.store.read_record(r)) for r in self.store.records("table", name)]

    def rejects_by_day(self) -> DataFrame | None:
        """Every logged reject with the run day that logged it."""
        out = None
        for r in self.store.records("table", "rejected_records"):
            part = self.store.read_record(r).withColumn("run_date", F.lit(dt.date.fromisoformat(r.day[:10])))
            out = part if out is None else out.unionByName(part)
        return out

    def step_log(self, day: str | None = None) -> DataFrame:
        """One row per committed build step: name, status, rows written and rejects logged."""
        rejected = {(r.day, t): n for r in self.store.records("table", "rejected_records")
                    for t, n in r.rejected_by.items()}
        rows = [(r.day, r.name, r.status, r.rows,
                 rejected.get((r.day, wh.SOURCE_TABLES.get(r.name)), 0), r.error, r.started_at, r.ended_at)
                for r in self.store.log if r.kind == "table" and (day is None or r.day == day)]
        return self.spark.createDataFrame(
            rows, "run_day string, table_name string, status string, rows_processed bigint, "
                  "rows_rejected bigint, error_message string, start_time string, end_time string")

    def run_log(self) -> DataFrame:
        """One audit row per completed run: rows extracted and loaded, none rejected at ingest."""
        rows = [(r.seq, r.name, r.batches[0] if r.batches else f"run_{r.day}",
                 r.started_at, r.ended_at, r.status, r.rows, r.rows, 0, r.error)
                for r in self.store.log if r.kind == "run"]
        return self.spark.createDataFrame(
            rows, "run_id bigint, pipeline_name string, batch_id string, start_time string, end_time string, "
                  "status string, rows_extracted bigint, rows_loaded bigint, rows_rejected bigint, "
                  "error_message string")

    def delivery_report(self) -> DataFrame:
        """Per landed delivery: rows delivered, rows landed and the feed's watermark after it."""
        rows = [(f.source_system, batch, delivered, landed, dt.datetime.fromisoformat(mark) if mark else None)
                for f in self.feeds for r in self.store.records("delivery", f.table)
                for batch, (delivered, landed, mark) in r.by_batch.items()]
        return self.spark.createDataFrame(
            rows, "source_system string, batch_id string, rows_delivered bigint, rows_landed bigint, "
                  "watermark_after timestamp_ntz")

    def watermarks(self) -> DataFrame:
        """The stored watermark of each watermarked feed after the last landed delivery."""
        rows = []
        for f in ALL_FEEDS:
            recs = [r for r in self.store.records("delivery", f.table) if r.mark]
            if f.watermarked and recs:
                rows.append(("ingest", f.source_system, max(dt.datetime.fromisoformat(r.mark) for r in recs), recs[-1].ended_at))
        return self.spark.createDataFrame(
            rows, "pipeline_name string, source_name string, last_successful_timestamp timestamp_ntz, "
                  "updated_at string")

    def append_quality(self, results: DataFrame, batch_id: str) -> DataFrame:
        """Appends quality results (with batch id and check time) to the quality results table."""
        day = dt.date.today().isoformat()
        df = results.withColumn("batch_id", F.lit(batch_id)).withColumn(
            "checked_at", F.lit(dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz"))
        path, m = self.store.write("data_quality_result", day, df)
        rec = self.commit(Record("table", "data_quality_result", day, [path], rows=m["rows"]))
        return self.store.read_record(rec)

    def table_counts(self, names=None) -> DataFrame:
        """Rows per warehouse and mart table after the last committed run."""
        rows = []
        for name in names or (wh.BUILD_TABLES + wh.MART_TABLES):
            if name == "rejected_records":
                n = sum(r.rows for r in self.store.records("table", "rejected_records"))
            else:
                rec = self.store.latest(name)
                n = rec.rows if rec else 0
            rows.append((name, n))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")
