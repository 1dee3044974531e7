"""Query functions over a folder of delivered feed tables.

Each function takes a Spark session and the folder holding the seven delivery
tables (``raw_customers.parquet`` ...) and returns a DataFrame. Queries about
one build land every delivery, build the warehouse from empty with the default
run date (2026-07-01), and read the table they are about.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.context import DEFAULT_RUN_DATE, RunContext
from martwright.functions.dates import date_of_key
from martwright.operators import facts as facts_ops
from martwright.operators import gaps, layout, marts, reports
from martwright.plans import warehouse as wh
from martwright.plans.materialize import Scratch
from martwright.plans.pipeline import DailyPipeline, StopRequested
from martwright.session import checkpoint_root, fresh_folder, shuffle_partitions
from martwright.operators.staging import (CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS,
                                          PRODUCT_COLUMNS, R_NO_ORDER, R_NO_PRODUCT, RETURN_COLUMNS)
from martwright.sources import landing
from martwright.sources.feeds import ALL_FEEDS, FEEDS, Feed
from martwright.sources.files import read_deliveries
from martwright.streaming.daily_sales import StreamingDailySales
from martwright.streaming.deliveries import DeliveryStream


# Builds shared by the queries of one Spark application, per input folder and run date.
_BUILDS: dict[tuple, wh.Warehouse] = {}


def first_build(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> wh.Warehouse:
    """The warehouse built from empty over every delivery in ``data_dir``.

    Landed raw tables are written once to the checkpoint folder; staging,
    dimension, fact and mart tables are written on first use. Later queries of
    the same application over the same input read the written tables.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), run_date)
    w = _BUILDS.get(key)
    if w is None:
        scratch = Scratch(spark, f"build-{run_date.isoformat()}")
        w = wh.Warehouse(spark, LandedLayer(spark, data_dir, scratch), RunContext(run_date), sink=scratch)
        _BUILDS[key] = w
    return w


class LandedLayer(Mapping):
    """The raw layer after landing every delivery, each feed landed and written on first use.

    Record hashes follow from the stored fields, so they are worked out for the queries that read them and take no room.
    """

    def __init__(self, spark: SparkSession, data_dir: str, sink: Scratch):
        self.spark, self.data_dir, self.sink = spark, data_dir, sink
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def __getitem__(self, table: str) -> DataFrame:
        if table not in FEED_TABLES:
            raise KeyError(table)
        with self._lock:
            if table not in self._tables:
                f = FEED_TABLES[table]
                landed = self.sink(table, landing.land(read_deliveries(self.spark, self.data_dir, f), f).drop("record_hash"))
                self._tables[table] = landing.with_record_hash(landed, f) if f.hashed else landed
        return self._tables[table]

    def __contains__(self, table) -> bool:
        return table in FEED_TABLES

    def __iter__(self):
        return iter(FEED_TABLES)

    def __len__(self):
        return len(FEED_TABLES)


FEED_TABLES = {f.table: f for f in ALL_FEEDS}


first_refresh = first_build


def _columns(df: DataFrame, names) -> DataFrame:
    return df.select(*names)


# ---- landing -------------------------------------------------------------------------------

def _ingest(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return first_build(spark, data_dir)[FEEDS[name].table]
    run.__name__ = f"ingest_{name}"
    run.__doc__ = f"Landed rows of the {name} feed after every delivery, from empty."
    return run


ingest_customers = _ingest("customers")
ingest_products = _ingest("products")
ingest_orders = _ingest("orders")
ingest_order_items = _ingest("order_items")
ingest_returns = _ingest("returns")
ingest_stores = _ingest("stores")
ingest_sales_targets = _ingest("sales_targets")


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands every delivery; per delivery: rows delivered, rows landed and the watermark after it.

    The raw tables, watermarks and run records are kept for the application, so asking again lands only what is new.
    """
    return ingested(spark, data_dir).delivery_report()


def late_rows_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows the watermark skips for good, with the mark they were compared with."""
    out = None
    for f in ALL_FEEDS:
        if f.watermarked:
            r = landing.skipped_rows(read_deliveries(spark, data_dir, f), f)
            out = r if out is None else out.unionByName(r)
    return out


def late_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, product and order rows set aside because nobody can read when they were updated.

    The feeds of spring and those of July land one after the other, as the deliveries came.
    """
    def arrived(feed: Feed) -> DataFrame:
        july = spark.read.parquet(f"{data_dir.rstrip('/')}/{feed.table.replace('raw_', 'july_')}.parquet")
        spring = read_deliveries(spark, data_dir, feed)
        return spring.unionByName(july.select(*spring.columns))

    feeds = tuple(f for f in ALL_FEEDS if f.watermarked)
    p = DailyPipeline(spark, data_dir, fresh_folder(spark, "quarantine"), feeds=feeds, source=arrived, quarantine=True)
    p.catch_up(p.days()[-1])
    return p.quarantined()


# ---- staging ---------------------------------------------------------------------------------

def _clean(name: str, columns):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return first_build(spark, data_dir)[name].select(*columns)
    run.__name__ = name
    run.__doc__ = f"The {name} staging table after one build from empty."
    return run


stage_customers = _clean("customers_clean", CUSTOMER_COLUMNS)
stage_products = _clean("products_clean", PRODUCT_COLUMNS)
stage_orders = _clean("orders_clean", ORDER_COLUMNS)
stage_order_items = _clean("order_items_clean", ITEM_COLUMNS)
stage_returns = _clean("returns_clean", RETURN_COLUMNS)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quarantine entry per landed row and rule it breaks."""
    return first_build(spark, data_dir)["rejected_records"].select(
        "batch_id", "source_table", "record_key", "rejection_reason", "record_payload")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject rows per source table and reason."""
    return (rejected_records(spark, data_dir)
            .groupBy("source_table", "rejection_reason")
            .agg(F.count(F.lit(1)).alias("rejected_rows")))


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, net, cost and profit of every clean order line, cost from its staged product."""
    t = first_build(spark, data_dir)
    items = t["order_items_clean"].join(t["products_clean"].select("product_id", "unit_cost"), "product_id")
    return facts_ops.line_measures(items).select(
        "order_item_id", "quantity", "unit_price", "gross_amount", "net_amount", "cost_amount",
        "profit_amount")


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders whose stated total differs from the sum of their clean lines."""
    t = first_build(spark, data_dir)
    return gaps.total_mismatches(t["orders_clean"], t["order_items_clean"])


def lines_missing_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines that never reach the sales fact, and why."""
    t = first_build(spark, data_dir)
    return gaps.lines_not_sold(t["raw_order_items"], t["order_items_clean"], t["orders_clean"], t["dim_store"], t["fact_sales"],
                               t["rejected_records"])


# ---- dimensions and facts ---------------------------------------------------------------------

def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_build(spark, data_dir)["dim_store"].select(
        "store_key", "store_id", "store_name", "store_type", "city", "country", "region", "opening_date")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_build(spark, data_dir)["dim_customer"].select(
        "customer_key", "customer_id", "first_name", "last_name", "email", "phone", "city", "country",
        "customer_segment", "registration_date", "effective_from", "effective_to", "is_current",
        "record_hash")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_build(spark, data_dir)["dim_product"].select(
        "product_key", "product_id", "product_name", "category", "subcategory", "brand", "supplier_id",
        "unit_cost", "list_price", "effective_from", "effective_to", "is_current", "record_hash")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_build(spark, data_dir)["fact_sales"].select(
        "order_item_id", "order_id", "date_key", "customer_id", "product_id", "store_id",
        "order_status", "channel_code", "quantity", "unit_price", "discount_amount", "tax_amount",
        "gross_amount", "net_amount", "cost_amount", "profit_amount")


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_build(spark, data_dir)["fact_returns"].select(
        "return_id", "order_item_id", "return_date_key", "customer_id", "product_id", "store_id",
        "return_quantity", "refund_amount", "return_reason")


def fact_sales_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_build(spark, data_dir)["fact_sales_target"].select(
        "store_id", "month_date_key", "sales_target", "profit_target")


def store_sales_totals(spark: SparkSession, data_dir: str, store_id: str = "STORE0005") -> DataFrame:
    """Benchmark lookup: facts and total net sales of one store."""
    return marts.sales_totals(sales_ordered_by(spark, data_dir, "store_id"), store_id)


def sales_lookups(spark: SparkSession, data_dir: str, customer_id: str = "CUST0000000042", product_id: str = "PROD000007",
                  store_id: str = "STORE0005", start: dt.date = dt.date(2026, 1, 1), end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Facts and net sales of one customer, one product and one store between two days."""
    out = None
    for kind, value in (("customer", customer_id), ("product", product_id), ("store", store_id)):
        found = marts.id_totals(sales_ordered_by(spark, data_dir, f"{kind}_id"), f"{kind}_id", value, start, end).select(
            F.lit(kind).alias("lookup"), F.lit(value).alias("lookup_id"), "fact_rows", "net_total")
        out = found if out is None else out.unionByName(found)
    return out


# ---- marts ---------------------------------------------------------------------------------

def _mart(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return first_refresh(spark, data_dir)[name].select(*wh.MART_COLUMNS[name])
    run.__name__ = name
    run.__doc__ = f"The {name} mart refreshed from a warehouse built from empty."
    return run


daily_sales = _mart("daily_sales")
monthly_product_performance = _mart("monthly_product_performance")
customer_360_summary = _mart("customer_360_summary")
store_target_performance = _mart("store_target_performance")
monthly_sales_summary = _mart("monthly_sales_summary")


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_daily_customers(first_build(spark, data_dir)["fact_sales"])


# ---- reports -------------------------------------------------------------------------------

def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all sales facts."""
    return reports.kpis(first_build(spark, data_dir)["fact_sales"])


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_trend(first_refresh(spark, data_dir)["daily_sales"])


def revenue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_vs_target(first_refresh(spark, data_dir)["store_target_performance"])


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted and undiscounted sales per product category."""
    t = first_build(spark, data_dir)
    return reports.discount_impact(t["fact_sales"], t["dim_product"])


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_category(first_refresh(spark, data_dir)["monthly_product_performance"])


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ranked_products(first_refresh(spark, data_dir)["monthly_product_performance"], 10)


def bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ranked_products(first_refresh(spark, data_dir)["monthly_product_performance"], 10,
                                   bottom=True)


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_return_rate(first_refresh(spark, data_dir)["monthly_product_performance"])


def lifetime_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lifetime_value_summary(first_refresh(spark, data_dir)["customer_360_summary"])


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(first_refresh(spark, data_dir)["customer_360_summary"], 10)


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    w = first_refresh(spark, data_dir)
    return reports.revenue_by_segment(w["customer_360_summary"], w["dim_customer"])


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_vs_returning(first_refresh(spark, data_dir)["customer_360_summary"])


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_store(first_refresh(spark, data_dir)["daily_sales"])


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    w = first_refresh(spark, data_dir)
    return reports.regional_performance(w["daily_sales"], w["dim_store"])


def target_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_achievement(first_refresh(spark, data_dir)["store_target_performance"])


def store_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_profitability(first_refresh(spark, data_dir)["daily_sales"])


# ---- layout ----------------------------------------------------------------------------------

_LAYOUTS: dict[tuple, str] = {}


def sales_ordered_by(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """The sales fact in its yearly layout, ordered by an id; written once for the queries of one application."""
    k = (*_key(spark, data_dir), column)
    if k not in _LAYOUTS:
        path = fresh_folder(spark, f"by-{column}")
        layout.write_by_year(first_build(spark, data_dir)["fact_sales"], path, shuffle_partitions(spark), column)
        _LAYOUTS[k] = path
    return layout.read_by_year(spark, _LAYOUTS[k])


def fact_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact written as one partition per order year, ordered by store and date."""
    return sales_ordered_by(spark, data_dir, "store_id").select("order_item_id", "year", "store_id", "date_key", "net_amount")


# ---- durable runs ------------------------------------------------------------------------------

_SINGLE: dict[tuple, DailyPipeline] = {}
_REPLAYS: dict[tuple, DailyPipeline] = {}
_TIMELINES: dict[tuple,] = {}


def _key(spark: SparkSession, data_dir: str) -> tuple:
    return spark.sparkContext.applicationId, data_dir.rstrip("/")


def single_run(spark: SparkSession, data_dir: str) -> DailyPipeline:
    """One durable build run from empty (run date 2026-07-01), shared within the application."""
    k = _key(spark, data_dir)
    if k not in _SINGLE:
        _SINGLE[k] = DailyPipeline(spark, data_dir, fresh_folder(spark, "warehouse")).run_single(DEFAULT_RUN_DATE)
    return _SINGLE[k]


def _own_root(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """The same folder below the checkpoint root each time this application asks for it."""
    tag = hashlib.sha256("|".join(_key(spark, data_dir)).encode()).hexdigest()
    return f"{checkpoint_root(spark)}/martwright/{purpose}-{tag}"


def ingested(spark: SparkSession, data_dir: str) -> DailyPipeline:
    """The raw layer with every delivery landed, and no warehouse built over it."""
    return DailyPipeline(spark, data_dir, _own_root(spark, data_dir, "ingest")).ingest()


def replayed(spark: SparkSession, data_dir: str) -> DailyPipeline:
    """The daily runs over every delivery day, shared within the application.

    The state lives in a folder of this application below the checkpoint root, so asking
    again after a failure resumes instead of starting over.
    """
    k = _key(spark, data_dir)
    if k not in _REPLAYS:
        _REPLAYS[k] = DailyPipeline(spark, data_dir, _own_root(spark, data_dir, "daily")).run()
    return _REPLAYS[k]


STEP_NAMES = {"customers_clean": "stage_customers", "products_clean": "stage_products",
              "orders_clean": "stage_orders", "order_items_clean": "stage_order_items",
              "returns_clean": "stage_returns", "dim_store": "dim_store", "dim_customer": "dim_customer",
              "dim_product": "dim_product", "fact_sales": "fact_sales", "fact_returns": "fact_returns",
              "fact_sales_target": "fact_sales_target"}


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per table by one build run from empty over every landed delivery."""
    return single_run(spark, data_dir).table_counts(wh.BUILD_TABLES)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per mart after refreshing from the built warehouse."""
    return single_run(spark, data_dir).table_counts(wh.MART_TABLES)


def build_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, rows written and rejects logged per step of one build run."""
    p = single_run(spark, data_dir)
    names = spark.createDataFrame(list(STEP_NAMES.items()), "table_name string, step_name string")
    log = p.step_log(DEFAULT_RUN_DATE.isoformat())
    return (log.join(F.broadcast(names), "table_name")
            .select("step_name", "status", "rows_processed", "rows_rejected"))


def daily_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table after running ingest, build and refresh once per delivery day."""
    return replayed(spark, data_dir).table_counts()


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table after daily runs that are stopped mid-way and started again.

    The first attempt stops half-way through the delivery days, inside the
    staging of orders, after that table's data is written but before it is
    committed. A new pipeline on the same folder then finishes the runs.
    """
    root = fresh_folder(spark, "resume")
    days = DailyPipeline(spark, data_dir, root).days()
    stop_day = days[len(days) // 2]

    def stop(rec):
        if rec.kind == "table" and rec.name == "orders_clean" and rec.day == stop_day:
            raise StopRequested(f"stopped while committing orders_clean of {stop_day}")

    try:
        DailyPipeline(spark, data_dir, root, stop_hook=stop).run()
    except StopRequested:
        pass
    return DailyPipeline(spark, data_dir, root).run().table_counts()


# ---- history -----------------------------------------------------------------------------------


# ---- streams -----------------------------------------------------------------------------------

def _sources(data_dir: str) -> dict[str, str]:
    """Each feed's delivery files, as a glob (a file stream source watches a folder or pattern)."""
    return {f.table: f"{data_dir.rstrip('/')}/{f.table}[.]parquet" for f in ALL_FEEDS}


def stream_land_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows landed and final watermark after streaming every delivery."""
    return DeliveryStream(spark, _sources(data_dir), fresh_folder(spark, "stream")).run().totals()


def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales mart kept current by a stream of deliveries, after all have arrived."""
    return StreamingDailySales(spark, _sources(data_dir), fresh_folder(spark, "stream-mart")).run().daily_sales()


# ---- audit trail -------------------------------------------------------------------------------

def etl_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per daily run: rows extracted and loaded, none rejected at landing."""
    return replayed(spark, data_dir).run_log()


def feed_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored watermark of each watermarked feed after every delivery."""
    return ingested(spark, data_dir).watermarks()
