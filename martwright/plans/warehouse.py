"""One warehouse build over a landed raw layer, and one refresh of the marts.

``Warehouse`` stages the five screened feeds (customers, products, orders, lines,
returns, each against the clean parents just built), loads the dimensions,
builds the three facts and refreshes the marts, each table on first use. With
the previous run's tables as ``prior`` the staging tables and facts are
upserted, the type 2 dimensions evolve, and only rejects not logged before are
kept. A ``Sink`` decides what is written and where lineage is cut.
"""

from __future__ import annotations

import threading
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.context import DEFAULT_RUN_DATE, RunContext
from martwright.operators import dimensions as dims
from martwright.operators import facts, marts, staging
from martwright.operators.keys import keys_with_gaps, largest_key
from martwright.operators.upsert import upsert

# Surrogate key column of each table with generated keys.
KEY_COLUMNS = {"dim_store": "store_key", "dim_customer": "customer_key", "dim_product": "product_key",
               "fact_sales": "sales_key", "fact_returns": "return_key", "fact_sales_target": "target_key"}
STAGING_TABLES = ("customers_clean", "products_clean", "orders_clean", "order_items_clean", "returns_clean")
STAGING_KEYS = {"customers_clean": "customer_id", "products_clean": "product_id",
                "orders_clean": "order_id", "order_items_clean": "order_item_id",
                "returns_clean": "return_id"}
SOURCE_TABLES = {"customers_clean": "RAW.CUSTOMERS", "products_clean": "RAW.PRODUCTS",
                 "orders_clean": "RAW.ORDERS", "order_items_clean": "RAW.ORDER_ITEMS",
                 "returns_clean": "RAW.RETURNS"}
RAW_OF = {"customers_clean": "raw_customers", "products_clean": "raw_products", "orders_clean": "raw_orders",
          "order_items_clean": "raw_order_items", "returns_clean": "raw_returns"}
DIMENSION_TABLES = ("dim_date", "dim_store", "dim_sales_channel", "dim_order_status",
                    "dim_customer", "dim_product")
FACT_TABLES = ("fact_sales", "fact_returns", "fact_sales_target")
BUILD_TABLES = STAGING_TABLES + ("rejected_records",) + DIMENSION_TABLES + FACT_TABLES
MART_TABLES = ("daily_sales", "monthly_product_performance", "customer_360_summary",
               "store_target_performance", "monthly_sales_summary")
# What tells the records of each table apart from run to run, where records can change.
RECORD_KEYS = {**{name: (key,) for name, key in STAGING_KEYS.items()}, "dim_store": ("store_id",),
               "dim_customer": ("customer_id", "effective_from"), "dim_product": ("product_id", "effective_from"),
               "fact_sales": ("order_item_id",), "fact_returns": ("return_id",), "fact_sales_target": ("store_id", "month_date_key"),
               "daily_sales": ("sales_date", "store_id", "channel_code"), "monthly_product_performance": ("year", "month", "product_id"),
               "customer_360_summary": ("customer_id",), "store_target_performance": ("store_id", "year", "month"),
               "monthly_sales_summary": ("year_number", "month_number", "store_id")}
# Columns that a run sets for its own sake: stamps, hashes and surrogate keys.
BOOKKEEPING = ("batch_id", "loaded_at", "first_loaded_on", "refreshed_at", "record_hash", "store_key", "customer_key", "product_key",
               "channel_key", "status_key", "sales_key", "return_key", "target_key")
REJECT_KEY = ("batch_id", "source_table", "record_key", "rejection_reason")


def _stamp(df: DataFrame, ctx: RunContext) -> DataFrame:
    return df.withColumn("batch_id", F.lit(ctx.batch_id)).withColumn(
        "loaded_at", F.lit(ctx.run_ts).cast("timestamp_ntz"))


def new_rejects(found: DataFrame, logged: DataFrame | None) -> DataFrame:
    """Rejects not yet logged for the same batch, table, key and reason (NULL-safe)."""
    if logged is None:
        return found
    cond = [found[c].eqNullSafe(logged[c]) for c in REJECT_KEY]
    return found.join(logged.select(*REJECT_KEY).distinct(), cond, "left_anti")


class Sink:
    """Decides how a computed table is kept. The base class keeps plans lazy."""

    def table(self, name: str, df: DataFrame) -> DataFrame:
        return df


class Warehouse:
    """The tables of one build run, computed on first use.

    ``raw`` maps the seven raw table names to landed rows. ``prior`` holds the
    previous run's tables when the warehouse already exists: staging tables and
    facts are then upserted, dimensions evolve, and only rejects not logged
    before are kept. ``sink`` decides how each computed table is kept; each
    table passes through it once. ``seed`` passes in tables this run already
    wrote (after a restart).
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], ctx: RunContext | None = None,
                 prior: dict[str, DataFrame] | None = None, sink: Sink | None = None,
                 seed: dict[str, DataFrame] | None = None, key_bases: dict[str, int] | None = None,
                 fresh_raw: dict[str, DataFrame] | None = None, unchanged: Collection[str] = ()):
        self.spark = spark
        self.raw = raw
        self.ctx = ctx or RunContext(DEFAULT_RUN_DATE)
        self.prior = {} if prior is None else prior
        self.sink = sink or Sink()
        self._tables: dict[str, DataFrame] = dict(seed or {})
        self.key_bases = {} if key_bases is None else key_bases  # largest surrogate key of each prior table, if known
        # Raw rows landed for this run only. A reject rule can start to hold only for a
        # newly landed row (parents are never removed and dates only move forward), so
        # rejects not logged before are found by screening these rows alone.
        self.fresh_raw = fresh_raw
        self.unchanged = unchanged  # tables that keep the last run's version
        self._locks: dict[str, threading.Lock] = {}
        self._failures: dict[str, Exception] = {}
        self._guard = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        """The table ``name``, built on first use. Safe to call from several threads:
        each table is built once, and a caller waits for a table another thread builds."""
        if name in self.raw:
            return self.raw[name]
        if name in self._tables:
            return self._tables[name]
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name in self._failures:  # a failed step isn't tried again by the steps that wait for it
                raise self._failures[name]
            if name not in self._tables:
                try:
                    self._tables[name] = self._build(name)
                except Exception as failure:
                    self._failures[name] = failure
                    raise
        return self._tables[name]

    def _build(self, name: str) -> DataFrame:
        return self.prior[name] if name in self.unchanged else getattr(self, f"_build_{name}")()

    def _merge(self, name: str, current: DataFrame, new: DataFrame, keys, keep) -> DataFrame:
        """The next version of table ``name``: ``new`` rows upserted over the ``current`` ones."""
        return upsert(current.select(*new.columns), new, keys, keep=keep)

    def _screened_lock(self, name: str) -> threading.RLock:
        with self._guard:
            return self._locks.setdefault(f"_screened_{name}", threading.RLock())

    def tables(self, names=BUILD_TABLES) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        return self.sink.table(name, df)

    # -- staging: clean rows upserted over the previous run; rejects kept apart
    def _screen(self, name: str, raw: dict | None = None, tag: str = "all") -> tuple[DataFrame, DataFrame]:
        """(clean rows, rejects) of one staging table over ``raw`` (the whole raw layer by default)."""
        raw = self.raw if raw is None else raw
        key = f"_screened_{tag}_{name}"
        with self._screened_lock(name):
            if key in self._tables:
                return self._tables[key]
            if name == "customers_clean":
                out = staging.stage_customers(raw["raw_customers"])
            elif name == "products_clean":
                out = staging.stage_products(raw["raw_products"])
            elif name == "orders_clean":
                out = staging.stage_orders(raw["raw_orders"], self["customers_clean"], self.ctx.run_date)
            elif name == "order_items_clean":
                out = staging.stage_order_items(raw["raw_order_items"], self["orders_clean"], self["products_clean"])
            else:
                out = staging.stage_returns(raw["raw_returns"], self["order_items_clean"])
            self._tables[key] = out
            return out

    def _staged(self, name: str) -> DataFrame:
        clean = _stamp(self._screen(name)[0], self.ctx).withColumn("first_loaded_on", F.lit(self.ctx.run_date))
        current = self.prior.get(name)
        if current is not None:
            clean = self._merge(name, current, clean, [STAGING_KEYS[name]], ("first_loaded_on",))
        return self._keep(name, clean)

    def rejects_of(self, name: str) -> DataFrame | None:
        """Rejects the staging of ``name`` finds among this run's newly landed rows."""
        if self.fresh_raw is None:
            return self._screen(name)[1]
        feed_table = RAW_OF[name]
        if self.fresh_raw.get(feed_table) is None:
            return None
        return self._screen(name, self.fresh_raw, "fresh")[1]

    def _build_customers_clean(self):
        return self._staged("customers_clean")

    def _build_products_clean(self):
        return self._staged("products_clean")

    def _build_orders_clean(self):
        return self._staged("orders_clean")

    def _build_order_items_clean(self):
        return self._staged("order_items_clean")

    def _build_returns_clean(self):
        return self._staged("returns_clean")

    def _build_rejected_records(self):
        """Rejects of this run not logged by an earlier one, to append to the log."""
        found = None
        for name in STAGING_TABLES:
            r = self.rejects_of(name)
            if r is not None:
                found = r if found is None else found.unionByName(r)
        if found is None:
            found = self._screen("customers_clean")[1].limit(0)
        fresh = new_rejects(found, self.prior.get("rejected_records"))
        return self._keep("rejected_records",
                          fresh.withColumn("rejected_at", F.lit(self.ctx.run_ts).cast("timestamp_ntz")))

    # -- dimensions
    def _build_dim_date(self):
        return self._keep("dim_date", dims.calendar(self.spark))

    def _build_dim_sales_channel(self):
        return self._keep("dim_sales_channel", dims.channels(self.spark))

    def _build_dim_order_status(self):
        return self._keep("dim_order_status", dims.order_statuses(self.spark))

    def _build_dim_store(self):
        return self._keep("dim_store", dims.load_stores(
            self.raw["raw_stores"], self.prior.get("dim_store"), self.key_bases.get("dim_store")))

    def _build_dim_customer(self):
        return self._keep("dim_customer", dims.load_customers(
            self["customers_clean"], self.prior.get("dim_customer"), self.ctx.run_date,
            self.key_bases.get("dim_customer")))

    def _build_dim_product(self):
        return self._keep("dim_product", dims.load_products(
            self["products_clean"], self.prior.get("dim_product"), self.ctx.run_date,
            self.key_bases.get("dim_product")))

    # -- facts: every produced row is bound to current versions, then upserted
    def _numbered(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` with new keys of the fact ``name``."""
        key = KEY_COLUMNS[name]
        return keys_with_gaps(rows, key, self.key_bases[name] if name in self.key_bases else largest_key(self.prior.get(name), key))

    def _fact(self, name: str, fresh: DataFrame, keys) -> DataFrame:
        fresh = _stamp(fresh, self.ctx).withColumn("first_loaded_on", F.lit(self.ctx.run_date))
        current, key = self.prior.get(name), KEY_COLUMNS[name]
        if key not in fresh.columns:
            fresh = self._numbered(name, fresh)
        if current is not None:
            fresh = self._merge(name, current, fresh, keys, ("first_loaded_on", key))
        return self._keep(name, fresh)

    def _build_fact_sales(self):
        return self._sales("order_items_clean")

    def _sales(self, lines: str) -> DataFrame:
        """The sales fact with the sales of stored ``lines``, whose places give the keys: no join can change them."""
        return self._fact("fact_sales", facts.sales_fact(
            self._numbered("fact_sales", self[lines]), self["orders_clean"], self["dim_customer"], self["dim_product"],
            self["dim_store"], self["dim_order_status"], self["dim_sales_channel"]), ["order_item_id"])

    def _build_fact_returns(self):
        return self._fact("fact_returns", facts.returns_fact(
            self["returns_clean"], self["order_items_clean"], self["orders_clean"], self["dim_customer"],
            self["dim_product"], self["dim_store"]), ["return_id"])

    def _build_fact_sales_target(self):
        return self._fact("fact_sales_target", facts.targets_fact(
            self.raw["raw_sales_targets"], self["dim_store"]), ["store_id", "month_date_key"])

    # -- marts, recomputed in full and stamped
    def _mart(self, name: str, df: DataFrame, stamped: bool = True) -> DataFrame:
        if stamped:
            df = df.withColumn("refreshed_at", F.lit(self.ctx.run_ts).cast("timestamp_ntz"))
        return self._keep(name, df)

    def _build_daily_sales(self):
        return self._mart("daily_sales", marts.daily_sales(self["fact_sales"], self["dim_store"]))

    def _build_monthly_product_performance(self):
        return self._mart("monthly_product_performance", marts.monthly_product_performance(
            self["fact_sales"], self["fact_returns"], self["dim_product"]))

    def _build_customer_360_summary(self):
        return self._mart("customer_360_summary", marts.customer_360(
            self["fact_sales"], self["fact_returns"], self["dim_product"]))

    def _build_store_target_performance(self):
        return self._mart("store_target_performance", marts.store_target_performance(
            self["fact_sales_target"], self["fact_sales"]))

    def _build_monthly_sales_summary(self):
        return self._mart("monthly_sales_summary",
                          marts.monthly_sales_summary(self["fact_sales"], self["dim_store"]), stamped=False)


def refresh(w: Warehouse) -> dict[str, DataFrame]:
    """The four marts and the monthly summary, recomputed in full from the warehouse."""
    return {name: w[name] for name in MART_TABLES}


# Columns of each mart as it is reported (stored marts also carry refreshed_at).
MART_COLUMNS = {
    "daily_sales": ("sales_date", "store_id", "store_name", "channel_code", "gross_sales", "net_sales",
                    "profit", "order_count", "customer_count", "units_sold"),
    "monthly_product_performance": ("year", "month", "product_id", "product_name", "category", "revenue",
                                    "profit", "units_sold", "units_returned", "return_rate"),
    "customer_360_summary": ("customer_id", "lifetime_value", "total_orders", "total_spent",
                             "average_order_value", "first_order_date", "last_order_date",
                             "preferred_category", "return_rate"),
    "store_target_performance": ("store_id", "year", "month", "actual_sales", "sales_target",
                                 "target_variance", "target_achievement_percentage"),
    "monthly_sales_summary": ("year_number", "month_number", "store_id", "store_name", "revenue", "profit",
                              "units_sold", "order_count"),
}
