"""One daily run over an existing warehouse that works on what the day changes.

Staging reads the rows that landed for the run and those that were waiting for this day: for their customer, order, product
or line to arrive, or for their own date to come. Rows that still wait are kept beside the day's accepted rows
(``orders_clean_changes`` and so on) and are the next run's index of blocked rows. A dimension compares the changed rows alone with its
current versions, and facts are worked out anew only for lines with a changed line, order, customer or product. Every table
then takes its changed rows in one pass over its old files, which no shuffle moves: the changed keys are sent to the
old rows. The result is that of staging all landed rows again and binding every fact again.

Statements are SQL text: a run of few rows spends most of its time on planning, and a text is planned once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators import facts
from martwright.operators.dimensions import CUSTOMER_ATTRIBUTES, CUSTOMER_TRACKED, PRODUCT_ATTRIBUTES, PRODUCT_TRACKED
from martwright.operators.keys import bucket_count
from martwright.operators.staging import ITEM_COLUMNS, RETURN_COLUMNS, SCREENINGS, Screening
from martwright.plans import warehouse as wh

CHANGES = tuple(f"{name}_changes" for name in wh.STAGING_TABLES)
#: What is kept of a landed row besides its fields.
LANDED = ("ingestion_timestamp", "batch_id", "record_hash")


def judge_sql(s: Screening, landed: str, waiting: str | None, parents: dict[str, str], today: str) -> str:
    """Landed and waiting rows as the day leaves them: ``counts`` for the row that its key takes, ``waits`` for rows that may count later.

    A waiting row that an accepted one of its key outranks is dropped, so rows that wait always outrank the row in the clean table.
    ``rejects`` lists the rules that a newly landed row breaks. Other rows are left out.
    """
    fields = ", ".join(c for c in s.columns if c != s.key)
    key = s.key if s.key == "customer_id" else f"coalesce({s.key}, raise_error('{s.key} is NULL')) AS {s.key}"
    own = f"{key}, {fields}, {', '.join(LANDED)}"
    candidates = f"SELECT {own}, true AS landed FROM {landed}"
    if waiting:
        candidates += f" UNION ALL SELECT {own}, false FROM {waiting} WHERE waits"
    joins = " ".join(f"LEFT JOIN (SELECT p.{p.key} AS known FROM {parents[p.table]} p LEFT SEMI JOIN candidates c ON p.{p.key} = c.{p.key}) {p.flag}_p"
                     f" ON c.{p.key} = {p.flag}_p.known" for p in s.parents)
    flags = "".join(f", {p.flag}_p.known IS NOT NULL AS {p.flag}, CAST(NULL AS date) AS {p.flag}_since" for p in s.parents)
    ready = " AND ".join([p.flag for p in s.parents] + ([f"{s.due} <= {today}"] if s.due else []) or ["true"])
    hits = ", ".join(
        f"CASE WHEN coalesce({violated.replace('{today}', today)}, false) THEN struct('{reason}' AS reason, "
        f"to_json(struct({', '.join(dict.fromkeys((s.key, *shown)))}), map('ignoreNullFields', 'false')) AS payload) END" for reason, violated, shown in s.rules)
    rank = f"struct({'CAST(updated_at AS timestamp_ntz) AS moved, ' if s.updated else ''}ingestion_timestamp, {fields})"
    one = f"coalesce({s.key}, concat('\\0', record_hash))"  # rows without a key stay apart
    return f"""
        WITH candidates AS ({candidates}),
        judged AS (SELECT c.*{flags} FROM candidates c {joins}),
        outcome AS (SELECT *, coalesce({s.sound}, false) AS sound, coalesce({s.sound} AND {ready}, false) AS accepted, {rank} AS rank,
                           CASE WHEN landed THEN filter(array({hits}), hit -> hit IS NOT NULL) END AS rejects FROM judged),
        placed AS (SELECT *, row_number() OVER (PARTITION BY {one} ORDER BY accepted DESC, rank DESC) AS place,
                          max(CASE WHEN accepted THEN rank END) OVER (PARTITION BY {one}) AS best FROM outcome),
        found AS (SELECT *, accepted AND place = 1 AS counts, sound AND NOT accepted AND (best IS NULL OR rank > best) AS waits FROM placed)
        SELECT {', '.join(s.columns)}, {', '.join(c for c in LANDED)}, counts, waits, rejects,
               coalesce({s.key}, concat('NULL_ID_ROWID_', batch_id, '_', record_hash, '_', place)) AS record_key
        FROM found WHERE counts OR waits OR size(rejects) > 0"""


class DailyChanges(wh.Warehouse):
    """The warehouse of a day on which earlier runs' tables exist, built from what changed.

    ``last_run`` is the day of the run before and ``history`` gives the rows that had landed by then; it is asked once, on the
    first run after a build of everything.
    ``landed_again`` says that deliveries of this run have landed in part before.
    """

    def __init__(self, *args, last_run: str, history: Callable[[], dict[str, DataFrame]], landed_again: bool = False, **kwargs):
        super().__init__(*args, **kwargs)
        self.last_run, self.history, self.landed_again = f"DATE'{last_run}'", history, landed_again
        self._tag = uuid.uuid4().hex[:8]
        self._views: set[str] = set()
        self.today = f"DATE'{self.ctx.run_date}'"

    # -- tables as names in SQL
    def _view(self, name: str, df: DataFrame) -> str:
        view = f"{name}_{self._tag}"
        if view not in self._views:
            df.createOrReplaceTempView(view)
            self._views.add(view)
        return view

    def now(self, name: str) -> str:
        return self._view(name, self[name])

    def before(self, name: str) -> str:
        return self._view(f"{name}_before", self.prior[name])

    def close(self) -> None:
        """Forgets the names; tables that were built stay usable."""
        for view in self._views:
            self.spark.catalog.dropTempView(view)

    def _build(self, name: str) -> DataFrame:
        if name in CHANGES:
            return self._changes(name.removesuffix("_changes"))
        return super()._build(name)

    def _merge(self, name: str, current: DataFrame, new: DataFrame, keys, keep) -> DataFrame:
        """Old rows without a new one, and the new rows with what they keep; only keys of new rows are sent around."""
        if name in wh.FACT_TABLES:
            new = self._keep(f"{name}_changes", new)  # read three times below
        rows, old = self._view(f"{name}_new", new), self.before(name)
        same = " AND ".join(f"o.{k} = n.{k}" for k in keys)
        kept = ", ".join(f"coalesce(o.{c}, n.{c}) AS {c}" if c in keep else f"n.{c}" for c in new.columns)
        return self.spark.sql(f"""
            SELECT {', '.join(f'o.{c}' for c in new.columns)} FROM {old} o LEFT ANTI JOIN {rows} n ON {same}
            UNION ALL SELECT {kept} FROM {rows} n LEFT JOIN
            (SELECT {', '.join(f'o.{c}' for c in (*keys, *keep))} FROM {old} o LEFT SEMI JOIN {rows} n ON {same}) o ON {same}""")

    # -- staging
    def _changes(self, name: str) -> DataFrame:
        s, feed = SCREENINGS[name], wh.RAW_OF[name]
        fresh = self.fresh_raw.get(feed)
        landed = self._view(f"{feed}_landed", self.raw[feed].where("false") if fresh is None else fresh)
        waiting = self._waiting(name) if s.parents or s.due else None
        parents = {p.table: self.now(p.table) for p in s.parents}
        return self._keep(f"{name}_changes", self.spark.sql(judge_sql(s, landed, waiting, parents, self.today)))

    def _waiting(self, name: str) -> str:
        """The rows that the run before left waiting; after a build of everything they are found among all rows that had landed."""
        changes = f"{name}_changes"
        if changes not in self.prior:
            s, feed = SCREENINGS[name], wh.RAW_OF[name]
            parents = {p.table: self.before(p.table) for p in s.parents}
            landed = self._view(f"{feed}_history", self.history()[feed])
            found = self.spark.sql(f"SELECT * FROM ({judge_sql(s, landed, None, parents, self.last_run)}) WHERE waits")
            self.prior[changes] = self._keep(f"{name}_backlog", found)
        return self.before(changes)

    def _staged(self, name: str) -> DataFrame:
        s = SCREENINGS[name]
        new = self.spark.sql(f"""
            SELECT {', '.join(s.types)}, '{self.ctx.batch_id}' AS batch_id, TIMESTAMP_NTZ'{self.ctx.run_ts}' AS loaded_at, {self.today} AS first_loaded_on
            FROM {self.now(f'{name}_changes')} WHERE counts""")
        return self._keep(name, self._merge(name, self.prior[name], new, [s.key], ("first_loaded_on",)))

    def _build_rejected_records(self) -> DataFrame:
        found = self.spark.sql(" UNION ALL ".join(f"""
            SELECT batch_id, '{SCREENINGS[name].source}' AS source_table, record_key, hit.reason AS rejection_reason, hit.payload AS record_payload,
                   TIMESTAMP_NTZ'{self.ctx.run_ts}' AS rejected_at
            FROM (SELECT batch_id, record_key, explode(rejects) AS hit FROM {self.now(f'{name}_changes')})""" for name in wh.STAGING_TABLES))
        return self._keep("rejected_records", wh.new_rejects(found, self.prior.get("rejected_records")) if self.landed_again else found)

    # -- dimensions
    def _versions(self, name: str, staging: str, attributes, record_hash: str) -> DataFrame:
        """The type 2 dimension after the day's changed rows; other keys keep their versions."""
        key, number, base = wh.STAGING_KEYS[staging], wh.KEY_COLUMNS[name], self.key_bases[name]
        buckets, listed = bucket_count(self.spark), ", ".join(attributes)
        differs = "n.record_hash <> d.record_hash"
        return self._keep(name, self.spark.sql(f"""
            WITH new AS (SELECT {key}, {listed}, {record_hash} AS record_hash
                         FROM (SELECT {', '.join(SCREENINGS[staging].types)} FROM {self.now(f'{staging}_changes')} WHERE counts)),
            compared AS (SELECT d.*, n.{key} IS NOT NULL AND {differs} AND d.effective_from < {self.today} AS closes,
                                n.{key} IS NOT NULL AND {differs} AND d.effective_from >= {self.today} AS renewed, n AS n
                         FROM {self.before(name)} d LEFT JOIN (SELECT *, struct(*) AS n FROM new) n ON d.is_current = 1 AND d.{key} = n.{key}),
            stays AS (SELECT d.{key} FROM {self.before(name)} d JOIN new n ON d.is_current = 1 AND d.{key} = n.{key}
                      WHERE NOT ({differs}) OR d.effective_from >= {self.today})
            SELECT {number}, {key}, {', '.join(f'IF(renewed, n.{c}, {c}) AS {c}' for c in attributes)}, effective_from,
                   IF(closes, date_sub({self.today}, 1), effective_to) AS effective_to, IF(closes, 0, is_current) AS is_current,
                   IF(renewed, n.record_hash, record_hash) AS record_hash FROM compared
            UNION ALL
            SELECT {base} + row_number() OVER (PARTITION BY pmod(xxhash64({key}), {buckets}) ORDER BY {key}) * {buckets}L + pmod(xxhash64({key}), {buckets}),
                   {key}, {listed}, {self.today}, CAST(NULL AS date), 1, record_hash FROM new LEFT ANTI JOIN stays USING ({key})"""))

    def _build_dim_customer(self) -> DataFrame:
        text = ", ".join(f"coalesce(CAST({c} AS string), '')" for c in CUSTOMER_TRACKED)
        return self._versions("dim_customer", "customers_clean", CUSTOMER_ATTRIBUTES, f"sha2(concat_ws('|', {text}), 256)")

    def _build_dim_product(self) -> DataFrame:
        values = f"to_json(struct({', '.join(PRODUCT_TRACKED)}), map('ignoreNullFields', 'false'))"
        return self._versions("dim_product", "products_clean", PRODUCT_ATTRIBUTES, f"sha2({values}, 256)")

    # -- facts
    def _same_stores(self) -> bool:
        return self.fresh_raw.get("raw_stores") is None

    def _build_sales_lines(self) -> DataFrame:
        """Clean lines whose sale the day changes: by a new line, order, or version of its customer or product."""
        changed = lambda name, alias, key: (f"EXISTS (SELECT 1 FROM {self.now(f'{name}_changes')} c WHERE c.counts AND c.{key} = {alias}.{key})")
        version = lambda name, alias, key: (f"EXISTS (SELECT 1 FROM {self.now(name)} v WHERE v.is_current = 1 AND v.effective_from = {self.today}"
                                            f" AND v.{key} = {alias}.{key})")
        return self._keep("sales_lines", self.spark.sql(f"""
            SELECT {', '.join(ITEM_COLUMNS)} FROM {self.now('order_items_clean')} i
            WHERE {changed('order_items_clean', 'i', 'order_item_id')} OR {version('dim_product', 'i', 'product_id')} OR i.order_id IN (
                SELECT order_id FROM {self.now('orders_clean')} o
                WHERE {changed('orders_clean', 'o', 'order_id')} OR {version('dim_customer', 'o', 'customer_id')})"""))

    def _build_fact_sales(self) -> DataFrame:
        if not self._same_stores():  # a store that comes late brings its sales with it
            return super()._build_fact_sales()
        return self._sales("sales_lines")

    def _build_fact_returns(self) -> DataFrame:
        if not self._same_stores():
            return super()._build_fact_returns()
        touched = self.spark.sql(f"""
            SELECT {', '.join(RETURN_COLUMNS)} FROM {self.now('returns_clean')} r
            WHERE EXISTS (SELECT 1 FROM {self.now('returns_clean_changes')} c WHERE c.counts AND c.return_id = r.return_id)
               OR EXISTS (SELECT 1 FROM {self.now('sales_lines')} i WHERE i.order_item_id = r.order_item_id)""")
        return self._fact("fact_returns", facts.returns_fact(
            touched, self["order_items_clean"], self["orders_clean"], self["dim_customer"], self["dim_product"], self["dim_store"]), ["return_id"])
