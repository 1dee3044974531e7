"""Staging: screen landed rows, quarantine the bad ones, keep the latest valid row per key.

Filtering comes before deduplication, so the latest *valid* row wins and a newer
rejected row never displaces an older accepted one. Each ``accept_`` function
returns the accepted landed rows and the rejects, each ``stage_`` function
``(clean, rejects)``; parents are the clean tables of the same run, so a
bad customer cascades to its orders, lines and returns. Text is copied as landed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import parse
from martwright.functions.rules import currency_sql, email_sql
from martwright.operators.latest import keep_latest
from martwright.operators.screen import Rule, null_key_row_id, rejects

CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "city", "country",
                    "registration_date", "customer_segment", "updated_at")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "subcategory", "brand", "supplier_id",
                   "unit_cost", "list_price", "active_flag", "updated_at")
ORDER_COLUMNS = ("order_id", "customer_id", "store_id", "order_date", "order_status", "currency",
                 "total_amount", "created_at", "updated_at")
ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                "discount_amount", "tax_amount")
RETURN_COLUMNS = ("return_id", "order_item_id", "return_date", "return_reason", "return_quantity",
                  "refund_amount")

# Reason texts of the quarantine log, per source table.
R_CUSTOMER_ID_NULL = "customer_id is NULL"
R_BAD_EMAIL = "invalid email format"
R_LIST_PRICE = "list_price is negative"
R_UNIT_COST = "unit_cost is negative"
R_CATEGORY = "category is NULL"
R_ORDER_CUSTOMER_NULL = "customer_id is NULL"
R_FUTURE = "order_date is in the future"
R_CURRENCY = "unknown currency"
R_NO_CUSTOMER = "customer_id not found in CUSTOMERS_CLEAN"
R_QUANTITY = "quantity is <= 0"
R_UNIT_PRICE = "unit_price is negative"
R_NO_ORDER = "order_id not found in ORDERS_CLEAN"
R_NO_PRODUCT = "product_id not found in PRODUCTS_CLEAN"
R_RETURN_QUANTITY = "return_quantity is <= 0"
R_REFUND = "refund_amount is negative"
R_NO_ITEM = "order_item_id not found in ORDER_ITEMS_CLEAN"


LANDED_ON = "to_date(ingestion_timestamp)"


def _missing(flag: str) -> str:
    """The parent isn't there, or came after the row had landed."""
    return f"NOT {flag} OR coalesce({flag}_since > {LANDED_ON}, false)"


def _number(c: str) -> str:
    return f"CAST({c} AS {parse.EXACT})"


@dataclass(frozen=True)
class Parent:
    """A clean table that must hold the row's ``key``; ``flag`` names the column that says so."""
    table: str
    key: str
    flag: str


@dataclass(frozen=True)
class Screening:
    """What staging does with the landed rows of one feed, as SQL over their text.

    ``sound`` is what a row itself must fulfil to be accepted. ``due`` is the day before which it can't be, and ``parents`` must
    be there. ``rules`` list (reason, violated when, fields shown); ``{today}`` is the day on which a row is judged.
    """
    source: str
    key: str
    columns: tuple[str, ...]
    types: tuple[str, ...]
    sound: str
    rules: tuple[tuple[str, str, tuple[str, ...]], ...]
    parents: tuple[Parent, ...] = ()
    due: str = ""
    updated: bool = False  # the latest ``updated_at`` wins, then the latest delivery; otherwise the latest delivery alone


# How the columns of each clean table are typed.
CUSTOMER_TYPES = ("customer_id", "first_name", "last_name", "email", "phone", "city", "country",
                  parse.date_sql("registration_date"), "customer_segment", parse.timestamp_sql("updated_at"))
PRODUCT_TYPES = ("product_id", "product_name", "category", "subcategory", "brand", "supplier_id",
                 parse.money_sql("unit_cost"), parse.money_sql("list_price"), "active_flag",
                 parse.timestamp_sql("updated_at"))
ORDER_TYPES = ("order_id", "customer_id", "store_id", parse.date_sql("order_date"), "order_status", "currency",
               parse.money_sql("total_amount", 14), parse.timestamp_sql("created_at"),
               parse.timestamp_sql("updated_at"))
ITEM_TYPES = ("order_item_id", "order_id", "product_id", parse.whole_sql("quantity"),
              parse.money_sql("unit_price"), parse.money_sql("discount_amount"), parse.money_sql("tax_amount"))
RETURN_TYPES = ("return_id", "order_item_id", parse.date_sql("return_date"), "return_reason",
                parse.whole_sql("return_quantity"), parse.money_sql("refund_amount"))


SCREENINGS = {
    "customers_clean": Screening(
        "RAW.CUSTOMERS", "customer_id", CUSTOMER_COLUMNS, CUSTOMER_TYPES, f"customer_id IS NOT NULL AND {email_sql('email')}", (
            (R_CUSTOMER_ID_NULL, "customer_id IS NULL", ("first_name", "last_name", "email")),
            (R_BAD_EMAIL, f"customer_id IS NOT NULL AND NOT {email_sql('email')}", ("email",))), updated=True),
    "products_clean": Screening(
        "RAW.PRODUCTS", "product_id", PRODUCT_COLUMNS, PRODUCT_TYPES,
        f"category IS NOT NULL AND {_number('list_price')} >= 0 AND {_number('unit_cost')} >= 0", (
            (R_LIST_PRICE, f"{_number('list_price')} < 0", ("list_price",)),
            (R_UNIT_COST, f"{_number('unit_cost')} < 0", ("unit_cost",)),
            (R_CATEGORY, "category IS NULL", ("category",))), updated=True),
    "orders_clean": Screening(
        "RAW.ORDERS", "order_id", ORDER_COLUMNS, ORDER_TYPES, f"{currency_sql('currency')} AND order_date IS NOT NULL", (
            (R_ORDER_CUSTOMER_NULL, "customer_id IS NULL", ("customer_id",)),
            (R_FUTURE, "CAST(order_date AS date) > {today}", ("order_date",)),
            (R_CURRENCY, f"currency IS NOT NULL AND NOT {currency_sql('currency')}", ("currency",)),
            (R_NO_CUSTOMER, f"customer_id IS NOT NULL AND ({_missing('_has_customer')})", ("customer_id",))),
        (Parent("customers_clean", "customer_id", "_has_customer"),), "CAST(order_date AS date)", updated=True),
    "order_items_clean": Screening(
        "RAW.ORDER_ITEMS", "order_item_id", ITEM_COLUMNS, ITEM_TYPES, f"{_number('quantity')} > 0 AND {_number('unit_price')} >= 0", (
            (R_QUANTITY, f"{_number('quantity')} <= 0", ("quantity",)),
            (R_UNIT_PRICE, f"{_number('unit_price')} < 0", ("unit_price",)),
            (R_NO_ORDER, _missing("_has_order"), ("order_id",)),
            (R_NO_PRODUCT, _missing("_has_product"), ("product_id",))),
        (Parent("orders_clean", "order_id", "_has_order"), Parent("products_clean", "product_id", "_has_product"))),
    "returns_clean": Screening(
        "RAW.RETURNS", "return_id", RETURN_COLUMNS, RETURN_TYPES, f"{_number('return_quantity')} > 0 AND {_number('refund_amount')} >= 0", (
            (R_RETURN_QUANTITY, f"{_number('return_quantity')} <= 0", ("return_quantity",)),
            (R_REFUND, f"{_number('refund_amount')} < 0", ("refund_amount",)),
            (R_NO_ITEM, _missing("_has_item"), ("order_item_id",))),
        (Parent("order_items_clean", "order_item_id", "_has_item"),)),
}


#: What decides between accepted rows of a key in the feeds that carry ``updated_at``.
LATEST_FIRST = ("updated_at", "ingestion_timestamp")


def _timed(df: DataFrame) -> DataFrame:
    """Rows with ``updated_at`` as a timestamp, which orders them and takes less room than its text when they move."""
    return df.withColumn("updated_at", parse.timestamp("updated_at"))


def _with_parent(df: DataFrame, key: str, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Adds a boolean ``flag``: the row's ``fk`` is a key of ``parent`` (False for NULL).

    The parent holds one row per key, so the left join never multiplies rows. A
    NULL ``fk`` is replaced in the join key by a value that matches nothing and is
    spread by the row's own ``key``, so many NULLs never meet in one task. It is worked
    out for the join alone: rows aren't moved with a second copy of ``fk``.

    A parent may say ``since`` when it is there; ``<flag>_since`` takes it over.
    """
    jk = F.coalesce(F.col(fk), F.concat(F.lit("\u0000"), F.col(key)))
    dated = "since" in parent.columns
    keys = parent.select(F.col(pk).alias("_jk"), F.lit(True).alias(flag), *([F.col("since").alias(f"{flag}_since")] if dated else []))
    joined = df.join(keys, jk == F.col("_jk"), "left").drop("_jk").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return joined if dated else joined.withColumn(f"{flag}_since", F.lit(None).cast("date"))


def _rules(name: str, today: str = "") -> list[Rule]:
    return [Rule(reason, F.expr(violated.replace("{today}", today)), payload) for reason, violated, payload in SCREENINGS[name].rules]


def _accept(name: str, raw: DataFrame, parents=(), run_date: dt.date | None = None, judged_on: str | None = None) -> tuple[DataFrame, DataFrame]:
    screening, today = SCREENINGS[name], f"DATE'{run_date}'"
    landed = _require_key(raw, screening.key)
    df = _timed(landed) if screening.updated else landed
    # Each parent's rule reads the few fields that it is about, so only these meet the parent a second time.
    of_parent = {p.flag: [] for p in screening.parents}
    own = []
    for rule, (_, violated, _) in zip(_rules(name, judged_on or today), screening.rules):
        next((of_parent[flag] for flag in of_parent if flag in violated), own).append(rule)
    rej = rejects(landed, own, screening.source, screening.key)
    for parent, table in zip(screening.parents, parents):
        fields = (landed, screening.key, parent.key, table, parent.key, parent.flag)
        rej = rej.unionByName(rejects(_with_parent(*fields), of_parent[parent.flag], screening.source, screening.key))
        df = _with_parent(df, *fields[1:])
    accepted = " AND ".join([screening.sound, *(p.flag for p in screening.parents), *([f"{screening.due} <= {today}"] if screening.due else [])])
    return df.where(accepted), rej


def accept_customers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    rules, source = _rules("customers_clean"), SCREENINGS["customers_clean"].source
    with_id = raw.where(F.col("customer_id").isNotNull())
    null_id = raw.where(F.col("customer_id").isNull())
    rej = rejects(with_id, rules[1:], source, "customer_id").unionByName(
        rejects(null_id, rules[:1], source, "customer_id", null_key_row_id("customer_id")))
    return _timed(with_id.where(SCREENINGS["customers_clean"].sound)), rej


def stage_customers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rej = accept_customers(raw)
    clean = keep_latest(accepted.select(*CUSTOMER_COLUMNS, "ingestion_timestamp"), "customer_id", LATEST_FIRST)
    return clean.selectExpr(*CUSTOMER_TYPES), rej


def _require_key(df: DataFrame, key: str) -> DataFrame:
    """Fails the job on a NULL key where the feed promises one."""
    return df.withColumn(key, F.when(F.col(key).isNull(), F.raise_error(F.lit(f"{key} is NULL")))
                         .otherwise(F.col(key)))


def accept_products(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _accept("products_clean", raw)


def stage_products(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rej = accept_products(raw)
    clean = keep_latest(accepted.select(*PRODUCT_COLUMNS, "ingestion_timestamp"), "product_id", LATEST_FIRST)
    return clean.selectExpr(*PRODUCT_TYPES), rej


def accept_orders(raw: DataFrame, customers: DataFrame, run_date: dt.date, judged_on: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Orders that are acceptable by ``run_date``, and rejects as of the day ``judged_on`` (SQL; ``run_date`` by default)."""
    return _accept("orders_clean", raw, [customers], run_date, judged_on)


def stage_orders(raw: DataFrame, customers: DataFrame, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    accepted, rej = accept_orders(raw, customers, run_date)
    clean = keep_latest(accepted.select(*ORDER_COLUMNS, "ingestion_timestamp"), "order_id", LATEST_FIRST)
    return clean.selectExpr(*ORDER_TYPES), rej


def accept_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _accept("order_items_clean", raw, [orders, products])


def stage_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rej = accept_order_items(raw, orders, products)
    clean = keep_latest(accepted.select(*ITEM_COLUMNS, "ingestion_timestamp"), "order_item_id",
                        ["ingestion_timestamp"])
    return clean.selectExpr(*ITEM_TYPES), rej


def accept_returns(raw: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _accept("returns_clean", raw, [items])


def stage_returns(raw: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rej = accept_returns(raw, items)
    clean = keep_latest(accepted.select(*RETURN_COLUMNS, "ingestion_timestamp"), "return_id",
                        ["ingestion_timestamp"])
    return clean.selectExpr(*RETURN_TYPES), rej
