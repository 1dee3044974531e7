"""Facts: line measures, sales, returns and monthly store targets.

Each fact row carries both the surrogate keys of the versions it is bound to and
the business ids, so marts aggregate without joining back to the dimensions.
The fixed-size lookups (statuses, channels) are broadcast; stores, customers
and products grow with the data and are left to adaptive execution, which
broadcasts them only when their measured size is small and otherwise splits
skewed keys of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import parse
from martwright.functions.dates import date_key
from martwright.operators.dimensions import CHANNELS, DEFAULT_CHANNEL, current_versions
from martwright.operators.latest import keep_latest

MONEY = "decimal(14,2)"

# Every sale goes through the default channel; its key is fixed by the channel list.
DEFAULT_CHANNEL_KEY = next(k for k, code, _ in CHANNELS if code == DEFAULT_CHANNEL)

SALES_COLUMNS = ("order_item_id", "order_id", "date_key", "customer_key", "customer_id",
                 "product_key", "product_id", "store_key", "store_id", "channel_key", "channel_code",
                 "status_key", "order_status", "quantity", "unit_price", "gross_amount",
                 "discount_amount", "tax_amount", "net_amount", "cost_amount", "profit_amount")
RETURN_COLUMNS = ("return_id", "order_item_id", "return_date_key", "customer_key", "customer_id",
                  "product_key", "product_id", "store_key", "store_id", "return_quantity",
                  "refund_amount", "return_reason")
TARGET_COLUMNS = ("store_key", "store_id", "month_date_key", "sales_target", "profit_target")


def line_measures(df: DataFrame) -> DataFrame:
    """Adds gross, net, cost and profit; net and profit include tax.

    Needs quantity, unit_price, discount_amount, tax_amount and unit_cost. A NULL
    discount or tax makes net and profit NULL. Exact decimals, never rounded.
    """
    q = F.col("quantity").cast("decimal(20,0)")
    gross = (q * F.col("unit_price")).cast(MONEY)
    net = (gross - F.col("discount_amount") + F.col("tax_amount")).cast(MONEY)
    cost = (q * F.col("unit_cost")).cast(MONEY)
    return df.withColumns({"gross_amount": gross, "net_amount": net, "cost_amount": cost,
                           "profit_amount": (net - cost).cast(MONEY)})


def sales_fact(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
               stores: DataFrame, statuses: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per clean line whose order is clean, with a known store and status.

    Lines are bound to the current customer and product versions; every sale is
    sold through the default channel. Lines failing a lookup drop silently.
    ``channels`` is accepted for symmetry with the other lookups; the default
    channel's key is fixed. Lines that have a ``sales_key`` keep it.

    Orders meet everything that they alone decide before they meet their lines,
    so that the many wide lines move once.
    """
    o = orders.select("order_id", "customer_id", "store_id", "order_status",
                      date_key(F.col("order_date")).alias("date_key"))
    c = current_versions(customers).select("customer_id", "customer_key")
    p = current_versions(products).select("product_id", "product_key", "unit_cost")
    s = stores.select("store_id", "store_key")
    st = F.broadcast(statuses.select(F.col("status_code").alias("order_status"), "status_key"))
    sold = o.join(st, "order_status").join(s, "store_id").join(c, "customer_id")
    df = (items.join(sold, "order_id")
          .join(p, "product_id")
          .withColumn("channel_code", F.lit(DEFAULT_CHANNEL))
          .withColumn("channel_key", F.lit(DEFAULT_CHANNEL_KEY)))
    return line_measures(df).select(*SALES_COLUMNS, *(c for c in items.columns if c == "sales_key"))


def returns_fact(returns: DataFrame, items: DataFrame, orders: DataFrame, customers: DataFrame,
                 products: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per clean return reaching a clean line, a clean order and a known store."""
    i = items.select("order_item_id", "order_id", "product_id")
    o = orders.select("order_id", "customer_id", "store_id")
    c = current_versions(customers).select("customer_id", "customer_key")
    p = current_versions(products).select("product_id", "product_key")
    s = stores.select("store_id", "store_key")
    df = (returns.join(i, "order_item_id").join(o, "order_id").join(s, "store_id")
          .join(p, "product_id").join(c, "customer_id")
          .withColumn("return_date_key", date_key(F.col("return_date"))))
    return df.select(*RETURN_COLUMNS)


def month_key() -> Column:
    """The date key of a landed target's month."""
    return F.concat(F.col("year"), F.lpad(F.col("month"), 2, "0"), F.lit("01")).cast("int")


def targets_fact(landed_targets: DataFrame, stores: DataFrame) -> DataFrame:
    """Latest delivered target per store and month, for stores of the store dimension."""
    t = landed_targets.select("store_id", month_key().alias("month_date_key"),
                              "sales_target", "profit_target", "ingestion_timestamp")
    latest = keep_latest(t, ["store_id", "month_date_key"], ["ingestion_timestamp"])
    return (latest.join(stores.select("store_id", "store_key"), "store_id")
            .select("store_key", "store_id", "month_date_key",
                    parse.money("sales_target", 14).alias("sales_target"),
                    parse.money("profit_target", 14).alias("profit_target")))
