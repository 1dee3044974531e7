"""Marts: aggregates of the facts, rebuilt in full on every refresh.

Facts dated outside the calendar drop out. The calendar is a contiguous day
range, so that test is a range predicate on ``date_key``, which reaches the
Parquet scan (and prunes year partitions of a year-partitioned fact).
Aggregations run partial-then-final, so a store or customer holding a large
share of sales is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.context import CALENDAR_END, CALENDAR_START
from martwright.functions.dates import date_of_key, key_of, month_of_key, year_of_key
from martwright.functions.ratios import percentage, rounded_ratio
from martwright.operators.dimensions import current_versions

SUM = "decimal(18,2)"


def in_calendar(c: str = "date_key", start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    return F.col(c).between(key_of(start), key_of(end))


def _sum(c: str, alias: str) -> Column:
    return F.sum(c).cast(SUM).alias(alias)


def daily_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per day, store and channel: sums of gross, net, profit and units; distinct orders and customers."""
    agg = (sales.where(in_calendar())
           .groupBy("date_key", "store_id", "channel_code")
           .agg(_sum("gross_amount", "gross_sales"), _sum("net_amount", "net_sales"),
                _sum("profit_amount", "profit"),
                F.countDistinct("order_id").alias("order_count"),
                F.countDistinct("customer_id").alias("customer_count"),
                F.sum("quantity").cast("bigint").alias("units_sold")))
    return (agg.join(stores.select("store_id", "store_name"), "store_id", "left")
            .select(date_of_key(F.col("date_key")).alias("sales_date"), "store_id", "store_name",
                    "channel_code", "gross_sales", "net_sales", "profit", "order_count",
                    "customer_count", "units_sold"))


def approx_daily_customers(sales: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Per day, store and channel: HyperLogLog estimates of distinct customers and orders.

    With 2^14 registers the relative standard deviation is below 1%, so the estimates stay within 5% of
    the exact counts. A sketch takes only as much room as its group needs, and the sketches of all tasks are merged.
    """
    def estimate(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_registers)).cast("bigint")

    return (sales.where(in_calendar())
            .groupBy("date_key", "store_id", "channel_code")
            .agg(estimate("customer_id").alias("customers_estimate"),
                 estimate("order_id").alias("orders_estimate"))
            .select(date_of_key(F.col("date_key")).alias("sales_date"), "store_id", "channel_code",
                    "customers_estimate", "orders_estimate"))


def monthly_product_performance(sales: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Per year, month and product with sales: revenue, profit, units sold and returned, return rate."""
    sold = (sales.where(in_calendar())
            .groupBy(year_of_key(F.col("date_key")).alias("year"),
                     month_of_key(F.col("date_key")).alias("month"), "product_id")
            .agg(_sum("net_amount", "revenue"), _sum("profit_amount", "profit"),
                 F.sum("quantity").cast("bigint").alias("units_sold")))
    returned = (returns.where(in_calendar("return_date_key"))
                .groupBy(year_of_key(F.col("return_date_key")).alias("year"),
                         month_of_key(F.col("return_date_key")).alias("month"), "product_id")
                .agg(F.sum("return_quantity").cast("bigint").alias("units_returned")))
    names = current_versions(products).select("product_id", "product_name", "category")
    df = (sold.join(returned, ["year", "month", "product_id"], "left")
          .withColumn("units_returned", F.coalesce(F.col("units_returned"), F.lit(0)).cast("bigint"))
          .join(names, "product_id", "left"))
    return df.select("year", "month", "product_id", "product_name", "category", "revenue", "profit",
                     "units_sold", "units_returned",
                     percentage(F.col("units_returned"), F.col("units_sold")).alias("return_rate"))


def customer_360(sales: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer with a sale in the calendar: value, orders, dates, preferred category, return rate."""
    base = (sales.where(in_calendar())
            .groupBy("customer_id")
            .agg(_sum("net_amount", "total_spent"),
                 F.countDistinct("order_id").alias("total_orders"),
                 F.min("date_key").alias("_first"), F.max("date_key").alias("_last"),
                 F.sum("quantity").alias("_units")))
    cats = current_versions(products).select("product_id", "category")
    per_cat = (sales.join(cats, "product_id")
               .groupBy("customer_id", "category")
               .agg(F.sum("net_amount").alias("_cat_net")))
    # Greatest sum first, a NULL sum ahead of all, then the smallest category text.
    rank = F.struct(F.col("_cat_net").isNotNull().alias("_has"), (-F.col("_cat_net")).alias("_neg"),
                    F.col("category").alias("_cat"))
    preferred = (per_cat.groupBy("customer_id")
                 .agg(F.min(rank).alias("_best"))
                 .select("customer_id", F.col("_best._cat").alias("preferred_category")))
    returned = returns.groupBy("customer_id").agg(F.sum("return_quantity").alias("_returned"))
    df = base.join(preferred, "customer_id", "left").join(returned, "customer_id", "left")
    return df.select(
        "customer_id", F.col("total_spent").alias("lifetime_value"),
        F.col("total_orders").cast("bigint").alias("total_orders"), "total_spent",
        rounded_ratio(F.col("total_spent"), F.col("total_orders")).alias("average_order_value"),
        date_of_key(F.col("_first")).alias("first_order_date"),
        date_of_key(F.col("_last")).alias("last_order_date"),
        "preferred_category",
        percentage(F.coalesce(F.col("_returned"), F.lit(0)), F.col("_units")).alias("return_rate"))


def store_target_performance(targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Per target row in the calendar: actual net sales of the store and month against the target."""
    actual = (sales.where(in_calendar())
              .groupBy("store_id", (F.floor(F.col("date_key") / 100) * 100 + 1).cast("int").alias("month_date_key"))
              .agg(F.sum("net_amount").alias("_actual")))
    t = targets.where(in_calendar("month_date_key"))
    df = t.join(actual, ["store_id", "month_date_key"], "left") \
          .withColumn("actual_sales", F.coalesce(F.col("_actual"), F.lit(0)).cast(SUM))
    return df.select(
        "store_id", year_of_key(F.col("month_date_key")).alias("year"),
        month_of_key(F.col("month_date_key")).alias("month"), "actual_sales", "sales_target",
        (F.col("actual_sales") - F.col("sales_target")).cast(SUM).alias("target_variance"),
        percentage(F.col("actual_sales"), F.col("sales_target")).alias("target_achievement_percentage"))


def monthly_sales_summary(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per year, month and store: revenue, profit, units and distinct orders."""
    agg = (sales.where(in_calendar())
           .groupBy(year_of_key(F.col("date_key")).alias("year_number"),
                    month_of_key(F.col("date_key")).alias("month_number"), "store_id")
           .agg(_sum("net_amount", "revenue"), _sum("profit_amount", "profit"),
                F.sum("quantity").cast("bigint").alias("units_sold"),
                F.countDistinct("order_id").alias("order_count")))
    return (agg.join(stores.select("store_id", "store_name"), "store_id", "left")
            .select("year_number", "month_number", "store_id", "store_name", "revenue", "profit",
                    "units_sold", "order_count"))


def id_totals(by_year: DataFrame, column: str, value: str, start: dt.date, end: dt.date) -> DataFrame:
    """Number of facts and total net sales of one id between two days, both included; exactly one row.

    ``by_year`` is the fact in its yearly layout, of which this reads the years in question only.
    """
    return (by_year.where(F.col("year").between(start.year, end.year) & (F.col(column) == value) & in_calendar("date_key", start, end))
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("net_amount").cast("decimal(24,2)").alias("net_total")))


def sales_totals(sales: DataFrame, store_id: str) -> DataFrame:
    """Number of facts and total net sales of one store; exactly one row."""
    return (sales.where(F.col("store_id") == store_id)
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("net_amount").cast("decimal(24,2)").alias("net_total"))
            .select(F.lit(store_id).alias("store_id"), "fact_rows", "net_total"))
