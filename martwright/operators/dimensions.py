"""Dimensions: calendar, stores (type 1), channels, statuses, customers and products (type 2)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.context import CALENDAR_END, CALENDAR_START
from martwright.functions import parse
from martwright.functions.dates import date_key
from martwright.operators.keys import assign_keys, largest_key
from martwright.operators.latest import keep_latest
from martwright.operators.scd2 import exact_values_hash, joined_text_hash, scd2
from martwright.operators.upsert import upsert

# Sales channels: key, code, name.
CHANNELS = [
    (1, "WEB", "Website"),
    (2, "MOBILE", "Mobile App"),
    (3, "STORE", "Physical Store"),
    (4, "PARTNER", "Partner Marketplace"),
]
# Order statuses: key, code, description.
ORDER_STATUSES = [
    (1, "PLACED", "Order placed by customer"),
    (2, "SHIPPED", "Order shipped to customer"),
    (3, "DELIVERED", "Order delivered successfully"),
    (4, "CANCELLED", "Order cancelled before fulfillment"),
    (5, "RETURNED", "Order returned by customer"),
]
DEFAULT_CHANNEL = "WEB"

CUSTOMER_TRACKED = ("first_name", "last_name", "email", "city", "customer_segment")
CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "email", "phone", "city", "country",
                       "customer_segment", "registration_date")
PRODUCT_TRACKED = ("product_name", "category", "subcategory", "brand", "unit_cost", "list_price")
PRODUCT_ATTRIBUTES = ("product_name", "category", "subcategory", "brand", "supplier_id",
                      "unit_cost", "list_price")
STORE_ATTRIBUTES = ("store_name", "store_type", "city", "country", "region", "opening_date")


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day with the date dimension's attributes (ISO week, upper-case names)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date"))
    d = F.col("full_date")
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    return days.select(
        date_key(d).alias("date_key"), d,
        F.dayofmonth(d).alias("day_number"),
        F.upper(F.date_format(d, "EEEE")).alias("day_name"),
        F.weekofyear(d).alias("week_number"),
        F.month(d).alias("month_number"),
        F.upper(F.date_format(d, "MMMM")).alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
        F.when(dow.isin(1, 7), "Y").otherwise("N").alias("is_weekend"),
        F.lit("N").alias("is_holiday"))


def channels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CHANNELS, "channel_key int, channel_code string, channel_name string")


def order_statuses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ORDER_STATUSES, "status_key int, status_code string, status_description string")


def load_stores(landed_stores: DataFrame, current: DataFrame | None = None,
                base_key: int | None = None) -> DataFrame:
    """Type 1 store dimension: the latest landed extract wins per store; store_key is kept."""
    latest = keep_latest(landed_stores.select("store_id", *STORE_ATTRIBUTES[:-1], "opening_date",
                                              "ingestion_timestamp"),
                         "store_id", ["ingestion_timestamp"])
    src = latest.select("store_id", *STORE_ATTRIBUTES[:-1],
                        parse.date("opening_date").alias("opening_date"))
    cols = ["store_key", "store_id", *STORE_ATTRIBUTES]
    if current is None:
        return assign_keys(src, "store_key", ["store_id"], 0).select(*cols)
    known = src.join(current.select("store_id", "store_key"), "store_id")
    new = assign_keys(src.join(current.select("store_id"), "store_id", "left_anti"),
                      "store_key", ["store_id"],
                      base_key if base_key is not None else largest_key(current, "store_key"))
    return upsert(current, known.unionByName(new.select(*known.columns)).select(*cols), "store_id")


def load_customers(clean: DataFrame, current: DataFrame | None, run_date: dt.date,
                   base_key: int | None = None) -> DataFrame:
    return scd2(current, clean, "customer_id", "customer_key", CUSTOMER_ATTRIBUTES,
                joined_text_hash(CUSTOMER_TRACKED), run_date, base_key)


def load_products(clean: DataFrame, current: DataFrame | None, run_date: dt.date,
                  base_key: int | None = None) -> DataFrame:
    return scd2(current, clean, "product_id", "product_key", PRODUCT_ATTRIBUTES,
                exact_values_hash(PRODUCT_TRACKED), run_date, base_key)


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current") == 1)
