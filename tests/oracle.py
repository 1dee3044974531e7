"""Helpers to compare a Spark query with its DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from martwright.plans.reference_sql import reference_sql

FEED_TABLES = ("raw_customers", "raw_products", "raw_stores", "raw_sales_targets", "raw_orders",
               "raw_order_items", "raw_returns")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return format(Decimal(repr(v)).normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def rows_of_spark(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def rows_of_duck(con, sql: str, columns) -> Counter:
    tbl = con.sql(sql).to_arrow_table()
    data = tbl.select(list(columns)).to_pylist()
    return Counter(tuple(_norm(r[c]) for c in columns) for r in data)


def compare(spark_df, con, name: str) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB)."""
    s = rows_of_spark(spark_df)
    d = rows_of_duck(con, reference_sql(name), spark_df.columns)
    return s - d, d - s
