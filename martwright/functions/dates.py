"""Date keys and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """yyyymmdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def date_of_key(k: Column) -> Column:
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def year_of_key(k: Column) -> Column:
    return F.floor(k / 10000).cast("int")


def month_of_key(k: Column) -> Column:
    return (F.floor(k / 100) % 100).cast("int")
