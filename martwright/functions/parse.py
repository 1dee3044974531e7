"""Typing of landed text.

Casts run under ANSI rules, so an unparseable number, date or timestamp fails
the job instead of silently becoming NULL. Numbers are first read at high
precision so that signs can be judged before rounding; rounding to the column
scale is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,10)"
ISO_TIMESTAMP = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(c) -> Column:
    """Text as an exact decimal with ten places, before any rounding."""
    return _col(c).cast(EXACT)


def money(c, precision: int = 12) -> Column:
    """Text as money with two places, rounded half away from zero."""
    return F.round(number(c), 2).cast(f"decimal({precision},2)")


def date(c) -> Column:
    return _col(c).cast("date")


def timestamp(c) -> Column:
    return _col(c).cast("timestamp_ntz")


def required_timestamp(c, what: str) -> Column:
    """An ISO date and time without a zone that must be present; anything else fails the job."""
    col = _col(c)
    return (F.when(col.isNull(), F.raise_error(F.lit(f"{what} is NULL")))
            .when(~col.rlike(ISO_TIMESTAMP), F.raise_error(F.concat(F.lit(f"{what} is not an ISO timestamp: "), col)))
            .otherwise(timestamp(col)))


def readable_timestamp(c) -> Column:
    """Whether text is an ISO date and time without a zone and names a real one; False for NULL."""
    col = _col(c)
    return F.coalesce(col.rlike(ISO_TIMESTAMP) & col.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def to_second(ts: Column) -> Column:
    """Cuts a timestamp without zone to the whole second, independent of the session zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.second(ts))


# The same conversions as SQL text, for wide projections built in one call.
def money_sql(c: str, precision: int = 12) -> str:
    return f"CAST(round(CAST(`{c}` AS {EXACT}), 2) AS decimal({precision},2)) AS `{c}`"


def whole_sql(c: str) -> str:
    return f"CAST(round(CAST(`{c}` AS {EXACT}), 0) AS bigint) AS `{c}`"


def date_sql(c: str) -> str:
    return f"CAST(`{c}` AS date) AS `{c}`"


def timestamp_sql(c: str) -> str:
    return f"CAST(`{c}` AS timestamp_ntz) AS `{c}`"
