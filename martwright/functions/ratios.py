"""Ratios and percentages rounded to two places, half away from zero.

Both sides are brought to decimal(26,4) before dividing, which leaves Spark
twelve decimal places in the quotient, so the final rounding to two places is
exact for any realistic money or unit total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORK = "decimal(26,4)"


def rounded_ratio(num: Column, den: Column, scale: int = 2, precision: int = 14) -> Column:
    """round(num / den, 2); NULL when den is 0 or NULL."""
    d = den.cast(_WORK)
    q = F.try_divide(num.cast(_WORK), F.when(d != 0, d))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def percentage(num: Column, den: Column, precision: int = 14) -> Column:
    """round(100 * num / den, 2); NULL when den is 0 or NULL."""
    return rounded_ratio(num.cast(_WORK) * F.lit(100), den, 2, precision)
