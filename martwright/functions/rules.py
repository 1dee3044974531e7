"""What staging and the quality checks accept in a field, as predicates that are never NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email shape accepted by staging. It must match the whole text, so the pattern
# ends with \z: a trailing newline or space fails.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Currencies the warehouse accepts, compared exactly (case and spaces matter).
KNOWN_CURRENCIES = ("USD", "EUR", "GBP")



def email_sql(column: str) -> str:
    return f"coalesce({column} RLIKE r'{EMAIL_PATTERN}', false)"


def currency_sql(column: str) -> str:
    return f"coalesce({column} IN {KNOWN_CURRENCIES}, false)"


def accepted_email(column: str) -> Column:
    return F.expr(email_sql(column))


def accepted_currency(column: str) -> Column:
    return F.expr(currency_sql(column))
