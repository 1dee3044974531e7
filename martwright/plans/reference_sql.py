"""Reference SQL of the queries, for DuckDB over the same delivery tables.

Each ``sql/<query>.sql`` holds the final SELECT of one query; queries about one
build share the CTE chain in ``sql/first_build.sql``. The SQL is a second,
independent statement of what a query returns (delivery-by-delivery watermarks,
ROW_NUMBER deduplication) and is used to test the Spark plans.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from martwright.context import DEFAULT_RUN_DATE

PRELUDE = "first_build"


def _read(name: str) -> str:
    return resources.files("martwright.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    root = resources.files("martwright.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql") and p.name[:-4] != PRELUDE)


def reference_sql(name: str, run_date: dt.date = DEFAULT_RUN_DATE) -> str:
    """Complete DuckDB statement for query ``name``."""
    prelude = _read(PRELUDE).format(run_date=run_date.isoformat())
    body = _read(name).format(run_date=run_date.isoformat())
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).lstrip()
    if body[:4].upper() == "WITH":
        # The query's own CTEs continue the shared chain.
        body = "," + body[4:]
    return "WITH RECURSIVE\n" + prelude + "\n" + body
