"""Run context: the clock and identity of one warehouse run.

Every operator that depends on "today" takes the run date from here instead of
reading the wall clock, so a run can be replayed for any past day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

DEFAULT_RUN_DATE = dt.date(2026, 7, 1)

# Calendar range of the date dimension; facts dated outside it drop out of marts.
CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)


@dataclass(frozen=True)
class RunContext:
    run_date: dt.date = DEFAULT_RUN_DATE
    batch_id: str = ""
    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))

    def __post_init__(self):
        if not self.batch_id:
            object.__setattr__(self, "batch_id", f"build_{self.run_date.isoformat()}")

    @classmethod
    def for_day(cls, day: dt.date, batch_id: str | None = None) -> "RunContext":
        return cls(run_date=day, batch_id=batch_id or f"build_{day.isoformat()}")
