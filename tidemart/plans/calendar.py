"""Report periods derived from one ``as_of`` date, all as literal bounds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_AS_OF = dt.date(2024, 6, 20)


@dataclass(frozen=True)
class Periods:
    """Named periods relative to the run date ``as_of`` (the day the reports are made)."""

    as_of: dt.date = DEFAULT_AS_OF

    @property
    def yesterday(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    @property
    def mtd_start(self) -> dt.date:
        """First day of yesterday's month."""
        return self.yesterday.replace(day=1)

    @property
    def month_text(self) -> str:
        """Yesterday's month as 'yyyy-MM'."""
        return self.yesterday.strftime("%Y-%m")

    @property
    def week_start(self) -> dt.date:
        """Monday of the last full Monday-to-Sunday week before ``as_of``."""
        this_monday = self.as_of - dt.timedelta(days=self.as_of.weekday())
        return this_monday - dt.timedelta(days=7)

    @property
    def week_end(self) -> dt.date:
        return self.week_start + dt.timedelta(days=6)

    def week_bounds(self) -> tuple[dt.datetime, dt.datetime]:
        """[Monday 00:00, Sunday 23:59:59.999999] of last week."""
        start = dt.datetime.combine(self.week_start, dt.time(0))
        return start, dt.datetime.combine(self.week_end, dt.time(23, 59, 59, 999999))

    def days_back(self, n: int) -> dt.date:
        return self.as_of - dt.timedelta(days=n)
