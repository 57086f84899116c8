"""Time conversions: epoch milliseconds, spreadsheet serials, business days, periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marketplace sends UTC epoch milliseconds; the business runs on UTC+8
# (no daylight saving), and all stored times are that local wall clock.
LOCAL_OFFSET_HOURS = 8
BUSINESS_DAY_CUTOFF_HOURS = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal: the wall-clock value as written, whatever the session or process zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_ms_to_local(c, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Epoch milliseconds to a local TIMESTAMP_NTZ; 0, NULL and non-numbers give NULL.

    Pure arithmetic on an NTZ epoch, so the result does not depend on the
    session time zone.
    """
    ms = _col(c).try_cast("bigint")
    base = ntz(dt.datetime(1970, 1, 1) + dt.timedelta(hours=offset_hours))
    return F.when(ms.isNull() | (ms == 0), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.timestamp_add("MILLISECOND", ms, base))


def serial_to_timestamp(c) -> Column:
    """Spreadsheet day number (1900 system) to a local timestamp, to the millisecond.

    Day 0 is 1899-12-30, which is right for every serial from 61 (1900-03-01)
    on. Blank or unparsable text gives NULL.
    """
    text = F.trim(_col(c).cast("string"))
    serial = F.when(text == "", None).otherwise(text).try_cast("decimal(20,10)")
    millis = F.round(serial * F.lit(86400000), 0).cast("bigint")
    return F.timestamp_add("MILLISECOND", millis, ntz(dt.datetime(1899, 12, 30)))


def serial_to_date(c) -> Column:
    """Whole-day part of a spreadsheet serial as a DATE."""
    return F.to_date(serial_to_timestamp(c))


def parse_local(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text time as typed in an export or sheet to TIMESTAMP_NTZ; bad text gives NULL."""
    text = F.trim(_col(c))
    return F.try_to_timestamp(F.when(text.isin("", "-"), None).otherwise(text),
                              F.lit(fmt)).cast("timestamp_ntz")


def business_date(ts, cutoff_hours: int = BUSINESS_DAY_CUTOFF_HOURS) -> Column:
    """Business day of a local timestamp: the day starts at ``cutoff_hours`` o'clock."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(-cutoff_hours), _col(ts)))


def day_bounds(day: dt.date, cutoff_hours: int = BUSINESS_DAY_CUTOFF_HOURS) -> tuple[dt.datetime, dt.datetime]:
    """[start, end] wall-clock bounds of one business day, both ends as the cut-off instants."""
    start = dt.datetime.combine(day, dt.time(cutoff_hours))
    return start, start + dt.timedelta(days=1)


def calendar_parts(c) -> dict[str, Column]:
    """Date, month text, year, quarter and month number of a date or timestamp."""
    d = F.to_date(_col(c))
    return {
        "date": d,
        "month_text": F.date_format(d, "yyyy-MM"),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
    }


def elapsed(unit: str, start, end) -> Column:
    """Whole units (DAY, HOUR, MINUTE, SECOND) from ``start`` to ``end``, truncated."""
    return F.timestamp_diff(unit, _col(start), _col(end))


def in_period(c, begin, end) -> Column:
    """Closed range test with literal bounds (dates, or NTZ timestamps), so the filter can be pushed down."""
    lit = ntz if isinstance(begin, dt.datetime) else F.lit
    return _col(c).between(lit(begin), lit(end))
