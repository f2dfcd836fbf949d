"""Calendar keys and day arithmetic.

Calendar keys are dense: key 1 is the calendar's first day (2018-01-01 by
default) and each following day adds one.  All arithmetic is done on dates, so
results never depend on the session time zone or the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2018, 1, 1)

MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_of_key(key: Column | str, start: dt.date = CALENDAR_START) -> Column:
    """The calendar day of a key: ``start`` plus ``key - 1`` days; null for a null key."""
    return F.date_add(F.lit(start), (_c(key) - 1).cast("int"))


def year_of_key(key: Column | str, start: dt.date = CALENDAR_START) -> Column:
    return F.year(day_of_key(key, start))


def key_of_day(day: Column | str, as_of: dt.date, start: dt.date = CALENDAR_START) -> Column:
    """The calendar key of a day, null outside ``start .. as_of``."""
    d = _c(day)
    return F.when(
        (d >= F.lit(start)) & (d <= F.lit(as_of)), (F.datediff(d, F.lit(start)) + 1).cast("int")
    )


def calendar_size(as_of: dt.date, start: dt.date = CALENDAR_START) -> int:
    """Number of keys from ``start`` to ``as_of`` inclusive; 0 when ``as_of`` is before ``start``."""
    return max((as_of - start).days + 1, 0)


def parse_day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
