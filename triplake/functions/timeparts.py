"""Time expressions over UTC trip timestamps.

All helpers build plain Catalyst expressions, so they stay inside whole-stage
code generation and range predicates reach the Parquet scan as pushed
filters.  Day filters are written as half-open timestamp ranges rather than
``date_trunc(ts) = day``: the range pushes down, the truncation does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def midnight(day) -> Column:
    """UTC midnight starting ``day`` as a timestamp literal."""
    return F.lit(_day(day).isoformat()).cast("date").cast("timestamp")


def on_day(ts, day) -> Column:
    """``ts`` falls on ``day``: midnight inclusive to the next midnight exclusive."""
    d = _day(day)
    return (as_col(ts) >= midnight(d)) & (as_col(ts) < midnight(d + dt.timedelta(days=1)))


def in_days(ts, first_day, last_day) -> Column:
    """``ts`` falls on a day from ``first_day`` to ``last_day``, both included."""
    last = _day(last_day) + dt.timedelta(days=1)
    return (as_col(ts) >= midnight(first_day)) & (as_col(ts) < midnight(last))


def in_year(ts, year: int) -> Column:
    return in_days(ts, dt.date(year, 1, 1), dt.date(year, 12, 31))


def in_month(ts, year: int, month: int) -> Column:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (as_col(ts) >= midnight(first)) & (as_col(ts) < midnight(nxt))


def text_instant(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant."""
    return F.to_timestamp(F.lit(text), CLOCK_FORMAT)


def in_closed_range(ts, low: str, high: str) -> Column:
    """``low <= ts <= high`` with both bounds given as text (a closed range)."""
    return as_col(ts).between(text_instant(low), text_instant(high))


def calendar_date(ts) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(as_col(ts))


def day_start(ts) -> Column:
    """UTC midnight starting the timestamp's day, still a timestamp."""
    return F.date_trunc("day", as_col(ts))


def whole_seconds(start, end) -> Column:
    """Signed whole seconds from ``start`` to ``end``, truncated toward zero.

    Computed on epoch microseconds, so it does not depend on any time zone.
    """
    diff = F.unix_micros(as_col(end)) - F.unix_micros(as_col(start))
    # The remainder takes the sign of the dividend, so removing it truncates
    # toward zero; the quotient of an exact multiple is exact.
    return ((diff - diff % F.lit(1_000_000)) / F.lit(1_000_000)).cast("long")


def hours(seconds) -> Column:
    """Seconds as fractional hours, unrounded."""
    return as_col(seconds).cast("double") / F.lit(3600.0)


def year_of(ts) -> Column:
    return F.year(as_col(ts))


def month_of(ts) -> Column:
    return F.month(as_col(ts))
