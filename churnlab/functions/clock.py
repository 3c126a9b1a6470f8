"""The analysis clock.

Every look-back window in the library is anchored on one ``as_of`` timestamp that is
resolved once per job, so that all tables of a run see the same clock. Window starts are
computed on the driver from that single value and enter the plans as literals, which lets
Catalyst push them into the Parquet scans as plain comparisons on the bare date column.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The extraction clock of the churn tables.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def resolve_as_of(as_of: dt.datetime | dt.date | str | None = None) -> dt.datetime:
    """Turn a user value into a naive datetime; ``None`` gives the default clock."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    text = str(as_of).strip().replace("T", " ")
    return dt.datetime.fromisoformat(text)


def minus_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar-month subtraction that keeps the time of day and clamps month ends.

    31 March minus one month is the last day of February, as in SQL ``DATEADD``.
    """
    total = ts.year * 12 + (ts.month - 1) - months
    year, month0 = divmod(total, 12)
    month = month0 + 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def first_date_on_or_after(ts: dt.datetime) -> dt.date:
    """Smallest DATE whose midnight is not before ``ts``.

    A DATE column compared with a timestamp is compared at midnight, so
    ``date_col >= ts`` is the same as ``date_col >= first_date_on_or_after(ts)``.
    """
    day = ts.date()
    if ts.time() != dt.time(0, 0):
        day = day + dt.timedelta(days=1)
    return day


def ts_literal(ts: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def since(col_name: str, as_of: dt.datetime, months: int, *, is_date: bool = True,
          until: bool = False) -> Column:
    """Predicate ``col >= as_of - months`` (inclusive, time of day kept).

    With ``until=True`` the window is also closed on the right: ``col < as_of``, which is the
    back-test form where nothing dated at or after the clock may leak in.
    """
    start = minus_months(as_of, months)
    col = F.col(col_name)
    if is_date:
        cond = col >= date_literal(first_date_on_or_after(start))
        if until:
            cond = cond & (col < date_literal(first_date_on_or_after(as_of)))
    else:
        cond = col >= ts_literal(start)
        if until:
            cond = cond & (col < ts_literal(as_of))
    return cond
