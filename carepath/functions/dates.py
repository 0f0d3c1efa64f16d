"""Calendar helpers for reporting windows.

All are built-in column expressions.  Month arithmetic counts calendar months
(first-of-month to first-of-month), never whole elapsed months.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepath.functions.text import col


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(col(c)), "month")


def month_end(c: Column | str, offset: int = 0) -> Column:
    """Last day of the month, optionally ``offset`` months later (``EOMONTH``)."""
    return F.last_day(F.add_months(F.to_date(col(c)), offset))


def format_mdy(c: Column | str) -> Column:
    """A date written ``MM/dd/yyyy``; applied only to output columns, never to sort keys."""
    return F.date_format(col(c), "MM/dd/yyyy")


def shift_days(c: Column | str, n: int) -> Column:
    return F.date_add(F.to_date(col(c)), n)


def trailing_months(as_of: _dt.date, n: int = 12) -> tuple[_dt.date, _dt.date]:
    """The last ``n`` complete calendar months before ``as_of``'s month.

    ``trailing_months(date(2024, 3, 15))`` is ``(2023-03-01, 2024-02-29)``.
    """
    first_of_month = as_of.replace(day=1)
    end = first_of_month - _dt.timedelta(days=1)
    months = first_of_month.year * 12 + (first_of_month.month - 1) - n
    start = _dt.date(months // 12, months % 12 + 1, 1)
    return start, end


def on_day(c: Column | str, day: _dt.date) -> Column:
    """Timestamp falls on ``day``; written as a range so it reaches the Parquet scan."""
    start = _dt.datetime.combine(day, _dt.time())
    end = start + _dt.timedelta(days=1)
    ts = col(c)
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
