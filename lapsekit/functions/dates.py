"""Day arithmetic on DATE columns.

Windows are written as plain range comparisons against literal dates so the
Parquet reader receives them as pushed filters; wrapping the column in
``datediff`` would hide the predicate from the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def due_within(expiry: Column | str, as_of: dt.date, days: int) -> Column:
    """Expires at most ``days`` after ``as_of``, overdue included; NULL never due."""
    return _col(expiry) <= F.lit(as_of + dt.timedelta(days=days))


def due_between(expiry: Column | str, as_of: dt.date, lo: int, hi: int) -> Column:
    """Expires between ``lo`` and ``hi`` days after ``as_of``, both ends included."""
    e = _col(expiry)
    return (e >= F.lit(as_of + dt.timedelta(days=lo))) & (e <= F.lit(as_of + dt.timedelta(days=hi)))


def month_start(d: Column | str) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(_col(d), "month")


def timestamp_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ constant that means the same wall-clock time in every session.

    ``lit`` of a Python datetime goes through the session time zone; casting
    its text form does not.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
