"""Literals, day filters and guarded arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Parse ``YYYY-MM-DD`` text or pass a date through."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    """Parse ISO text (``YYYY-MM-DD HH:MM[:SS]``) or pass a datetime through."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone.

    Comparing the event-time column with it keeps the predicate a plain
    range that Spark pushes into the Parquet scan.
    """
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``DATE`` literal."""
    return F.lit(as_date(value))


def day_range(df: DataFrame, from_date=None, to_date=None, time_col: str = "time") -> DataFrame:
    """Rows whose calendar day of ``time_col`` lies in ``[from_date, to_date]``.

    Either bound may be ``None`` (open).  The filter is written on the raw
    timestamp so that it reaches the scan as a pushed-down range.
    """
    if from_date is not None:
        df = df.where(F.col(time_col) >= ntz(as_date(from_date)))
    if to_date is not None:
        df = df.where(F.col(time_col) < ntz(as_date(to_date) + dt.timedelta(days=1)))
    return df


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_equal(col: str, value) -> Column:
    """Number of rows whose ``col`` equals ``value`` exactly (NULL never does)."""
    return F.count_if(F.col(col) == F.lit(value))
