"""Time expressions on zone-less timestamps.

Everything here works on ``timestamp_ntz`` values and never consults the session time zone,
so results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | dt.datetime | dt.date | Column) -> Column:
    """A zone-less timestamp literal from a string, date or datetime."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    """A date literal."""
    return F.lit(str(value)).cast("date")


def trunc_ntz(unit: str, ts: ColumnOrName) -> Column:
    """Truncate a zone-less timestamp to ``year``, ``month``, ``day`` or ``hour``.

    Built from the calendar parts, so the result is ``timestamp_ntz`` and zone-free.
    """
    ts = _col(ts)
    unit = unit.lower()
    day = F.to_date(ts)
    if unit == "day":
        return day.cast("timestamp_ntz")
    if unit == "month":
        return F.trunc(day, "month").cast("timestamp_ntz")
    if unit == "year":
        return F.trunc(day, "year").cast("timestamp_ntz")
    if unit == "hour":
        return F.timestamp_add("HOUR", F.hour(ts), day.cast("timestamp_ntz"))
    if unit == "minute":
        return F.timestamp_add(
            "MINUTE", F.hour(ts) * 60 + F.minute(ts), day.cast("timestamp_ntz"))
    raise ValueError(f"unsupported unit {unit!r}")


def _bucket_end(unit: str, last: Column) -> Column:
    unit = unit.lower()
    if unit == "day":
        return F.timestamp_add("DAY", F.lit(1), last)
    if unit == "month":
        return F.timestamp_add("MONTH", F.lit(1), last)
    if unit == "year":
        return F.timestamp_add("YEAR", F.lit(1), last)
    if unit == "hour":
        return F.timestamp_add("HOUR", F.lit(1), last)
    raise ValueError(f"unsupported unit {unit!r}")


def in_buckets(ts: ColumnOrName, unit: str, first, last=None) -> Column:
    """``trunc(unit, ts) BETWEEN first AND last`` written as a half-open range on ``ts``.

    Truncating the column would hide it from Parquet filter pushdown; comparing the raw
    column with ``[first, last + 1 unit)`` keeps the same rows and is pushed to the scan.
    ``first`` and ``last`` are bucket starts (a day or the first of a month).
    """
    ts = _col(ts)
    last = first if last is None else last
    lo = ntz(first)
    hi = _bucket_end(unit, ntz(last))
    return (ts >= lo) & (ts < hi)


def in_range(ts: ColumnOrName, start, end) -> Column:
    """Half-open ``start <= ts < end``; the form used for report date ranges."""
    ts = _col(ts)
    return (ts >= ntz(start)) & (ts < ntz(end))


def closed_range(ts: ColumnOrName, lo, hi) -> Column:
    """Closed ``lo <= ts <= hi``, with bounds read as timestamps (a date means its midnight)."""
    ts = _col(ts)
    return (ts >= ntz(lo)) & (ts <= ntz(hi))
