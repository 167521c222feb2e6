"""Calendar and clock expressions on TIMESTAMP_NTZ and DATE columns.

None of them depends on the session time zone: weeks and months are computed
on dates, never with ``date_trunc`` (which returns a zoned timestamp).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(c: str | Column) -> Column:
    """Day of the week with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(c))


def date_key(c: str | Column) -> Column:
    """The day as the integer yyyyMMdd."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ wall-clock
    value, read field by field as UTC, so the result never depends on the
    session time zone or its daylight-saving changes."""
    c = _col(c)
    ltz = F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c), F.lit("UTC"),
    )
    return F.unix_micros(ltz)


def minutes_between(earlier: str | Column, later: str | Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later`` (microsecond precision)."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(60_000_000.0)


def micros_before_epoch(c: str | Column) -> Column:
    """Microseconds from the value back to 1970-01-01; larger times give
    smaller numbers, which turns a descending sort into an ascending one."""
    return -epoch_micros(c)


def hour_start(c: str | Column) -> Column:
    """The start of the value's clock hour, as TIMESTAMP_NTZ."""
    c = _col(c)
    return c - F.make_dt_interval(mins=F.minute(c), secs=F.date_part(F.lit("SECOND"), c))


def week_start(c: str | Column) -> Column:
    """Monday of the Monday-to-Sunday week of the value's day."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.weekday(d))


def month_start(c: str | Column) -> Column:
    """First day of the value's calendar month."""
    return F.trunc(F.to_date(_col(c)), "month")
