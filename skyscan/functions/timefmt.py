"""UTC date and clock text from epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_sec) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch_sec) / F.lit(86400)).cast("int"))


def _second_of_day(epoch_sec) -> Column:
    return F.pmod(_col(epoch_sec), F.lit(86400))


def utc_hms(epoch_sec, sep: str = ":") -> Column:
    """Zero-padded 24-hour ``HH:MM:SS`` (or ``HHMMSS`` with ``sep=''``) of epoch seconds."""
    s = _second_of_day(epoch_sec)
    fmt = f"%02d{sep}%02d{sep}%02d"
    return F.format_string(fmt, (s / 3600).cast("int"), ((s / 60) % 60).cast("int"), (s % 60).cast("int"))


def utc_ddmmyy(epoch_sec) -> Column:
    """``DDMMYY`` of the UTC date of epoch seconds."""
    d = utc_date(epoch_sec)
    return F.format_string("%02d%02d%02d", F.dayofmonth(d), F.month(d), F.year(d) % 100)


def epoch_seconds_of_ms(epoch_ms) -> Column:
    """Whole epoch seconds of epoch milliseconds (milliseconds dropped)."""
    return F.floor(_col(epoch_ms) / F.lit(1000)).cast("long")
