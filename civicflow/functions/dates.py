"""Strict date parsing: a value either matches one of the accepted layouts and is a
real calendar date, or it yields NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
US_DATE = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\\z"
ISO_TIMESTAMP = "^([0-9]{4}-[0-9]{2}-[0-9]{2})T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z?\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """``yyyy-MM-dd`` or ``M/d/yyyy`` (month first); anything else is NULL."""
    col = _col(c)
    return (F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))
             .when(col.rlike(US_DATE), F.try_to_date(col, "M/d/yyyy")))


def parse_date_or_timestamp(c) -> Column:
    """Like :func:`parse_date`, also accepting ISO timestamps (their date as written)."""
    col = _col(c)
    return (F.when(col.rlike(ISO_TIMESTAMP),
                   F.try_to_date(F.regexp_extract(col, ISO_TIMESTAMP, 1), "yyyy-MM-dd"))
             .otherwise(parse_date(col)))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
