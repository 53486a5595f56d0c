"""Calendar and time column expressions (all evaluated inside the JVM)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def epoch_text_to_day(text: Column) -> Column:
    """UTC calendar date of an epoch-seconds string, independent of session zone."""
    seconds = F.col(text) if isinstance(text, str) else text
    secs = seconds.cast("bigint")
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def local_epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less (``TIMESTAMP_NTZ``) time.

    The wall-clock fields are read as a UTC time, so the session's time zone
    (and its daylight-saving changes) plays no part.
    """
    utc = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                           F.date_part(F.lit("SECOND"), ts), F.lit("UTC"))
    return F.unix_micros(utc)


def yyyymmdd_to_date(text: Column) -> Column:
    """Parse ``yyyymmdd`` text; malformed text gives NULL."""
    return F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date")


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday (``weekday`` numbers Monday 0 ... Sunday 6)."""
    return F.weekday(date) >= 5


def iso_year(date: Column) -> Column:
    """ISO-8601 week-numbering year (2012-01-01 belongs to 2011)."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def iso_week(date: Column) -> Column:
    """ISO-8601 week number."""
    return F.weekofyear(date).cast("int")


def round_time_micros(micros: Column, width_seconds: float) -> Column:
    """Round epoch microseconds to the nearest multiple of a width.

    Exact halves go to the even multiple, the same rule as rounding a
    timestamp to a frequency in pandas. Uses integer quotient and remainder so
    no floating error moves a point across a bin edge.
    """
    width = int(round(width_seconds * MICROS_PER_SECOND))
    q = F.floor(micros / F.lit(width)).cast("bigint")
    r = micros - q * F.lit(width)
    twice = r * 2
    up = (twice > width) | ((twice == width) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, 1).otherwise(0)) * F.lit(width)


def hour_from_path(path: Column) -> Column:
    """First ``YYYYMMDD-HH`` in the file name (last path component), else NULL."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    hour = F.regexp_extract(name, r"(\d{8}-\d{2})", 1)
    return F.when(hour != "", hour)
