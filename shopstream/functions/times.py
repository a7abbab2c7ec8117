"""Date and hour expressions.

Instants (``TIMESTAMP`` columns such as ``received_at``) are bucketed by UTC
calendar day and hour with integer arithmetic on epoch microseconds, so the
result does not depend on the session time zone and stays inside whole-stage
codegen.  Local date-times written as text (``create_time``) are validated
strictly and split without any time-zone conversion.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Exact text form of a local date-time, with hour 00-23, minute and second 00-59.
LOCAL_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def epoch_millis(ts: Column) -> Column:
    """Whole epoch milliseconds of an instant (sub-millisecond part dropped)."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Two-digit UTC hour ('00'-'23') of an instant."""
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    hour = F.floor(micros_of_day / F.lit(MICROS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def utc_day_start(day: str | _dt.date) -> Column:
    """Literal instant at 00:00 UTC of ``day``, usable for parquet filter pushdown."""
    d = _as_date(day)
    micros = (d - _dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    return F.timestamp_micros(F.lit(micros))


def utc_instant(value: str | _dt.datetime) -> Column:
    """Literal instant for a UTC date-time given as 'yyyy-MM-dd HH:mm:ss' or a datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def received_between(ts: Column, first_day: str | _dt.date, last_day: str | _dt.date) -> Column:
    """Predicate: instant falls on a UTC day from ``first_day`` to ``last_day`` inclusive."""
    end = _as_date(last_day) + _dt.timedelta(days=1)
    return (ts >= utc_day_start(first_day)) & (ts < utc_day_start(end))


def _as_date(day: str | _dt.date) -> _dt.date:
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(day)


def previous_day(day: str | _dt.date) -> _dt.date:
    """The calendar day before ``day`` (2024-03-01 gives 2024-02-29)."""
    return _as_date(day) - _dt.timedelta(days=1)


def as_date(day: str | _dt.date) -> _dt.date:
    """Parse a 'yyyy-MM-dd' parameter."""
    return _as_date(day)


def is_local_datetime(text: Column) -> Column:
    """True when text is a real date and time in the exact form 'yyyy-MM-dd HH:mm:ss'.

    Day 32, hour 24, February 30 and a 'T' separator all fail.  NULL input gives false.
    """
    shape_ok = text.rlike(LOCAL_DATETIME_PATTERN)
    real_day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.coalesce(shape_ok & real_day, F.lit(False))


def local_date(text: Column) -> Column:
    """Date part of a validated 'yyyy-MM-dd HH:mm:ss' text."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def local_hour(text: Column) -> Column:
    """Two-digit hour of a validated 'yyyy-MM-dd HH:mm:ss' text."""
    return F.substring(text, 12, 2)
