"""Helpers for day keys, timestamp keys and fixed-length time buckets.

A *day key* is the integer ``yyyyMMdd`` and a *timestamp key* is the integer ``yyyyMMddHHmmss``. Calculations
use Unix epoch values, so results are in UTC regardless of the session or system time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def to_day_key(date: dt.date) -> int:
    """Convert a Python date to a day key."""
    return date.year * 10_000 + date.month * 100 + date.day


def text_of(date: dt.date) -> str:
    """Format a Python date as the ``yyyyMMdd`` string used in warehouse tables."""
    return f"{to_day_key(date):08d}"


def parse_day(text: Column) -> Column:
    """Parse exactly eight ASCII digits as a ``yyyyMMdd`` date; return null for invalid input such as '20240230'."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def parse_dashed_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; return null for invalid input."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def day_key(date: Column | str) -> Column:
    return (F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "long"
    )


def day_text(date: Column | str) -> Column:
    return F.lpad(day_key(date).cast("string"), 8, "0")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def slot(ts: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / seconds)


def window_start(ts: Column | str, seconds: int) -> Column:
    return F.timestamp_seconds(slot(ts, seconds) * seconds)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(slot(ts, DAY).cast("int"))


def utc_day_key(ts: Column | str) -> Column:
    """Return the UTC day key of a timestamp."""
    return day_key(utc_date(ts))


def timestamp_key(ts: Column | str) -> Column:
    second_of_day = F.pmod(F.unix_seconds(ts), F.lit(DAY))
    hhmmss = (
        F.floor(second_of_day / HOUR) * 10_000
        + F.floor(second_of_day % HOUR / MINUTE) * 100
        + second_of_day % MINUTE
    )
    return utc_day_key(ts) * 1_000_000 + hhmmss


def add_seconds(ts: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS)


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / MICROS
