"""Date and time columns.  Weather times are wall-clock hours without a zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hourly API times look like 2025-06-15T13:00 (ISO date, 'T', hour and minute).
HOUR_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def parse_hour(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` text as a TIMESTAMP_NTZ; anything else gives NULL.

    The session time zone plays no part, so a day is the one written in the
    payload even across daylight-saving changes.
    """
    return F.when(text.rlike(HOUR_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def folder_day(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """The calendar day named by a bronze folder's year, month and day parts."""
    return F.make_date(F.col(year).cast("int") if isinstance(year, str) else year.cast("int"),
                       F.col(month).cast("int") if isinstance(month, str) else month.cast("int"),
                       F.col(day).cast("int") if isinstance(day, str) else day.cast("int"))


def process_date(logical_date: Column) -> Column:
    """The weather day a scheduler run processes: the day before its logical date."""
    return F.date_sub(logical_date, 1)


def yesterday_utc(now: dt.datetime | None = None) -> dt.date:
    """The day before today in UTC, resolved once per run and passed to every stage."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return (now.astimezone(dt.timezone.utc) - dt.timedelta(days=1)).date()


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a zoned TIMESTAMP, whatever the session zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / micros_per_day).cast("int"))


def month_start(date: Column) -> Column:
    """The first day of a date's calendar month."""
    return F.trunc(date, "month")


def bronze_key(city: Column, day: Column) -> Column:
    """Object key of a city-day's raw response in the bronze folder (city unescaped)."""
    return F.concat(
        F.lit("bronze/weather/city="),
        city,
        F.lit("/year="),
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lit("/month="),
        F.lpad(F.month(day).cast("string"), 2, "0"),
        F.lit("/day="),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        F.lit("/weather.json"),
    )
