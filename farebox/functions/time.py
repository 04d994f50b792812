"""Calendar and clock attributes of wall-clock (timestamp_ntz) values.

Everything is computed from date and clock fields, never through epoch
seconds, so results do not depend on the session time zone or daylight
saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox import rules as R


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: 10:00:50 -> 10:01:10 is 1."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return (
        days * 1440 + (F.hour(end) - F.hour(start)) * 60 + (F.minute(end) - F.minute(start))
    ).cast("long")


def calendar_date(ts: Column) -> Column:
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the month as a date."""
    return F.trunc(F.to_date(ts), "month")


def hour_start(ts: Column) -> Column:
    """The wall-clock hour a timestamp falls in, as timestamp_ntz."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_of_week(ts: Column) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def is_weekend(ts: Column) -> Column:
    return day_of_week(ts).isin(0, 6)


def is_rush_hour(ts: Column) -> Column:
    return rush_hour_of(F.hour(ts))


def time_of_day(ts: Column) -> Column:
    return time_of_day_of(F.hour(ts))


def ntz(text: str) -> Column:
    """A wall-clock literal, e.g. ``ntz("2024-01-01 00:00:00")``."""
    return F.lit(text).cast("timestamp_ntz")


def file_month(path: Column) -> Column:
    """First day of the month named by the final ``yellow_tripdata_YYYY-MM.parquet`` part
    of a path (date); NULL when the path carries no such name."""
    pattern = r"yellow_tripdata_(\d{4})-(0[1-9]|1[0-2])\.parquet$"
    year = F.regexp_extract(path, pattern, 1)
    month = F.regexp_extract(path, pattern, 2)
    return F.when(year != "", F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def rush_hour_of(hour: Column) -> Column:
    """Rush-hour flag from an hour number."""
    cond = F.lit(False)
    for lo, hi in R.RUSH_HOURS:
        cond = cond | hour.between(lo, hi)
    return cond


def time_of_day_of(hour: Column) -> Column:
    """Time-of-day label from an hour number."""
    return (
        F.when(hour.between(5, 7), R.EARLY_MORNING)
        .when(hour.between(8, 11), R.MORNING)
        .when(hour.between(12, 16), R.AFTERNOON)
        .when(hour.between(17, 20), R.EVENING)
        .when(hour.between(21, 23) | (hour == 0), R.NIGHT)
        .otherwise(R.LATE_NIGHT)
    )
