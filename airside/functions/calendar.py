"""Calendar labels and attributes, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASONS = ("Winter", "Spring", "Summer", "Fall")
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def year_month(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date, "yyyy-MM")


def year_quarter(date: Column | str) -> Column:
    """Format a date as its year and quarter, e.g. 2024-Q1."""
    return F.date_format(date, "yyyy-'Q'Q")


def season(date: Column | str) -> Column:
    """Return the meteorological season (three months each, with Winter starting in December)."""
    return F.get(F.lit(list(SEASONS)), F.floor(F.month(date) % 12 / 3).cast("int"))


def weekday_name(date: Column | str) -> Column:
    """Return the English weekday name."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date))


def is_weekend(date: Column | str) -> Column:
    """Return true for Saturday and Sunday, false for other days and null."""
    return F.coalesce(F.weekday(date) >= WEEKDAYS.index("Saturday"), F.lit(False))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(60_000_000)
    )
