"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions import column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def midnight(day: Column | str | date) -> Column:
    """Return the timestamp at the start of a day in UTC."""
    day = F.lit(day) if isinstance(day, date) else day
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def days_until(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` (inclusive) to ``end`` (exclusive), or null if the range is empty."""
    return F.when(column(start) < column(end), F.sequence(start, F.date_sub(end, 1)))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime job parameter to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
