"""UTC date and time arithmetic that is independent of the session time zone.

Spark's `to_date`, `hour` and day intervals depend on the session time zone and daylight saving
time, so these helpers operate on epoch time instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(as_utc(dt))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size, epoch-aligned bucket containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / bucket_size.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Extract the UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Extract the UTC hour of the day, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC using `to_json`, which accepts a time zone unlike `date_format`."""
    options = {"timeZone": "UTC", "timestampFormat": pattern}
    return F.nullif(
        F.btrim(F.to_json(F.array(timestamp), options), F.lit('["]')), F.lit("null")
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(time_bucket(timestamp, HOUR) * to_micros(HOUR))


def add_days(timestamp: Column | str, days: Column | int) -> Column:
    """Add a number of 24-hour days to `timestamp`. `days` may be negative."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(days).cast("long") * to_micros(DAY)
    )


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count 24-hour days from `start` to `end`, rounded down (an hour before `start` gives -1)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / to_micros(DAY)).cast(
        "int"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000
