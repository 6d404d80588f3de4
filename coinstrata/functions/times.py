"""Column expressions for UTC timestamps stored as ``timestamp_ntz``.

None of them casts to or from a zoned timestamp, so results are independent of the session
time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?Z\z"
)


def as_utc(time: datetime) -> datetime:
    """Convert a datetime to naive UTC, as stored in all tables. Naive input is assumed UTC."""
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def time_literal(time: datetime | None) -> Column:
    """Build a UTC timestamp literal. Plain ``F.lit`` would use the system time zone."""
    return F.lit(time and as_utc(time).isoformat()).cast("timestamp_ntz")


def parse_utc_time(text: Column) -> Column:
    """Parse a timestamp like ``2025-02-17T09:00:34.227Z`` (fraction optional); null if invalid."""
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def day_start(time: Column) -> Column:
    """Truncate a timestamp or date to midnight."""
    return time.cast("date").cast("timestamp_ntz")


def floor_time(time: Column, minutes: int) -> Column:
    """Round ``time`` down to a multiple of ``minutes``, which must divide an hour evenly."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"periods of {minutes} minutes do not divide an hour")
    minute = F.minute(time)
    return day_start(time) + F.make_dt_interval(
        hours=F.hour(time), mins=minute - minute % minutes
    )


def epoch_hours(time: Column) -> Column:
    """Return whole hours since the Unix epoch, for range windows measured in hours."""
    return F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)


def month_label(time: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.substring(time.cast("date").cast("string"), 1, 7)


def time_stamp(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` for file and directory names."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " -:", "_")
