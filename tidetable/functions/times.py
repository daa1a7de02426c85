"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, lit, sequence, unix_micros, when

from tidetable.functions.sql_text import identifier

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The only timestamp format accepted in change events.
INSTANT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?Z\z"


def utc(*fields: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time fields."""
    return datetime(*fields, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def commit_time(timestamp: datetime) -> str:
    """Format a timestamp as sortable ``yyyyMMddHHmmssSSS`` in UTC. Naive input is assumed UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc)
    return f"{timestamp:%Y%m%d%H%M%S}{timestamp.microsecond // 1000:03d}"


def commit_date_prefix(day: date | str) -> str:
    """Return the ``yyyyMMdd`` commit time prefix for a date or ISO date string."""
    return f"{date.fromisoformat(day) if isinstance(day, str) else day:%Y%m%d}"


def parse_instant(text: Column) -> Column:
    """Parse a string matching ``INSTANT_PATTERN`` as a timestamp, or return null if invalid."""
    return when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({identifier(column)}) / 86400)))"
    )


def floor_time(column: str, interval: timedelta) -> Column:
    """Truncate a timestamp column to the start of its UTC second, minute, hour or day."""
    epoch_micros = f"unix_micros({identifier(column)})"
    return expr(
        f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {to_micros(interval)}L))"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed between two timestamp columns."""
    return unix_micros(end) - unix_micros(start)


def explode_hours(start: datetime, end: datetime) -> Column:
    """Generate one row per hour from ``start`` (inclusive) to ``end`` (exclusive)."""
    return explode(sequence(lit(start), lit(end - HOUR), expr("INTERVAL 1 HOUR")))
