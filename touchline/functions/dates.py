"""Date and time expressions. All of them use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a datetime as a timestamp literal."""
    return F.expr(f"TIMESTAMP_LTZ '{as_utc(dt).isoformat()}'")


def utc_epoch_day(timestamp: str) -> Column:
    """Return the number of days from 1970-01-01 to the UTC date of a timestamp."""
    return F.expr(f"CAST(floor(unix_seconds({timestamp}) / 86400) AS INT)")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(utc_epoch_day(timestamp))


def season_name(start_date: str, end_date: str) -> Column:
    """Format the start and end years as a name such as ``2025/2026``, or return null if either date is null."""
    return F.expr(f"string(year({start_date})) || '/' || string(year({end_date}))")


def is_current(start_date: str, end_date: str, run_date: date) -> Column:
    """Return whether the run date is within the season (inclusive), or null if a null date leaves that unknown."""
    return F.expr(f"DATE '{run_date.isoformat()}' BETWEEN {start_date} AND {end_date}")
