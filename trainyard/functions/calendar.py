"""Calendar features in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql.types import DataType, TimestampType


def to_utc_time(timestamp: str, data_type: DataType) -> str:
    """Convert a timestamp to a UTC ``TIMESTAMP_NTZ``, assuming UTC if it has no time zone.

    The other functions in this module expect the result as their input.
    """
    if isinstance(data_type, TimestampType):
        return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ'1970-01-01')"
    return f"CAST({timestamp} AS TIMESTAMP_NTZ)"


def date_parts(timestamp: str) -> dict[str, str]:
    """Extract the month (1-12), hour (0-23) and day of the week (Sunday 1 to Saturday 7)."""
    return {
        "month": f"bigint(month({timestamp}))",
        "hour": f"bigint(hour({timestamp}))",
        "day": f"bigint(dayofweek({timestamp}))",
    }


def epoch_seconds(timestamp: str) -> str:
    """Return the seconds since the Unix epoch, rounded down."""
    seconds_of_day = (
        f"hour({timestamp}) * 3600 + minute({timestamp}) * 60 + second({timestamp})"
    )
    return f"(unix_date(date({timestamp})) * 86400L + {seconds_of_day})"


def format_period(timestamp: str, pattern: str) -> str:
    """Format the date with a pattern such as ``yyyy-MM``, returning 'unknown' for null."""
    return f"coalesce(date_format(date({timestamp}), '{pattern}'), 'unknown')"
