"""Timestamp helpers. All tables store naive UTC timestamps, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    day,
    hour,
    lit,
    lpad,
    minute,
    month,
    second,
    year,
)


def as_utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime, defaulting to the current time."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return ``as_utc(timestamp)`` as a literal; plain ``lit`` would use the system time zone."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a naive timestamp as ``yyyyMMdd_HHmmss``.

    ``date_format`` would convert through the session time zone, where it may fall in a DST gap.
    """
    date_part = year(timestamp) * 10_000 + month(timestamp) * 100 + day(timestamp)
    time_part = hour(timestamp) * 10_000 + minute(timestamp) * 100 + second(timestamp)
    return concat_ws("_", lpad(date_part, 8, "0"), lpad(time_part, 6, "0"))
