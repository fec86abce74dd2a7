"""Helpers for epoch seconds, time windows and local dates.

Time zones are always passed explicitly; no function depends on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY


def parse_utc(text: str) -> datetime:
    """Parse a yyyy-MM-dd HH:mm:ss string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def as_seconds(seconds: Column | str) -> Column:
    """Cast epoch seconds to long so that sums and differences do not overflow."""
    return (col(seconds) if isinstance(seconds, str) else seconds).cast("long")


def window_start(seconds: Column | str, size: Column | int) -> Column:
    """Return the start of the epoch-aligned window of `size` seconds containing the timestamp."""
    seconds = as_seconds(seconds)
    return seconds - pmod(seconds, lit(size))


def _to_local_seconds(seconds: Column | str, zone: Column | str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone))


def local_date(seconds: Column | str, zone: Column | str) -> Column:
    """Convert epoch seconds to a date in `zone`."""
    return date_from_unix_date(
        floor(_to_local_seconds(seconds, zone) / DAY).cast("int")
    )


def local_date_text(seconds: Column | str, zone: Column | str) -> Column:
    """Format epoch seconds as yyyy-MM-dd in `zone`."""
    return local_date(seconds, zone).cast("string")


def local_time_text(seconds: Column | str, zone: Column | str) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss in `zone`."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", _to_local_seconds(seconds, zone), epoch).cast(
        "string"
    )


def local_hour(seconds: Column | str, zone: Column | str) -> Column:
    """Return the hour of the day (0-23) in `zone`."""
    return (pmod(_to_local_seconds(seconds, zone), lit(DAY)) / HOUR).cast("int")


def day_start(date: Column | str, zone: Column | str) -> Column:
    """Return the start of `date` in `zone`, in epoch seconds."""
    midnight = timestamp_seconds(unix_date(date).cast("long") * DAY)
    return unix_seconds(to_utc_timestamp(midnight, zone))


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for other formats or invalid dates."""
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
