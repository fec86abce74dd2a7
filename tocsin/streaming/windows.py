"""Event-time windows.

Each windowing function adds the two `WINDOW_COLUMNS` and drops rows with a null event time.
Group by both: `window_start` (epoch seconds) identifies the window, and `closes_at` lets the
watermark drop late rows and evict the window's state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from tocsin.functions.times import day_start, local_date, window_start

EVENT_TIME = "etime"
WINDOW_COLUMNS = ("window_start", "closes_at")
# The metadata key Spark uses to mark a column as watermarked.
WATERMARK_DELAY_KEY = "spark.watermarkDelayMs"


def watched(events: DataFrame, time: str, seconds: Column, name: str) -> Column:
    """Convert `seconds` to a timestamp column `name` with the watermark metadata of `events[time]`.

    The initial watermark is the epoch, so a record from a reset clock would be late even in the
    first batch. Such timestamps are clamped to one second after the epoch.
    """
    timestamp = timestamp_seconds(greatest(seconds, lit(1)))
    return timestamp.alias(name, metadata=events.schema[time].metadata)


def _with_window_bounds(
    events: DataFrame, time: str, start: Column, end: Column
) -> DataFrame:
    windowed_df = events.filter(col(time).isNotNull()).withColumn("window_start", start)
    return windowed_df.select("*", watched(events, time, end, "closes_at"))


def tumbling(
    events: DataFrame, seconds: Column | int, time: str = EVENT_TIME
) -> DataFrame:
    """Assign each row to an epoch-aligned tumbling window. The window size may vary by row."""
    start = window_start(unix_seconds(time), seconds)
    return _with_window_bounds(events, time, start, col("window_start") + seconds)


def sliding(
    events: DataFrame, seconds: int, every: int, time: str = EVENT_TIME
) -> DataFrame:
    """Explode each event into one row per sliding window that contains it."""
    if seconds % every:
        raise ValueError("a sliding window lasts a whole number of steps")
    latest_start = window_start(unix_seconds(time), every)
    starts = explode(
        array(*(latest_start - offset for offset in range(0, seconds, every)))
    )
    return _with_window_bounds(events, time, starts, col("window_start") + seconds)


def calendar_days(events: DataFrame, zone: str, time: str = EVENT_TIME) -> DataFrame:
    """Assign each row to its calendar day in `zone`, accounting for daylight saving time."""
    date = local_date(unix_seconds(time), zone)
    return _with_window_bounds(
        events, time, day_start(date, zone), day_start(date_add(date, 1), zone)
    )
