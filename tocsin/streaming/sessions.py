"""Sessionization of events by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, session_window, timestamp_seconds, unix_seconds

from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import as_seconds
from tocsin.sinks.appended import append
from tocsin.sources.connectors import Files
from tocsin.sources.source import Source

# Merge sessions within each partition first, to reduce shuffle volume for hot keys.
LOCAL_SESSION_MERGE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# The initial watermark is the epoch. This offset shifts 32-bit timestamps past it.
_TIME_OFFSET = 2**31
_END_OF_INPUT_TIME = 2**36


def end_of_input(name: str, signal_files: Files) -> Source:
    """Create a source that is empty until `signal_end_of_input` marks the input as complete."""
    return Source(name, signal_files, "received_at TIMESTAMP")


def signal_end_of_input(spark: SparkSession, signal_files: Files) -> None:
    """Close all sessions once the job has read its input. Subsequent records count as late."""
    append(signal_files, spark.sql("SELECT current_timestamp() AS received_at"))


def sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    measures: Sequence[Column],
    end_signal_df: DataFrame | None = None,
    delay_seconds: int = 0,
) -> DataFrame:
    """Aggregate events into per-key sessions that end after more than `gap_seconds` of inactivity.

    `time_col` is in epoch seconds, as are the output columns `session_start` and `session_end`
    (the last event time plus the gap). Streaming input must not already have a watermark. Each
    session is emitted once, when the watermark passes its end or a signal arrives on
    `end_signal_df` (see `end_of_input`).
    """
    timestamped_df = events.filter(all_not_null(*keys, time_col)).withColumn(
        "_time", timestamp_seconds(as_seconds(time_col) + _TIME_OFFSET)
    )
    if end_signal_df is not None and events.isStreaming:
        # The sentinel advances the watermark past all sessions but its own, which is never emitted.
        sentinel_df = end_signal_df.select(
            timestamp_seconds(lit(_END_OF_INPUT_TIME)).alias("_time")
        )
        timestamped_df = timestamped_df.unionByName(
            sentinel_df, allowMissingColumns=True
        )
    sessions_df = (
        timestamped_df.withWatermark("_time", f"{delay_seconds} seconds")
        .groupBy(*keys, session_window("_time", f"{gap_seconds} seconds"))
        .agg(*measures)
    )
    return sessions_df.select(
        *keys,
        (unix_seconds("session_window.start") - _TIME_OFFSET).alias("session_start"),
        (unix_seconds("session_window.end") - _TIME_OFFSET).alias("session_end"),
        *sessions_df.columns[len(keys) + 1 :],
    )
