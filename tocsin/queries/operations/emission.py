"""Window emission modes: early firing of running counts, or one final count on window close."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tocsin import (
    Connector,
    Files,
    Insert,
    Job,
    Scope,
    Settings,
    Sink,
    Target,
    Workspace,
    logs,
)
from tocsin.functions.times import MINUTE, local_date_text
from tocsin.queries.alarms import DATABASE
from tocsin.queries.alarms.bans import BAN_SETTINGS, BAN_WINDOW
from tocsin.queries.operations.drills import INTERRUPTIONS
from tocsin.sources.replay import Cuts, TopicReplay, delivery_number
from tocsin.streaming.defaults import SINGLE_WATERMARK_SETTINGS
from tocsin.streaming.windows import WINDOW_COLUMNS, tumbling


def _replay_messages(
    messages: DataFrame, cutoffs: Cuts, job_factory: Callable[[Files, Files], Job]
) -> DataFrame:
    """Replay the messages through a job, one delivery at a time, and return its output."""
    spark = messages.sparkSession
    replay = TopicReplay(messages, cutoffs)
    with Workspace(spark) as workspace:
        job = job_factory(replay.topic, workspace.files("result"))
        for _ in replay.deliveries():
            workspace.run(job)
        (target,) = job.sinks
        return target.read(spark)


def ban_updates_job(topic: Connector, target: Target) -> Job:
    """Build a job that records every running ban count with its latest message's arrival time.

    The arrival time is part of the key, so each update adds a row and batch retries are idempotent.
    """

    def compute_running_counts(scope: Scope) -> DataFrame:
        date = local_date_text("window_start", scope.settings.time_zone)
        return (
            tumbling(scope.table("ban_messages"), BAN_WINDOW)
            .groupBy(*WINDOW_COLUMNS)
            .agg(
                F.max("received_at").alias("as_of"), count("logs.ban_key").alias("bans")
            )
            .select("as_of", "bans", date, "window_start")
        )

    schema = "as_of TIMESTAMP, count_ban_key BIGINT, mdate STRING, mtime BIGINT"
    steps = [
        logs.topic("ban_messages", topic, logs.MESSAGE_SCHEMAS["ban_messages"]),
        Sink("ban_updates", target, schema, key=["mtime", "as_of"]),
        Insert("ban_updates", compute_running_counts),
    ]
    return Job("ban_updates", DATABASE, steps, BAN_SETTINGS)


def early_fire_updates(
    spark: SparkSession, data_dir: str, cutoffs: Cuts = INTERRUPTIONS
) -> DataFrame:
    """Return the running ban counts emitted for each delivery of the replayed topic."""
    updates = _replay_messages(
        logs.read(spark, data_dir, "ban_messages"), cutoffs, ban_updates_job
    )
    delivery = delivery_number(col("as_of"), cutoffs).alias("delivery")
    return updates.select(
        delivery, "count_ban_key", "mdate", col("mtime").try_cast("int")
    )


def closed_windows_job(topic: Connector, target: Files) -> Job:
    """Build a job that appends each service's five-minute error count once the watermark passes."""

    def count_errors(scope: Scope) -> DataFrame:
        return (
            tumbling(scope.table("error_messages"), 5 * MINUTE)
            .groupBy("logs.child_app", *WINDOW_COLUMNS)
            .agg(count("logs.detail").alias("errors"))
            .select("child_app", "window_start", "errors")
        )

    steps = [
        logs.topic("error_messages", topic, logs.MESSAGE_SCHEMAS["error_messages"]),
        Sink(
            "closed_windows",
            target,
            "child_app STRING, window_start BIGINT, cnt BIGINT",
        ),
        Insert("closed_windows", count_errors),
    ]
    settings = Settings(early_results=False, spark=SINGLE_WATERMARK_SETTINGS)
    return Job("closed_windows", DATABASE, steps, settings)


def closed_windows_only(
    spark: SparkSession, data_dir: str, cutoffs: Cuts = INTERRUPTIONS
) -> DataFrame:
    """Return finalized five-minute error counts, excluding windows that are still open."""
    return _replay_messages(
        logs.read(spark, data_dir, "error_messages"), cutoffs, closed_windows_job
    )
