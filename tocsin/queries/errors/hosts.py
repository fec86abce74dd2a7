"""Streaming error aggregations per host."""

from __future__ import annotations

import time
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tocsin import (
    Connector,
    EachBatch,
    Files,
    Insert,
    Job,
    RunningTotals,
    Scope,
    Settings,
    Sink,
    Target,
    Workspace,
    backlog_result,
    logs,
)
from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import HOUR, MINUTE
from tocsin.plans.workspace import scratch_files
from tocsin.queries.errors import DATABASE
from tocsin.sources.replay import Cuts, TopicReplay
from tocsin.storage import cached
from tocsin.streaming.sessions import (
    LOCAL_SESSION_MERGE,
    end_of_input,
    sessions,
    signal_end_of_input,
)
from tocsin.streaming.upkeep import update_leaderboard
from tocsin.streaming.windows import EVENT_TIME, WINDOW_COLUMNS, tumbling

_HOST_ERRORS_SQL = "SELECT * FROM error_history WHERE ip IS NOT NULL"


def host_counts_job(log: Connector, target: Target, idle_seconds: int = HOUR) -> Job:
    """Build a job that counts errors per host, with an event-time state TTL of `idle_seconds`."""
    measures = {
        "cnt": ("count", "1"),
        "first": ("min", "mtime"),
        "last": ("max", "mtime"),
    }
    schema = "ip STRING, cnt BIGINT, first_mtime INT, last_mtime INT"
    steps = [
        logs.archive_source("error_history", log),
        Sink("host_counts", target, schema, key=["ip"], version=["last_mtime"]),
        RunningTotals("host_counts", _HOST_ERRORS_SQL, ["ip"], measures, EVENT_TIME),
    ]
    return Job("host_counts", DATABASE, steps, Settings(idle_seconds=idle_seconds))


def idle_state_counts(
    spark: SparkSession, data_dir: str, idle_seconds: int = HOUR
) -> DataFrame:
    """Return each host's running error count, which resets after an event-time idle timeout."""
    job_factory = partial(host_counts_job, idle_seconds=idle_seconds)
    return backlog_result(spark, job_factory, logs.files(data_dir, "error_history"))


def host_totals_job(log: Connector, target: Target, idle_seconds: int = HOUR) -> Job:
    """Build a job that keeps running totals per host, reset after `idle_seconds` of inactivity.

    The timeout uses processing time, so it also bounds state for hosts with incorrect clocks.
    """
    measures = {
        "errors": ("count", "1"),
        "max_level": ("max", "level"),
        "last_mtime": ("max", "mtime"),
        "mean_level": ("avg", "level"),
    }
    schema = (
        "ip STRING, errors BIGINT, max_level INT, last_mtime INT, mean_level DOUBLE"
    )
    steps = [
        logs.archive_source("error_history", log),
        Sink("host_totals", target, schema, key=["ip"]),
        RunningTotals("host_totals", _HOST_ERRORS_SQL, ["ip"], measures),
    ]
    return Job("host_totals", DATABASE, steps, Settings(idle_seconds=idle_seconds))


def idle_state_wall_clock(
    spark: SparkSession,
    data_dir: str,
    idle_seconds: int = 1,
    pause_seconds: float = 2,
    split_points: Cuts = logs.ARCHIVE_MIDPOINT,
) -> DataFrame:
    """Replay the log in batches separated by a pause and return each host's running totals.

    By default the pause exceeds the idle timeout, so totals reset for hosts that report again.
    Hosts that do not report again keep their stored row.
    """
    errors = logs.read(spark, data_dir, "error_history")
    replay = TopicReplay(
        errors.select("received_at", "ip", "level", "mtime"), split_points
    )
    with Workspace(spark) as workspace:
        job = host_totals_job(
            replay.topic, workspace.files("host_totals"), idle_seconds
        )
        for batch_number in replay.deliveries():
            if batch_number > 1:
                time.sleep(pause_seconds)
            workspace.run(job)
        return job.sinks[0].read(spark)


def incidents_job(log: Connector, signals: Files, target: Files) -> Job:
    """Build a job that appends incidents: per-host error sessions with a five-minute gap limit."""

    def sessionize_errors(scope: Scope) -> DataFrame:
        errors = scope.table("error_records")
        end_signal = scope.table("error_records_end")
        return sessions(
            errors,
            ["ip"],
            "mtime",
            5 * MINUTE,
            [count("*"), F.max("level")],
            end_signal,
        )

    schema = "ip STRING, session_start BIGINT, session_end BIGINT, errors BIGINT, max_level INT"
    steps = [
        replace(
            logs.archive_source("error_history", log),
            name="error_records",
            event_time=None,
        ),
        end_of_input("error_records_end", signals),
        Sink("incidents", target, schema),
        Insert("incidents", sessionize_errors),
    ]
    settings = Settings(
        early_results=False, trigger_seconds=MINUTE, spark=LOCAL_SESSION_MERGE
    )
    return Job("incidents", DATABASE, steps, settings)


def error_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's incidents. The archive is bounded, so final sessions are closed too."""
    signals = scratch_files(spark, "end_of_input")
    signal_end_of_input(spark, signals)
    return backlog_result(
        spark, incidents_job, logs.files(data_dir, "error_history"), signals
    )


def top_hosts_job(log: Connector, target: Target, places: int = 3) -> Job:
    """Build a job that maintains an hourly leaderboard of hosts by error count."""

    def count_hourly_host_errors(scope: Scope) -> DataFrame:
        errors = scope.table("error_history").filter(all_not_null("ip"))
        counts = tumbling(errors, HOUR).groupBy("ip", *WINDOW_COLUMNS).count()
        return counts.selectExpr("window_start AS hour_start", "ip", "count AS errors")

    def upsert_top_hosts(updates: DataFrame, scope: Scope, _: str) -> None:
        sink = scope.sink("top_hosts")
        with cached(updates):
            top_hosts = update_leaderboard(
                sink, updates, "hour_start", "ip", "errors", places
            )
            sink.write(top_hosts)

    schema = "hour_start BIGINT, place INT, ip STRING, errors BIGINT"
    steps = [
        logs.archive_source("error_history", log),
        Sink("top_hosts", target, schema, key=["hour_start", "place"]),
        EachBatch("top_hosts", count_hourly_host_errors, upsert_top_hosts),
    ]
    return Job("top_hosts", DATABASE, steps, Settings(trigger_seconds=MINUTE))


def top_hosts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hosts with the most errors in each hour."""
    return backlog_result(spark, top_hosts_job, logs.files(data_dir, "error_history"))
