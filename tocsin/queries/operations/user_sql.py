"""User-supplied job files, table declarations and SQL."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tocsin import (
    Connector,
    Database,
    Insert,
    Job,
    LocationFunction,
    Sink,
    Target,
    View,
    Workspace,
    backlog_result,
    logs,
    read_job,
    select,
)
from tocsin.session import run_concurrently
from tocsin.streaming.windows import EVENT_TIME

SERIOUS_ERRORS_JOB = Path(__file__).with_name("serious_errors.toml")

SENDERS_OVERVIEW_SQL = """
    SELECT headers.app_id, headers.log_name,
           count(*) AS messages,
           count(DISTINCT logs.child_app) AS services,
           date_format(min(etime), 'yyyy-MM-dd HH:mm:ss') AS first_time,
           date_format(max(etime), 'yyyy-MM-dd HH:mm:ss') AS last_time
    FROM error_messages
    GROUP BY headers.app_id, headers.log_name
"""

_MESSAGES_PER_DAY_SQL = """
    SELECT date_format(etime, 'yyyy-MM-dd') AS mdate, count(*) AS messages
    FROM ban_messages
    GROUP BY mdate
"""

# Keys cannot be null. Real locations always contain commas, so '' is a safe sentinel for unknown.
_ERRORS_PER_LOCATION_SQL = """
    SELECT coalesce(location, ''), location, count(*), count_if(level >= 4)
    FROM (SELECT ip2location(ip) AS location, level FROM error_history)
    GROUP BY location
"""

LOCATION_MOVES_SQL = """
    WITH created AS (
        SELECT role_id, min((mtime, msg_id, ip)).ip AS created_ip
        FROM role_creations WHERE mtime IS NOT NULL GROUP BY role_id
    ), banned AS (
        SELECT role_id, min((mtime, msg_id, ip)).ip AS banned_ip
        FROM ban_history WHERE mtime IS NOT NULL GROUP BY role_id
    ), located AS (
        SELECT ip2location(created_ip) AS created_location,
               ip2location(banned_ip) AS banned_location
        FROM created JOIN banned USING (role_id)
    )
    SELECT created_location, banned_location, count(*) AS roles
    FROM located
    GROUP BY created_location, banned_location
"""

ERROR_VIEWS = (
    View(
        "flat_errors",
        "SELECT headers.*, logs.*, etime FROM error_messages WHERE logs.mtime IS NOT NULL",
    ),
    View(
        "app_errors",
        "SELECT * FROM flat_errors WHERE log_name = 'app_error' AND related_app_id IS NOT NULL",
    ),
)

_ERRORS_PER_APP_AND_HOUR_SQL = """
    SELECT related_app_id, mtime - pmod(mtime, 3600L) AS hour_start,
           count(*) AS errors, max(level) AS max_level
    FROM {view}
    GROUP BY related_app_id, hour_start, window(etime, '1 hour')
"""


def submit_job(
    spark: SparkSession, data_dir: str, job_file: Path = SERIOUS_ERRORS_JOB
) -> DataFrame:
    """Run a job file on the error topic in batch and streaming mode and return both outputs."""
    topic = logs.files(data_dir, "error_messages")

    def run_job(run_mode: str) -> DataFrame:
        with Workspace(spark) as workspace:
            job = read_job(
                job_file, {"topic": topic.path, "target": workspace.files("sink").path}
            )
            workspace.run(job, "backlog" if run_mode == "stream" else "batch")
            (sink,) = job.sinks
            return sink.read(spark).select(lit(run_mode).alias("run_mode"), "*")

    batch_result, stream_result = run_concurrently(spark, run_job, ["batch", "stream"])
    return batch_result.union(stream_result)


def adhoc_select(
    spark: SparkSession, data_dir: str, sql: str = SENDERS_OVERVIEW_SQL
) -> DataFrame:
    """Run `sql` against the error topic. The default query summarizes activity per producer."""
    topic = logs.files(data_dir, "error_messages")
    with Workspace(spark) as workspace:
        table = logs.topic(
            "error_messages", topic, logs.MESSAGE_SCHEMAS["error_messages"]
        )
        Database(spark, workspace.database).declare(table)
        return select(spark, workspace.database, sql, logs.HOME_TIME_ZONE)


def declare_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ban messages per day, before and after a new table declaration takes effect.

    Redeclaring an existing table is a no-op ('kept'). The new declaration, which uses arrival
    time as event time, only applies once the old one has been dropped ('redeclared').
    """
    topic = logs.files(data_dir, "ban_messages")
    event_time_source = logs.topic(
        "ban_messages", topic, logs.MESSAGE_SCHEMAS["ban_messages"]
    )
    arrival_time_source = replace(
        event_time_source, computed={EVENT_TIME: "received_at"}
    )
    with Workspace(spark) as workspace:
        database = Database(spark, workspace.database).create()

        def count_per_day(stage: str) -> DataFrame:
            counts = select(
                spark, database.name, _MESSAGES_PER_DAY_SQL, logs.HOME_TIME_ZONE
            )
            return counts.select(lit(stage).alias("stage"), "*")

        database.declare(event_time_source)
        database.declare(arrival_time_source)
        original_counts = count_per_day("kept")
        database.drop(event_time_source.name)
        database.declare(arrival_time_source)
        return original_counts.union(count_per_day("redeclared"))


def error_locations_job(log: Connector, ranges: Connector, target: Target) -> Job:
    """Build a job that maintains error counts per host location, calling the IP lookup from SQL."""
    schema = "place STRING, location STRING, errors BIGINT, severe BIGINT"
    steps = [
        logs.archive_source("error_history", log),
        logs.lookup("ip_ranges", ranges),
        LocationFunction("ip_ranges"),
        Sink("error_locations", target, schema, key=["place"]),
        Insert("error_locations", _ERRORS_PER_LOCATION_SQL),
    ]
    return Job("error_locations", "monitoring", steps)


def ip_location_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and severe errors per host location, grouping unknown locations under null."""
    log = logs.files(data_dir, "error_history")
    ranges = logs.files(data_dir, "ip_ranges")
    return backlog_result(spark, error_locations_job, log, ranges).drop("place")


def adhoc_location_moves(
    spark: SparkSession, data_dir: str, sql: str = LOCATION_MOVES_SQL
) -> DataFrame:
    """Run `sql` with the IP lookup. The default query counts roles by creation and ban location."""
    with Workspace(spark) as workspace:
        database = Database(spark, workspace.database)
        for table in ("role_creations", "ban_history", "ip_ranges"):
            database.declare(logs.lookup(table, logs.files(data_dir, table)))
        database.declare(LocationFunction("ip_ranges"))
        return select(spark, database.name, sql)


def error_views_job(topic: Connector) -> Job:
    """Build a job that declares the error topic and `ERROR_VIEWS` for other jobs and queries."""
    source = logs.topic("error_messages", topic, logs.MESSAGE_SCHEMAS["error_messages"])
    # The watermark starts at the Unix epoch. Clamp earlier times so they are not treated as late.
    clamped = replace(
        source, computed={EVENT_TIME: "timestamp_seconds(greatest(logs.mtime, 0))"}
    )
    return Job("error_views", "monitoring", [clamped, *ERROR_VIEWS])


def hourly_app_errors_job(view_name: str, target: Target) -> Job:
    """Build a job that maintains hourly error counts per app from the named stored view."""
    schema = "related_app_id INT, hour_start BIGINT, errors BIGINT, max_level INT"
    sink = Sink(
        "hourly_app_errors", target, schema, key=["related_app_id", "hour_start"]
    )
    insert = Insert(sink.name, _ERRORS_PER_APP_AND_HOUR_SQL.format(view=view_name))
    return Job("hourly_app_errors", "monitoring", [sink, insert])


def stored_view_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly errors per app from a stored view, via a downstream job and an ad hoc query."""
    with Workspace(spark) as workspace:
        workspace.run(error_views_job(logs.files(data_dir, "error_messages")), "batch")
        view = f"{workspace.database}.{ERROR_VIEWS[-1].name}"
        job = hourly_app_errors_job(view, workspace.files("hourly_app_errors"))
        workspace.run(job)
        adhoc_df = select(
            spark, workspace.database, _ERRORS_PER_APP_AND_HOUR_SQL.format(view=view)
        )
    streamed_df = job.sinks[0].read(spark).select(lit("stream").alias("reader"), "*")
    return streamed_df.union(adhoc_df.select(lit("select"), "*"))
