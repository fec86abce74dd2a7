"""Drills: replay a retained topic while stopping, rebuilding or crashing a job.

Each returns the tables that the job leaves behind, which shows what the event does to results.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tocsin import EachBatch, Insert, Job, Scope, Workspace, logs
from tocsin.functions.times import parse_utc
from tocsin.queries.alarms.bans import ban_alarm_job, ban_alarm_table
from tocsin.queries.alarms.errors import (
    error_alarm_job,
    error_minutes_job,
    error_minutes_table,
)
from tocsin.sources.replay import Cuts, TopicReplay

# When drills interrupt a job by default: at the evening peak of each retained day, with windows
# of every size still open.
INTERRUPTIONS = tuple(parse_utc(f"2024-04-0{day} 12:10:30") for day in (1, 2, 3))
STOP_AT = INTERRUPTIONS[1]
RESTART_AT = parse_utc("2024-04-02 12:15:00")


class PlannedCrash(RuntimeError):
    """The failure that a crash drill causes."""


def ban_alarm_stop_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """The ban alarms after a stop and a resume: an open window goes on from its saved count."""
    replay = TopicReplay(logs.read(spark, data_dir, "ban_messages"), [stop_at])
    with Workspace(spark) as workspace:
        target = workspace.files("ban_alarms")
        job = workspace.own(ban_alarm_job(replay.topic, target)).with_settings(
            trigger_seconds=0
        )
        for _ in replay.deliveries():
            workspace.runner.run(job).catch_up()
            workspace.runner.stop(job)
        return ban_alarm_table(target).read(spark)


def ban_alarm_fresh_start(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = STOP_AT,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """The ban alarms after a forced fresh start, which forgets open windows and skips the gap."""
    replay = TopicReplay(
        logs.read(spark, data_dir, "ban_messages"), [stop_at, restart_at]
    )
    before_stop = 1
    while_stopped = 2
    after_restart = 3
    with Workspace(spark) as workspace:
        target = workspace.files("ban_alarms")
        job = ban_alarm_job(replay.topic, target)
        replay.deliver(before_stop)
        workspace.run(job)
        replay.deliver(while_stopped)
        workspace.run(job, force=True)
        replay.deliver(after_restart)
        workspace.run(job)
        return ban_alarm_table(target).read(spark)


def ban_alarm_rebuild_run(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """The old and the new target of a ban alarm that is redeclared and resumes its state."""
    replay = TopicReplay(logs.read(spark, data_dir, "ban_messages"), [stop_at])
    with Workspace(spark) as workspace:
        targets = {name: workspace.files(name) for name in ("old", "new")}
        replay.deliver(1)
        workspace.run(ban_alarm_job(replay.topic, targets["old"]))
        replay.deliver(2)
        changed = workspace.own(ban_alarm_job(replay.topic, targets["new"]))
        workspace.runner.rebuild(changed, "backlog").wait()
    old, new = (
        ban_alarm_table(target).read(spark).select(lit(name).alias("target"), "*")
        for name, target in targets.items()
    )
    return old.union(new)


def crash_after_write(workspace: Workspace, job: Job) -> None:
    """Run the job so that it fails between writing a batch's results and saving its progress."""

    def crashing(insert: Insert) -> EachBatch:
        def write_and_fail(rows: DataFrame, scope: Scope, _: str) -> None:
            scope.sink(insert.into).write(rows)
            raise PlannedCrash("this failure is part of a drill")

        return EachBatch(insert.name, insert.query, write_and_fail)

    steps = [crashing(step) if isinstance(step, Insert) else step for step in job.steps]
    try:
        workspace.run(replace(job, steps=steps))
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise


def error_minutes_crash_recovery(
    spark: SparkSession,
    data_dir: str,
    cuts: Cuts = INTERRUPTIONS,
    crash_in: int | None = 2,
) -> DataFrame:
    """The per-minute error counts after a crash in delivery `crash_in`, none lost or doubled."""
    replay = TopicReplay(logs.read(spark, data_dir, "error_messages"), cuts)
    with Workspace(spark) as workspace:
        target = workspace.files("error_minutes")
        job = error_minutes_job(replay.topic, target)
        for delivery in replay.deliveries():
            if delivery == crash_in:
                crash_after_write(workspace, job)
            workspace.run(job)
        return error_minutes_table(target).read(spark)


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each alarm table, after starting, listing and stopping all jobs together."""
    with Workspace(spark) as workspace:
        errors = error_alarm_job(
            logs.files(data_dir, "error_messages"), workspace.files("errors")
        )
        bans = ban_alarm_job(
            logs.files(data_dir, "ban_messages"), workspace.files("bans")
        )
        jobs = [
            workspace.own(job).with_settings(trigger_seconds=0)
            for job in (errors, bans)
        ]
        for submission in workspace.runner.run_all(jobs):
            submission.catch_up()
        running = workspace.runner.running(workspace.database)
        if running != sorted(job.name for job in jobs):
            raise RuntimeError(f"a job has ended by itself; still running: {running}")
        if workspace.runner.run_all(jobs):
            raise RuntimeError("a second start of a running job was not refused")
        workspace.runner.stop_all(workspace.database)

    def described(job: Job, count: str) -> DataFrame:
        (table,) = job.sinks
        return table.read(spark).agg(
            lit(job.name).alias("job_name"),
            F.count("*").alias("stored_rows"),
            coalesce(F.sum(col(count).cast("long")), lit(0)).alias("total_count"),
            F.max("mtime").cast("long").alias("newest_mtime"),
        )

    return described(errors, "cnt").union(described(bans, "count_ban_key"))
