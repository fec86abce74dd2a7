"""Streaming error counts per service."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, lit

from tocsin import (
    Connector,
    EachBatch,
    Insert,
    Job,
    Scope,
    Settings,
    Sink,
    Target,
    View,
    Workspace,
    backlog_result,
    logs,
)
from tocsin.functions.nulls import all_not_null
from tocsin.functions.sketches import SKETCH_AGGREGATION_CONF, distinct_sketch
from tocsin.functions.times import HOUR, MINUTE, local_date_text, window_start
from tocsin.queries.alarms.errors import ERROR_KEY
from tocsin.queries.errors import DATABASE
from tocsin.storage import cached
from tocsin.streaming.upkeep import LAST_BATCH, apply_increments
from tocsin.streaming.windows import WINDOW_COLUMNS, calendar_days, sliding, tumbling

_GRAINS = {
    "minute": partial(tumbling, seconds=MINUTE),
    "hour": partial(tumbling, seconds=HOUR),
    "day": partial(calendar_days, zone=logs.HOME_TIME_ZONE),
}


def error_grains_job(log: Connector, targets: Mapping[str, Target]) -> Job:
    """Build a job that fans one view out to a count table per grain in `targets`.

    Supported grains are "minute", "hour" and "day".
    """

    def count_by_grain(grain: str, scope: Scope) -> DataFrame:
        windowed = _GRAINS[grain](scope.table("service_errors"))
        return (
            windowed.groupBy("child_app", *WINDOW_COLUMNS)
            .agg(count("detail"))
            .drop("closes_at")
        )

    view_sql = (
        "SELECT * FROM error_history WHERE child_app IS NOT NULL AND mtime IS NOT NULL"
    )
    steps = [
        logs.archive_source("error_history", log),
        View("service_errors", view_sql),
    ]
    for grain, target in targets.items():
        schema = "child_app STRING, window_start BIGINT, cnt BIGINT"
        sink = Sink(
            f"errors_per_{grain}", target, schema, key=["child_app", "window_start"]
        )
        steps += [sink, Insert(sink.name, partial(count_by_grain, grain))]
    return Job("error_grains", DATABASE, steps)


def view_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's errors with a non-null detail per minute, hour and local day."""
    with Workspace(spark) as workspace:
        targets = {grain: workspace.files(grain) for grain in _GRAINS}
        job = error_grains_job(logs.files(data_dir, "error_history"), targets)
        workspace.run(job)
    tables = (
        sink.read(spark).select(lit(grain).alias("grain"), "*")
        for grain, sink in zip(targets, job.sinks, strict=True)
    )
    return reduce(DataFrame.union, tables)


def sliding_counts_job(log: Connector, target: Target) -> Job:
    """Build a job that tracks each service's error count and maximum level in sliding windows.

    Windows are five minutes long and slide by one minute.
    """

    def aggregate_windows(scope: Scope) -> DataFrame:
        errors = scope.table("error_history").filter(all_not_null("child_app"))
        window_seconds = 5 * MINUTE
        return (
            sliding(errors, window_seconds, every=MINUTE)
            .groupBy("child_app", *WINDOW_COLUMNS)
            .agg(col("window_start") + window_seconds, count("*"), F.max("level"))
            .drop("closes_at")
        )

    schema = "child_app STRING, window_start BIGINT, window_end BIGINT, errors BIGINT, max_level INT"
    sink = Sink("recent_errors", target, schema, key=["child_app", "window_start"])
    steps = [
        logs.archive_source("error_history", log),
        sink,
        Insert(sink.name, aggregate_windows),
    ]
    return Job(
        "error_sliding_counts", DATABASE, steps, Settings(trigger_seconds=MINUTE)
    )


def error_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's errors in five-minute windows that slide by one minute."""
    return backlog_result(
        spark, sliding_counts_job, logs.files(data_dir, "error_history")
    )


def alarm_keys_job(log: Connector, target: Target) -> Job:
    """Build a job that estimates distinct alarm keys per service and day in bounded HLL state."""

    def estimate_distinct_keys(scope: Scope) -> DataFrame:
        zone = scope.settings.time_zone
        errors = scope.table("error_history").filter(all_not_null(*ERROR_KEY))
        approx_key_count = hll_sketch_estimate(distinct_sketch(*ERROR_KEY))
        return (
            calendar_days(errors, zone)
            .groupBy("child_app", *WINDOW_COLUMNS)
            .agg(local_date_text("window_start", zone), count("*"), approx_key_count)
            .drop(*WINDOW_COLUMNS)
        )

    schema = "child_app STRING, mdate STRING, errors BIGINT, alarm_keys BIGINT"
    sink = Sink("alarm_keys", target, schema, key=["child_app", "mdate"])
    steps = [
        logs.archive_source("error_history", log),
        sink,
        Insert(sink.name, estimate_distinct_keys),
    ]
    settings = Settings(
        logs.HOME_TIME_ZONE, trigger_seconds=MINUTE, spark=SKETCH_AGGREGATION_CONF
    )
    return Job("alarm_keys", DATABASE, steps, settings)


def approx_distinct_alarm_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's daily alarm key cardinality, which drives state and table size."""
    return backlog_result(spark, alarm_keys_job, logs.files(data_dir, "error_history"))


_HOURLY_KEY = ["child_app", "hour_start"]


def hourly_errors_table(target: Target) -> Sink:
    """Define a sink with one row per service and hour, each recording its last applied batch."""
    schema = f"child_app STRING, hour_start BIGINT, cnt BIGINT, {LAST_BATCH} STRING"
    return Sink("hourly_errors", target, schema, _HOURLY_KEY)


def _count_hourly_errors(errors: DataFrame) -> DataFrame:
    return (
        errors.filter(all_not_null("child_app", "mtime"))
        .groupBy("child_app", window_start("mtime", HOUR).alias("hour_start"))
        .agg(count("detail").alias("cnt"))
    )


def backfill_hourly_errors(archived_errors: DataFrame, target: Target) -> None:
    """Backfill the hourly table from the archive. Run this before `hourly_errors_job` starts."""
    counts = _count_hourly_errors(archived_errors).withColumn(
        LAST_BATCH, lit("backfill")
    )
    hourly_errors_table(target).write(counts)


def hourly_errors_job(topic: Connector, target: Target) -> Job:
    """Build a job that increments the stored hourly counts with errors from the topic.

    State lives in the target table, so late data is never dropped and streaming state never grows.
    """

    def upsert_counts(errors: DataFrame, scope: Scope, batch_id: str) -> None:
        sink = scope.sink("hourly_errors")
        with cached(_count_hourly_errors(errors)) as counts:
            sink.write(apply_increments(sink, counts, _HOURLY_KEY, "cnt", batch_id))

    steps = [
        logs.topic("error_messages", topic, logs.MESSAGE_SCHEMAS["error_messages"]),
        hourly_errors_table(target),
        EachBatch("hourly_errors", "SELECT logs.* FROM error_messages", upsert_counts),
    ]
    return Job("hourly_errors", DATABASE, steps, Settings(trigger_seconds=MINUTE))


def history_to_live_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly error counts backfilled from the archive and then updated from the stream."""
    with Workspace(spark) as workspace:
        target = workspace.files("hourly_errors")
        backfill_hourly_errors(logs.read(spark, data_dir, "error_history"), target)
        workspace.run(hourly_errors_job(logs.files(data_dir, "error_messages"), target))
        return hourly_errors_table(target).read(spark).drop(LAST_BATCH)
