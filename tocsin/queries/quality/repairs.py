"""Reconciliation and correction of ban counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from tocsin import Sink, Target, logs
from tocsin.functions.times import local_date_text, window_start
from tocsin.operators.lateness import seconds_late, with_watermark
from tocsin.plans.workspace import scratch_files
from tocsin.queries.alarms.bans import BAN_WINDOW, archived_ban_counts


def compute_window_corrections(bans: DataFrame, zone: str) -> DataFrame:
    """Return the on-time and total counts for each window undercounted because of late bans."""
    records = bans.select(
        "msg_id", "mtime", col("ban_key").isNotNull().alias("counted")
    )
    return (
        with_watermark(records, arrival="msg_id", time="mtime")
        .filter("counted")
        .groupBy(window_start("mtime", BAN_WINDOW).alias("start"))
        .agg(
            count("*").alias("bans"),
            count_if(seconds_late("mtime", BAN_WINDOW) >= 0).alias("late"),
        )
        .filter("late > 0")
        .select(
            col("start").alias("mtime"),
            local_date_text("start", zone).alias("mdate"),
            expr("bans - late AS on_time_count"),
            col("bans").alias("count_ban_key"),
        )
    )


def corrections_table(target: Target) -> Sink:
    """Define the sink with one row per 30-minute window that the stream undercounted."""
    schema = "mtime BIGINT, mdate STRING, on_time_count BIGINT, count_ban_key BIGINT"
    return Sink("ban_corrections", target, schema, key=["mtime"])


def late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections computed from the ban archive and return the corrections table."""
    table = corrections_table(scratch_files(spark, "ban_corrections"))
    table.write(
        compute_window_corrections(
            logs.read(spark, data_dir, "ban_history"), logs.HOME_TIME_ZONE
        )
    )
    return table.read(spark)


def ban_sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each window's stored ban count against a recount from the archive."""
    stored = logs.read(spark, data_dir, "stored_ban_alarms").selectExpr(
        "mtime", "count_ban_key AS stored_count", "true AS is_stored"
    )
    recounted = archived_ban_counts(spark, data_dir).selectExpr(
        "mtime", "count_ban_key AS recount"
    )
    return stored.join(recounted, "mtime", "full").selectExpr(
        "mtime",
        "stored_count",
        "recount",
        """CASE WHEN is_stored IS NULL THEN 'missing'
                WHEN recount IS NULL THEN 'unsupported'
                WHEN stored_count = recount THEN 'equal'
                ELSE 'differs'
           END AS verdict""",
        "coalesce(recount, 0) - coalesce(stored_count, 0) AS difference",
    )
