"""Evaluate error counts against alarm thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit

from tocsin import logs
from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import HOUR, MINUTE
from tocsin.operators.joins import join_lookup
from tocsin.operators.series import count_per_window

# Sentinel join key for "all apps". App IDs are 32-bit, so it cannot collide with a real ID.
_ALL_APPS_ID = 2**32


def alarm_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which an app's error count reaches a rule's threshold.

    Each rule applies to a range of levels, for one app or all apps. Errors are aggregated before
    the join, and each count is joined only to its own app's rules and the global rules.
    """
    errors = logs.read(spark, data_dir, "error_history")
    counts = count_per_window(
        errors, ["related_app_id", "level"], MINUTE, "errors"
    ).withColumn("scope", explode(array("related_app_id", lit(_ALL_APPS_ID))))
    rules = (
        logs.read(spark, data_dir, "alarm_rules")
        .filter(all_not_null("min_count"))
        .withColumn("scope", coalesce("related_app_id", lit(_ALL_APPS_ID)))
        .drop("related_app_id")
    )
    in_range = expr(
        "level >= coalesce(min_level, level) AND level <= coalesce(max_level, level)"
    )
    return (
        join_lookup(counts, rules, ["scope"], "inner", in_range)
        .withColumnRenamed("window_start", "minute_start")
        .groupBy("rule_id", "related_app_id", "minute_start", "severity", "min_count")
        .agg(F.sum("errors").alias("errors"))
        .filter("errors >= min_count")
        .drop("min_count")
    )


def alarm_episodes(
    spark: SparkSession, data_dir: str, min_errors: int = 3
) -> DataFrame:
    """Merge consecutive minutes with at least `min_errors` into one alarm, by service and host."""
    keys = ["child_app", "ip"]
    errors = logs.read(spark, data_dir, "error_history")
    # Gaps and islands: consecutive minutes have the same offset from their row number.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("window_start"))
    return (
        count_per_window(errors, keys, MINUTE, "errors")
        .filter(col("errors") >= min_errors)
        .withColumn("episode", col("window_start") - row_number.cast("long") * MINUTE)
        .groupBy(*keys, "episode")
        .agg(
            F.min("window_start").alias("opened_at"),
            (F.max("window_start") + MINUTE).alias("closed_at"),
            F.sum("errors").alias("errors"),
            F.max("errors").alias("peak_errors"),
            expr("min_by(window_start, (-errors, window_start)) AS peak_at"),
        )
        .drop("episode")
    )


def error_spikes(
    spark: SparkSession, data_dir: str, min_errors: int = 5, factor: int = 3
) -> DataFrame:
    """Return five-minute windows with errors above `factor` times the service's prior-hour mean."""
    size = 5 * MINUTE
    errors = logs.read(spark, data_dir, "error_history")
    lookback = (
        Window.partitionBy("child_app")
        .orderBy("window_start")
        .rangeBetween(-HOUR, -size)
    )
    return (
        count_per_window(errors, ["child_app"], size, "errors")
        .withColumn("previous_hour", coalesce(F.sum("errors").over(lookback), lit(0)))
        .filter(col("errors") >= min_errors)
        .filter(col("errors") * (HOUR // size) > col("previous_hour") * factor)
    )
