"""Error trends over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct

from tocsin import logs
from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import MINUTE, as_seconds
from tocsin.operators.cooccurrence import count_cooccurrences
from tocsin.operators.sequences import find_runs
from tocsin.operators.series import count_per_window


def error_moving_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per service and minute, with rolling aggregates.

    These are a 15-minute rolling sum, a five-row moving average and a running total.
    """
    errors = logs.read(spark, data_dir, "error_history")
    service_window = Window.partitionBy("child_app").orderBy("window_start")
    return count_per_window(errors, ["child_app"], MINUTE, "errors").select(
        "child_app",
        col("window_start").alias("minute_start"),
        "errors",
        F.sum("errors")
        .over(service_window.rangeBetween(-14 * MINUTE, 0))
        .alias("errors_15m"),
        avg("errors").over(service_window.rowsBetween(-4, 0)).alias("mean_last_5"),
        F.sum("errors").over(service_window).alias("running_total"),
    )


def error_escalations(
    spark: SparkSession,
    data_dir: str,
    min_level_increase: int = 2,
    max_gap_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Find runs of errors per host whose level rises by at least `min_level_increase`.

    A run ends when the level drops or the gap between errors exceeds `max_gap_seconds`.
    """

    def continues_run(previous: Column, current: Column) -> Column:
        gap_seconds = as_seconds(current["mtime"]) - previous["mtime"]
        return (current["level"] >= previous["level"]) & (
            gap_seconds <= max_gap_seconds
        )

    errors = (
        logs.read(spark, data_dir, "error_history")
        .select("ip", "mtime", "msg_id", "level")
        .filter(all_not_null("ip", "mtime") & col("level").between(1, 5))
    )
    is_escalation = col("last.level") - col("first.level") >= min_level_increase
    return find_runs(
        errors, ["ip"], ["mtime", "msg_id"], continues_run, is_escalation
    ).selectExpr(
        "ip",
        "first.msg_id AS first_msg_id",
        "first.mtime AS first_mtime",
        "last.mtime AS last_mtime",
        "first.level AS from_level",
        "last.level AS to_level",
        "length AS errors",
    )


def service_cofailures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service pairs whose errors surge in the same 5-minute window, suggesting a dependency.

    A surge is a window with more than twice the service's mean count over its non-empty windows.
    """
    window_seconds = 5 * MINUTE
    errors = logs.read(spark, data_dir, "error_history")
    service_window = Window.partitionBy("child_app")
    is_surge = col("errors") * count("*").over(service_window) > 2 * F.sum(
        "errors"
    ).over(service_window)
    surges = (
        count_per_window(errors, ["child_app"], window_seconds, "errors")
        .withColumn("surging", is_surge)
        .filter("surging")
        .select(
            struct("child_app", count("*").over(service_window).alias("surges")).alias(
                "service"
            ),
            expr(f"window_start div {window_seconds} AS slot"),
        )
    )
    return count_cooccurrences(surges, "service", "slot").selectExpr(
        "a.child_app AS service_a",
        "b.child_app AS service_b",
        "together",
        "a.surges AS surges_a",
        "b.surges AS surges_b",
        "together / (a.surges + b.surges - together) AS overlap",
    )
