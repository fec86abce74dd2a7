"""Checks for late or incorrectly dated records and the resulting data loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    unix_millis,
    when,
    year,
)

from tocsin import logs
from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    as_seconds,
    day_start,
    local_date,
    local_time_text,
    parse_date,
    window_start,
)
from tocsin.operators.lateness import (
    seconds_late,
    with_watermark_sender,
    with_watermark,
)

# The full years, from the epoch onward, that fit in 32-bit epoch seconds.
_PLAUSIBLE_YEARS = (1970, 2037)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def date_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each producer-supplied date string and count the rows whose event date matches."""
    zone = logs.HOME_TIME_ZONE
    per_event_date = (
        logs.read(spark, data_dir, "error_history")
        .groupBy("mdate", local_date("mtime", zone).alias("true_date"))
        .agg(
            count("*").alias("rows"),
            F.min("mtime").alias("earliest"),
            F.max("mtime").alias("latest"),
        )
    )
    parsed_date = parse_date(col("mdate"))
    valid_date = when(year(parsed_date).between(*_PLAUSIBLE_YEARS), parsed_date)
    return (
        per_event_date.withColumn("claimed", valid_date)
        .groupBy("mdate", day_start("claimed", zone).alias("day_start"))
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(IF(claimed = true_date, rows, 0)) AS agreeing"),
            local_time_text(F.min("earliest"), zone).alias("first_time"),
            local_time_text(F.max("latest"), zone).alias("last_time"),
        )
    )


def _errors_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = logs.read(spark, data_dir, "error_history").select("msg_id", "mtime")
    return with_watermark(errors, arrival="msg_id", time="mtime")


def late_rows_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors that arrived after the watermark closed their one-minute window."""
    return (
        _errors_with_watermark(spark, data_dir)
        .select(
            "msg_id",
            "mtime",
            (window_start("mtime", MINUTE) + MINUTE).alias("window_end"),
            "watermark",
            seconds_late("mtime", MINUTE).alias("late_seconds"),
        )
        .filter("late_seconds >= 0")
    )


def watermark_delay_costs(
    spark: SparkSession,
    data_dir: str,
    window_sizes: Sequence[int] = (MINUTE, 30 * MINUTE),
    delays: Sequence[int] = (0, 5, 30, 5 * MINUTE, HOUR, DAY),
) -> DataFrame:
    """Count the errors each window size and watermark delay would drop, in a single replay."""
    window_size = col("size")
    per_window = (
        _errors_with_watermark(spark, data_dir)
        .withColumn("size", explode(lit(list(window_sizes))))
        .withColumn("late_by", seconds_late("mtime", window_size))
        .groupBy("size", window_start("mtime", window_size))
        .agg(
            count("*").alias("records"),
            *(
                count_if(col("late_by") >= delay).alias(f"lost_{delay}")
                for delay in delays
            ),
        )
    )
    scenarios_sql = ", ".join(
        f"""struct({seconds} AS window_seconds, {delay} AS delay_seconds,
                   coalesce(sum(lost_{delay}) FILTER (WHERE size = {seconds}), 0) AS late_records,
                   count_if(size = {seconds} AND lost_{delay} > 0) AS windows_hit,
                   sum(records) FILTER (WHERE size = {seconds}) AS records)"""
        for seconds in window_sizes
        for delay in delays
    )
    return (
        per_window.agg(expr(f"array({scenarios_sql}) AS choices"))
        .select(inline("choices"))
        .withColumn("late_share", expr("coalesce(late_records / records, 0)"))
        .drop("records")
    )


def watermark_culprits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts whose event times advanced the watermark and made other errors late.

    With no watermark delay, one fast clock makes every other host's records late. The result lists
    the hosts to fix, each with the number of drops it caused and its maximum event-time lead.
    """
    errors = logs.read(spark, data_dir, "error_history").select("msg_id", "mtime", "ip")
    return (
        with_watermark_sender(errors, arrival="msg_id", time="mtime", sender="ip")
        .filter(seconds_late("mtime", MINUTE) >= 0)
        .groupBy(col("pacemaker").alias("ip"))
        .agg(
            count("*").alias("records_lost"),
            F.max(col("watermark") - col("mtime")).alias("max_lead_seconds"),
            F.max("watermark").alias("last_watermark"),
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's median and tail delivery latency using bounded-size sketches."""
    delay_ms = unix_millis("received_at") - as_seconds("mtime") * 1000
    return (
        logs.read(spark, data_dir, "error_history")
        .filter(all_not_null("mtime"))
        .groupBy("child_app")
        .agg(
            count("*").alias("row_count"),
            percentile_approx(delay_ms, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max(delay_ms).alias("max_ms"),
        )
        .selectExpr(
            "child_app",
            "row_count",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p95_ms",
            "quantiles[2] AS p99_ms",
            "max_ms",
        )
    )
