"""Totals and rankings over the error archive. Resent and repeated rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    when,
)

from tocsin import logs
from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import day_start, local_date
from tocsin.operators.frequent import find_frequent_values
from tocsin.operators.joins import join_skewed
from tocsin.operators.ranking import page
from tocsin.operators.sequences import row_number, apply_window_functions
from tocsin.operators.subtotals import aggregate_grouping_sets
from tocsin.storage import materialize

# Services whose failures can wait for office hours.
_NON_PAGING_SERVICES = ("helpdesk", "avatar")
OFFICE_ZONES = ("Asia/Shanghai", "Asia/Kolkata", "Europe/Berlin", "America/New_York")
# 2024-03-18 00:00 local time.
CUTOVER = 1_710_691_200


def error_triage_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return severe timeout, refusal and peer-down errors with a priority for on-call triage."""
    summary, level = col("summary"), col("level")
    return (
        logs.read(spark, data_dir, "error_history")
        .filter(level.between(3, 5) | level.isNull())
        .filter(~col("child_app").isin(*_NON_PAGING_SERVICES))
        .filter(
            summary.contains("timed out")
            | summary.contains("was refused")
            | summary.startswith("[peer_down]")
        )
        .selectExpr(
            "msg_id",
            "child_app",
            "summary",
            """CASE level WHEN 5 THEN 'page' WHEN 4 THEN 'ticket' WHEN 3 THEN 'notice'
                    ELSE 'review'
               END AS priority""",
            "coalesce(nullif(ip, ''), 'unknown') AS host",
        )
    )


def service_error_stats(
    spark: SparkSession, data_dir: str, min_errors: int = 5
) -> DataFrame:
    """Return daily counts and level statistics per service, for days with at least `min_errors`."""
    return (
        logs.read(spark, data_dir, "error_history")
        .filter(all_not_null("mtime"))
        .groupBy("child_app", local_date("mtime", logs.HOME_TIME_ZONE).alias("mdate"))
        .agg(
            count("*").alias("errors"),
            count("detail").alias("with_detail"),
            count_distinct("ip").alias("hosts"),
            count_distinct("summary").alias("summaries"),
            F.min("level").alias("min_level"),
            F.max("level").alias("max_level"),
            F.sum("level").alias("level_sum"),
            (F.sum("level") / count("level")).alias("mean_level"),
        )
        .filter(col("errors") >= min_errors)
        .withColumn("mdate", col("mdate").cast("string"))
    )


def error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up error counts by app, service and level; `depth` is the number of grouping columns."""
    dimensions = ["related_app_id", "child_app", "level"]
    base_counts = (
        logs.read(spark, data_dir, "error_history")
        .groupBy(*dimensions)
        .agg(count("*").alias("errors"), count("detail").alias("with_detail"))
    )
    grouping_sets = [dimensions[:depth] for depth in range(len(dimensions) + 1)]
    totals = aggregate_grouping_sets(
        base_counts, dimensions, grouping_sets, summed=["errors", "with_detail"]
    )
    depth = (len(dimensions) - bit_count("left_out")).alias("depth")
    return totals.select(depth, *dimensions, "errors", "with_detail")


def top_summaries_per_service(
    spark: SparkSession, data_dir: str, max_rank: int = 5
) -> DataFrame:
    """Return each service's most frequent summaries. Ties share a rank and are all included."""
    counts = (
        logs.read(spark, data_dir, "error_history")
        .filter(all_not_null("child_app", "summary"))
        .groupBy("child_app", "summary")
        .agg(count("*").alias("errors"))
    )
    # Derive ranks from a histogram of the counts to avoid sorting all of a service's summaries.
    rank_window = Window.partitionBy("child_app").orderBy(desc("errors"))
    rank_offset = F.sum("count").over(rank_window) - col("count")
    tie_keys = ["child_app", "errors"]
    top_counts = (
        counts.groupBy(*tie_keys)
        .count()
        .select(
            *tie_keys,
            rank_offset.alias("ahead"),
            F.row_number().over(rank_window).alias("count_rank"),
        )
        .filter(col("ahead") < max_rank)
    )
    top_summaries = materialize(
        join_skewed(counts, top_counts, tie_keys), "top-summaries"
    )
    return apply_window_functions(
        top_summaries, tie_keys, ["summary"], among_ties=row_number()
    ).selectExpr(
        "child_app",
        "summary",
        "errors",
        "int(ahead + 1) AS tie_rank",
        "count_rank",
        "int(ahead + among_ties) AS place",
    )


def noisiest_sources_page(
    spark: SparkSession, data_dir: str, page_number: int = 2, page_size: int = 50
) -> DataFrame:
    """Return one page of (service, host, summary) groups, ranked by error count."""
    group_keys = ["child_app", "ip", "summary"]
    errors = logs.read(spark, data_dir, "error_history").filter(
        all_not_null(*group_keys)
    )
    counts = errors.groupBy(*group_keys).agg(count("*").alias("errors"))
    return page(counts, [desc("errors"), *group_keys], page_number, page_size)


def frequent_summaries(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Return exact counts for summaries that account for at least 1 / `one_in` of all errors."""
    frequent = find_frequent_values(
        logs.read(spark, data_dir, "error_history"), "summary", one_in
    )
    return frequent.toDF("summary", "errors", "total_rows")


def host_set_changes(
    spark: SparkSession, data_dir: str, cutover: int = CUTOVER
) -> DataFrame:
    """Compare the sets of hosts with errors before and after `cutover`.

    The sets are 'either' (union), 'both' (intersection), 'gone' (before only), 'new' (after only).
    """
    return (
        logs.read(spark, data_dir, "error_history")
        .filter(all_not_null("mtime"))
        .groupBy("child_app", "ip")
        .agg(
            when(F.max("mtime") < cutover, "gone")
            .when(F.min("mtime") >= cutover, "new")
            .otherwise("both")
            .alias("fate")
        )
        .selectExpr("explode(array('either', fate)) AS set_name", "child_app", "ip")
    )


def local_day_counts(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = OFFICE_ZONES
) -> DataFrame:
    """Count errors per calendar day in each time zone, with DST-aware day start and duration."""
    dates = [local_date("mtime", zone).alias(zone) for zone in zones]
    start = day_start("date", col("time_zone"))
    end = day_start(date_add("date", 1), col("time_zone"))
    return (
        logs.read(spark, data_dir, "error_history")
        .filter(all_not_null("mtime"))
        .groupBy(*dates)
        .count()
        .unpivot("count", None, "time_zone", "date")
        .groupBy("time_zone", "date")
        .agg(F.sum("count").alias("errors"))
        .select(
            "time_zone",
            col("date").cast("string").alias("mdate"),
            start.alias("day_start"),
            (end - start).cast("int").alias("day_seconds"),
            "errors",
        )
    )
