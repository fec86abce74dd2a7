"""Reports over the ban archive."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from tocsin import logs
from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import (
    DAY,
    as_seconds,
    day_start,
    local_date,
    local_hour,
    window_start,
)
from tocsin.operators.joins import join_skewed
from tocsin.operators.locations import IpLocations
from tocsin.operators.sequences import lead, lag, row_number, apply_window_functions
from tocsin.operators.subtotals import aggregate_grouping_sets
from tocsin.queries.alarms.bans import BAN_WINDOW

_SHIFT_HOURS = 8
# Dashboards use a fixed offset, so that every day has the same 48 windows.
_DASHBOARD_ZONE = "+08:00"


def ip_location_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ban with the geolocation of the player's IP address, or null if unknown."""
    locations = IpLocations(logs.read(spark, data_dir, "ip_ranges"))
    return locations.locate(
        logs.read(spark, data_dir, "ban_history").select("msg_id", "ip")
    )


def ban_role_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join bans to role creations, adding the role's age and whether the IPs match."""

    def select_prefixed_records(df: DataFrame, prefix: str) -> DataFrame:
        deduped = df.select("role_id", "msg_id", "mtime", "ip").distinct()
        return deduped.toDF(
            "role_id", f"{prefix}_msg_id", f"{prefix}_time", f"{prefix}_ip"
        )

    bans = select_prefixed_records(logs.read(spark, data_dir, "ban_history"), "ban")
    creations = logs.read(spark, data_dir, "role_creations")
    # AQE splits skewed partitions on both sides of an inner join, but not of a left join.
    matched = join_skewed(
        bans, select_prefixed_records(creations, "creation"), ["role_id"]
    )
    unmatched = join_skewed(
        bans, creations.select("role_id").distinct(), ["role_id"], "anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "ban_msg_id",
        "creation_msg_id",
        "role_id",
        (as_seconds("ban_time") - col("creation_time")).alias("age_seconds"),
        expr("ban_ip = creation_ip AS same_ip"),
    )


def ban_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bans and distinct banned roles over a cube of platform, reason and automatic flag."""
    dimensions = ["upf", "category", "auto"]
    per_role = (
        logs.read(spark, data_dir, "ban_history")
        .groupBy(*dimensions, "role_id")
        .agg(count("*").alias("bans"))
    )
    grouping_sets = [
        cols for n in range(len(dimensions) + 1) for cols in combinations(dimensions, n)
    ]
    role_count = count_distinct("role_id").alias("banned_roles")
    totals = aggregate_grouping_sets(
        per_role, dimensions, grouping_sets, summed=["bans"], further=[role_count]
    )
    return totals.select("left_out", *dimensions, "bans", "banned_roles")


def repeat_ban_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each role's bans, excluding resends, and add the gaps to the previous and next ban."""
    bans = (
        logs.read(spark, data_dir, "ban_history")
        .filter(
            "role_id IS NOT NULL AND mtime IS NOT NULL AND is_retran IS DISTINCT FROM 1"
        )
        .select("msg_id", "role_id", "mtime", "category")
    )
    ordered = apply_window_functions(
        bans,
        ["role_id"],
        ["mtime", "msg_id"],
        ban_number=row_number(),
        before=lag("mtime", "category"),
        after=lead("mtime"),
    )
    return ordered.select(
        "msg_id",
        "role_id",
        "mtime",
        "ban_number",
        (as_seconds("mtime") - col("before.mtime")).alias("seconds_since"),
        col("before.category").alias("previous_category"),
        (col("after.mtime") - as_seconds("mtime")).alias("seconds_until"),
    )


def ban_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bans per day and shift, with the share of automatic bans and the review due date."""
    return (
        logs.read(spark, data_dir, "ban_history")
        .filter(all_not_null("mtime"))
        .groupBy(
            local_date("mtime", logs.HOME_TIME_ZONE).alias("day"),
            (local_hour("mtime", logs.HOME_TIME_ZONE) / _SHIFT_HOURS)
            .cast("int")
            .alias("shift"),
        )
        .agg(count("*").alias("bans"), count_if(col("auto") == 1).alias("automatic"))
        .selectExpr(
            "CAST(day AS STRING) AS mdate",
            "shift",
            "weekofyear(day) AS iso_week",
            "weekday(day) + 1 AS weekday",
            "CAST(add_months(day, 1) AS STRING) AS review_date",
            "bans",
            f"bans div {_SHIFT_HOURS} AS bans_per_hour",
            # Use integer arithmetic for exact half-up rounding.
            "CAST((2000 * automatic + bans) div (2 * bans) AS INT) AS auto_permille",
        )
    )


def running_daily_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily running totals of bans and distinct banned roles per 30-minute window.

    Every window of a day with bans is included, even if the window is empty.
    """
    # A role counts toward the day's distinct total only in the first window in which it is banned.
    first_window = F.min("window_start").over(Window.partitionBy("day", "role_id"))
    nonempty_windows = (
        logs.read(spark, data_dir, "ban_history")
        .filter(all_not_null("mtime"))
        .groupBy(window_start("mtime", BAN_WINDOW).alias("window_start"), "role_id")
        .count()
        .withColumn("day", local_date("window_start", _DASHBOARD_ZONE))
        .withColumn(
            "new_role", when(col("window_start") == first_window, col("role_id"))
        )
        .groupBy("day", "window_start")
        .agg(expr("struct(sum(count) AS bans, count(new_role) AS roles) AS tally"))
    )
    midnight = day_start("day", _DASHBOARD_ZONE)
    all_windows = sequence(midnight, midnight + DAY - 1, lit(BAN_WINDOW).cast("long"))
    cumulative_window = Window.partitionBy("day").orderBy("window_start")
    bans, roles = (
        expr(f"coalesce(tallies[window_start].{n}, 0)") for n in ("bans", "roles")
    )
    return (
        nonempty_windows.groupBy("day")
        .agg(expr("map_from_entries(collect_list((window_start, tally))) AS tallies"))
        .withColumn("window_start", explode(all_windows))
        .select(
            "window_start",
            col("day").cast("string").alias("mdate"),
            bans.alias("bans"),
            F.sum(bans).over(cumulative_window).alias("bans_so_far"),
            F.sum(roles).over(cumulative_window).alias("roles_so_far"),
        )
    )
