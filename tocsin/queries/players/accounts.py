"""Reports about accounts and their devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from tocsin import Sink, Target, logs
from tocsin.functions.nulls import all_not_null
from tocsin.functions.players import ACCOUNT_KEY, has_account, has_device
from tocsin.functions.sketches import distinct_sketch
from tocsin.functions.times import DAY, WEEK, as_seconds, local_date, local_date_text
from tocsin.operators.graphs import connected_components
from tocsin.operators.joins import join_skewed
from tocsin.operators.ranking import first_per_key
from tocsin.plans.workspace import scratch_files
from tocsin.storage import materialize


def _banned_accounts(bans: DataFrame) -> DataFrame:
    return bans.filter(has_account()).select(*ACCOUNT_KEY).distinct()


def unbanned_sibling_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return never-banned roles of banned accounts, which may indicate ban evasion."""
    bans = logs.read(spark, data_dir, "ban_history")
    return (
        logs.read(spark, data_dir, "role_creations")
        .filter(has_account() & col("role_id").isNotNull())
        .select(*ACCOUNT_KEY, "role_id")
        .distinct()
        .transform(join_skewed, bans.select("role_id").distinct(), ["role_id"], "anti")
        .transform(join_skewed, _banned_accounts(bans), ACCOUNT_KEY, "semi")
        .select(*ACCOUNT_KEY, "role_id")
    )


def new_account_ban_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new accounts per day and sales channel, and those banned within a day or a week."""
    cohort_columns = ["upf", "platform", "mdate"]
    is_valid = has_account() & col("mtime").isNotNull()
    first_creations = (
        logs.read(spark, data_dir, "role_creations")
        .filter(is_valid)
        .transform(first_per_key, ACCOUNT_KEY, ["mtime", "msg_id"])
        .select(
            *ACCOUNT_KEY,
            "platform",
            local_date_text("mtime", logs.HOME_TIME_ZONE).alias("mdate"),
            as_seconds("mtime").alias("started"),
        )
    )
    bans = (
        logs.read(spark, data_dir, "ban_history")
        .filter(is_valid)
        .select(*ACCOUNT_KEY, "mtime")
    )
    first_bans = (
        join_skewed(
            bans, first_creations, ACCOUNT_KEY, condition=col("mtime") >= col("started")
        )
        .groupBy(*cohort_columns, "account_name")
        .agg(expr("min(mtime - started) AS age"))
    )
    # The union has one row per account with a null `age`, plus a non-null one if it was banned.
    return (
        first_creations.unionByName(first_bans, allowMissingColumns=True)
        .groupBy(*cohort_columns)
        .agg(
            count_if(col("age").isNull()).alias("new_accounts"),
            count_if(col("age") < DAY).alias("banned_1d"),
            count_if(col("age") < WEEK).alias("banned_7d"),
        )
        .withColumn("ban_rate", col("banned_7d") / col("new_accounts"))
    )


def daily_devices_table(target: Target) -> Sink:
    """Define a sink with one sketch per account platform and day. Any day is safe to rewrite."""
    return Sink(
        "daily_devices", target, "upf INT, day DATE, devices BINARY", key=["upf", "day"]
    )


def build_daily_device_sketches(creations: DataFrame, zone: str) -> DataFrame:
    """Build the HLL sketches for `daily_devices_table` for the days in `creations`."""
    return (
        creations.filter(all_not_null("upf", "mtime"))
        .filter(has_device())
        .groupBy("upf", local_date("mtime", zone).alias("day"))
        .agg(distinct_sketch("device_id").alias("devices"))
    )


def estimate_weekly_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct device counts using only the daily sketches."""
    return (
        sketches.withColumn("week_end", explode(sequence("day", date_add("day", 6))))
        .groupBy("upf", col("week_end").cast("string").alias("mdate"))
        .agg(
            expr(
                "max(IF(day = week_end, hll_sketch_estimate(devices), NULL)) AS devices_1d"
            ),
            hll_sketch_estimate(hll_union_agg("devices")).alias("devices_7d"),
        )
        .filter(all_not_null("devices_1d"))
    )


def approx_weekly_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices that created roles per day and trailing week."""
    table = daily_devices_table(scratch_files(spark, "daily_devices"))
    table.write(
        build_daily_device_sketches(
            logs.read(spark, data_dir, "role_creations"), logs.HOME_TIME_ZONE
        )
    )
    return estimate_weekly_devices(table.read(spark))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account rings (connected components over shared devices) with size and ban counts.

    An account's node ID is its lowest `msg_id`. Each account is linked only to the lowest node
    on each of its devices, so a device with n accounts produces n edges rather than n squared.
    """
    account_devices = materialize(
        logs.read(spark, data_dir, "role_creations")
        .filter(has_account())
        .groupBy(*ACCOUNT_KEY, when(has_device(), col("device_id")).alias("device_id"))
        .agg(F.min("msg_id").alias("node")),
        "account-devices",
    )
    accounts = materialize(
        account_devices.groupBy(*ACCOUNT_KEY).agg(F.min("node").alias("node")),
        "accounts",
    )
    devices = account_devices.filter(all_not_null("device_id")).drop("node")
    device_nodes = materialize(
        join_skewed(devices, accounts, ACCOUNT_KEY).selectExpr(
            "device_id", "node AS a"
        ),
        "device-uses",
    )
    min_node_per_device = device_nodes.groupBy("device_id").agg(F.min("a").alias("b"))
    edges = join_skewed(device_nodes, min_node_per_device, ["device_id"]).select(
        "a", "b"
    )

    non_root_nodes = connected_components(edges).toDF("node", "ring_id")
    root_nodes = non_root_nodes.selectExpr("ring_id AS node", "ring_id").distinct()
    banned = _banned_accounts(logs.read(spark, data_dir, "ban_history"))
    members = materialize(
        accounts.join(non_root_nodes.union(root_nodes), "node")
        .join(banned.withColumn("banned", lit(True)), list(ACCOUNT_KEY), "left")
        .fillna({"banned": False}),
        "ring-members",
    )
    ring_stats = members.groupBy("ring_id").agg(
        count("*").alias("ring_accounts"), count_if("banned").alias("ring_banned")
    )
    return join_skewed(members, ring_stats, ["ring_id"]).select(
        *ACCOUNT_KEY, "ring_id", "ring_accounts", "banned", "ring_banned"
    )
