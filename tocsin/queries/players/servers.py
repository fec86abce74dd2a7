"""Reports about game servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr

from tocsin import logs
from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import local_date
from tocsin.operators.graphs import find_roots
from tocsin.operators.joins import join_skewed
from tocsin.operators.ranking import first_per_key
from tocsin.storage import materialize


def server_day_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare created and banned role counts per server and day. A missing count is null."""

    def count_daily_roles(table: str, alias: str) -> DataFrame:
        return (
            logs.read(spark, data_dir, table)
            .filter(all_not_null("server_id", "role_id", "mtime"))
            .groupBy("server_id", local_date("mtime", logs.HOME_TIME_ZONE).alias("day"))
            .agg(count_distinct("role_id").alias(alias))
        )

    created = count_daily_roles("role_creations", "created_roles")
    banned = count_daily_roles("ban_history", "banned_roles")
    return created.join(banned, ["server_id", "day"], "full").selectExpr(
        "server_id",
        "CAST(day AS STRING) AS mdate",
        "created_roles",
        "banned_roles",
        "coalesce(created_roles, 0) - coalesce(banned_roles, 0) AS net_roles",
    )


def merged_server_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each server to the root of its merge chain and total the bans per root server.

    `home_server_id` is the root, or null if the merge chain leads to a cycle.
    """
    latest_versions = first_per_key(
        logs.read(spark, data_dir, "server_versions"),
        ["server_id"],
        [desc("valid_from"), desc("change_id")],
    )
    merges = latest_versions.filter(all_not_null("merged_into")).select(
        "server_id", "merged_into"
    )
    bans = logs.read(spark, data_dir, "ban_history").filter(all_not_null("server_id"))
    servers = materialize(
        bans.selectExpr("server_id", "1 AS bans")
        .union(latest_versions.selectExpr("server_id", "0 AS bans"))
        .groupBy("server_id")
        .agg(F.sum("bans").alias("bans"))
        .join(
            find_roots(merges.toDF("node", "target")), expr("server_id = node"), "left"
        )
        .selectExpr(
            "server_id",
            "IF(node IS NULL, server_id, root) AS home_server_id",
            "IF(node IS NULL, 0, CAST(hops AS INT)) AS hops",
            "bans",
        ),
        "server-homes",
    )
    root_totals = servers.groupBy("home_server_id").agg(
        F.sum("bans").alias("home_bans")
    )
    return join_skewed(servers, root_totals, ["home_server_id"], "left")
