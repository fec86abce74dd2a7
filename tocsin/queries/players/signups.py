"""Streaming jobs over the role-creation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tocsin import (
    Connector,
    FirstSightings,
    Insert,
    Job,
    Scope,
    Settings,
    Sink,
    Target,
    backlog_result,
    logs,
)
from tocsin.functions.players import ACCOUNT_KEY, has_account
from tocsin.functions.times import MINUTE, local_date_text
from tocsin.queries.players import DATABASE


def new_accounts_job(log: Connector, target: Target) -> Job:
    """Build a job that upserts the earliest role creation for each account.

    The sink keeps the oldest row per account, so deduplication needs no streaming state and
    survives restarts. An earlier creation replaces the stored row however late it arrives.
    """

    def select_creations(scope: Scope) -> DataFrame:
        date = local_date_text("mtime", scope.settings.time_zone)
        return (
            scope.table("role_creations")
            .filter(has_account() & col("mtime").isNotNull())
            .select(
                *ACCOUNT_KEY, "role_id", "server_id", "via", date, "mtime", "msg_id"
            )
        )

    schema = (
        "upf INT, account_name STRING, role_id BIGINT, server_id BIGINT, via STRING,"
        " mdate STRING, mtime INT, msg_id BIGINT"
    )
    sink = Sink(
        "new_accounts",
        target,
        schema,
        ACCOUNT_KEY,
        ["mtime", "msg_id"],
        keep_oldest=True,
    )
    steps = [
        logs.archive_source("role_creations", log),
        sink,
        Insert(sink.name, select_creations),
    ]
    return Job("new_accounts", DATABASE, steps, Settings(logs.HOME_TIME_ZONE))


def new_accounts_by_upf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first role creation for each account on each account platform."""
    log = logs.files(data_dir, "role_creations")
    return backlog_result(spark, new_accounts_job, log).drop("msg_id")


def signup_bursts_job(log: Connector, target: Target, min_accounts: int = 5) -> Job:
    """Build a job that raises an alarm on signup bursts.

    A burst is at least `min_accounts` accounts creating roles from one IP in a ten-minute window.
    """

    def filter_signups(scope: Scope) -> DataFrame:
        return scope.table("role_creations").filter(has_account() & (col("ip") != ""))

    alarm_sql = f"""
        SELECT ip, window_start, count(*) FROM accounts_seen
        GROUP BY ip, window_start, closes_at HAVING count(*) >= {min_accounts}"""
    schema = "ip STRING, window_start BIGINT, accounts BIGINT"
    steps = [
        logs.archive_source("role_creations", log),
        FirstSightings(
            "accounts_seen",
            filter_signups,
            ["ip", *ACCOUNT_KEY],
            10 * MINUTE,
            5 * MINUTE,
        ),
        Sink("signup_bursts", target, schema, key=["ip", "window_start"]),
        Insert("signup_bursts", alarm_sql),
    ]
    return Job("signup_bursts", DATABASE, steps)


def signup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs and ten-minute windows with enough signups to suggest an account farm."""
    return backlog_result(
        spark, signup_bursts_job, logs.files(data_dir, "role_creations")
    )
