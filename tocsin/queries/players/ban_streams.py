"""Streaming tables derived from the ban log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tocsin import (
    AsOfJoin,
    Connector,
    EachBatch,
    Files,
    Insert,
    Job,
    Scope,
    Settings,
    Sink,
    Target,
    Workspace,
    backlog_result,
    logs,
)
from tocsin.functions.times import HOUR, MINUTE
from tocsin.operators.ranking import first_per_key
from tocsin.queries.players import DATABASE
from tocsin.sources.replay import Cuts, TopicReplay
from tocsin.storage import cached
from tocsin.streaming.defaults import NO_EMPTY_BATCHES
from tocsin.streaming.pairing import interval_join
from tocsin.streaming.upkeep import LAST_BATCH, compute_group_deltas, apply_increments
from tocsin.streaming.windows import EVENT_TIME

# Order bans by event time, breaking ties by arrival order.
_VERSION_COLUMNS = ["mtime", "msg_id"]


def latest_bans_job(log: Connector, target: Target) -> Job:
    """Build a job that upserts the latest ban for each role.

    The sink compares row versions, so no streaming state is needed.
    """
    columns = (
        "role_id BIGINT, msg_id BIGINT, ban_key STRING, category INT, server_id BIGINT"
    )
    steps = [
        logs.archive_source("ban_history", log),
        Sink(
            "latest_bans",
            target,
            f"{columns}, mtime INT NOT NULL",
            key=["role_id"],
            version=_VERSION_COLUMNS,
            on_null="drop",
        ),
        Insert(
            "latest_bans",
            "SELECT role_id, msg_id, ban_key, category, server_id, mtime FROM ban_history",
        ),
    ]
    return Job("latest_bans", DATABASE, steps)


def latest_ban_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ban for each role, even if bans arrive out of order."""
    return backlog_result(spark, latest_bans_job, logs.files(data_dir, "ban_history"))


def headcount_job(log: Connector, roles_target: Target, target: Target) -> Job:
    """Build a job that maintains role counts per ban reason.

    Each role's current reason is stored in `roles_target`, and a batch applies deltas only for
    the roles it contains. The counts must be written first: if the roles were updated first, a
    retried batch could no longer compute its deltas.
    """

    def update_counts(bans: DataFrame, scope: Scope, batch_id: str) -> None:
        reasons = scope.sink("role_reasons")
        headcount = scope.sink("reason_headcount")
        with cached(
            first_per_key(bans, ["role_id"], [*map(desc, _VERSION_COLUMNS)])
        ) as latest:
            group_deltas = compute_group_deltas(
                reasons, latest, "role_id", "category", _VERSION_COLUMNS
            )
            with cached(group_deltas.toDF("category", "banned_roles")) as deltas:
                counts = apply_increments(
                    headcount, deltas, ["category"], "banned_roles", batch_id
                )
                headcount.write(counts)
            reasons.write(latest)

    valid_bans_sql = """
        SELECT role_id, category, mtime, msg_id FROM ban_history
        WHERE role_id IS NOT NULL AND category IS NOT NULL AND mtime IS NOT NULL"""
    steps = [
        logs.archive_source("ban_history", log),
        Sink(
            "role_reasons",
            roles_target,
            "role_id BIGINT, category INT, mtime INT, msg_id BIGINT",
            key=["role_id"],
            version=_VERSION_COLUMNS,
        ),
        Sink(
            "reason_headcount",
            target,
            f"category INT, banned_roles BIGINT, {LAST_BATCH} STRING",
            key=["category"],
            remove_when="banned_roles <= 0",
        ),
        EachBatch("reason_headcount", valid_bans_sql, update_counts),
    ]
    return Job("reason_headcount", DATABASE, steps, Settings(trigger_seconds=MINUTE))


def ban_category_headcount(
    spark: SparkSession, data_dir: str, cutoffs: Cuts = logs.ARCHIVE_MIDPOINT
) -> DataFrame:
    """Replay the ban log incrementally and return the current count of banned roles per reason."""
    bans = logs.read(spark, data_dir, "ban_history")
    replay = TopicReplay(
        bans.select("received_at", "role_id", "category", *_VERSION_COLUMNS), cutoffs
    )
    with Workspace(spark) as workspace:
        job = headcount_job(
            replay.topic, workspace.files("roles"), workspace.files("headcount")
        )
        for _ in replay.deliveries():
            workspace.run(job)
        return job.sinks[-1].read(spark).drop(LAST_BATCH)


def versioned_bans_job(log: Connector, versions: Connector, target: Files) -> Job:
    """Build a job that appends each ban with its server's version and status as of the ban time."""
    schema = (
        "msg_id BIGINT, server_id BIGINT, mtime INT, change_id BIGINT, server_version STRING,"
        " status STRING"
    )
    bans_sql = "SELECT msg_id, server_id, mtime FROM ban_history"
    enriched_sql = (
        "SELECT msg_id, server_id, mtime, change_id, server_version, status FROM tagged"
    )
    steps = [
        logs.archive_source("ban_history", log),
        logs.lookup("server_versions", versions),
        AsOfJoin(
            "tagged",
            bans_sql,
            "server_versions",
            ["server_id"],
            "mtime",
            "valid_from",
            "change_id",
        ),
        Sink("versioned_bans", target, schema),
        Insert("versioned_bans", enriched_sql),
    ]
    return Job("versioned_bans", DATABASE, steps)


def ban_server_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ban with its server's version and status at ban time, or nulls if unknown."""
    log = logs.files(data_dir, "ban_history")
    versions = logs.files(data_dir, "server_versions")
    return backlog_result(spark, versioned_bans_job, log, versions)


def quick_bans_job(
    creation_log: Connector,
    ban_log: Connector,
    target: Files,
    within_seconds: int = HOUR,
) -> Job:
    """Build a job that appends each ban issued at most `within_seconds` after role creation."""

    def join_creations_to_bans(scope: Scope) -> DataFrame:
        creations = scope.table("role_creations").selectExpr(
            "role_id", "msg_id AS made", EVENT_TIME
        )
        bans = scope.table("ban_history").select(
            "role_id", "msg_id", "category", EVENT_TIME
        )
        joined = interval_join(creations, bans, ["role_id"], within_seconds)
        return joined.select("role_id", "made", "msg_id", "gap_seconds", "category")

    schema = (
        "role_id BIGINT, creation_msg_id BIGINT, ban_msg_id BIGINT, age_seconds BIGINT,"
        " category INT"
    )
    steps = [
        logs.archive_source("role_creations", creation_log),
        logs.archive_source("ban_history", ban_log),
        Sink("quick_bans", target, schema),
        Insert("quick_bans", join_creations_to_bans),
    ]
    # Matches are emitted as soon as both sides arrive, so no empty batch is needed to flush them.
    return Job("quick_bans", DATABASE, steps, Settings(spark=NO_EMPTY_BATCHES))


def quick_bans_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roles that were banned within an hour of creation."""
    creations = logs.files(data_dir, "role_creations")
    bans = logs.files(data_dir, "ban_history")
    return backlog_result(spark, quick_bans_job, creations, bans)
