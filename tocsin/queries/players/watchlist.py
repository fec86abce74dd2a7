"""A streaming watchlist of roles created on a banned player's device, to detect ban evasion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tocsin import (
    Connector,
    EachBatch,
    Files,
    Job,
    Scope,
    Settings,
    Sink,
    Target,
    Workspace,
    logs,
)
from tocsin.functions.nulls import all_not_null
from tocsin.functions.players import has_device
from tocsin.functions.times import MINUTE, parse_utc
from tocsin.operators.joins import join_skewed
from tocsin.queries.players import DATABASE
from tocsin.sources.replay import Cuts, TopicReplay
from tocsin.storage import cached, materialize

DEFAULT_CUTOFFS = (parse_utc("2024-03-13 12:00:00"), parse_utc("2024-03-22 12:00:00"))
_PAIR_KEY = ["role_id", "device_id"]
_PAIR_SCHEMA = "role_id BIGINT, device_id STRING"


def watchlist_job(
    creation_log: Connector, ban_log: Connector, state_dir: str, target: Target
) -> Job:
    """Build a job that lists unbanned roles created on devices where roles were banned.

    The (role, device) pairs from both logs are persisted in `state_dir`, so records match however
    far apart they arrive. Each micro-batch recomputes only the affected rows, using only those
    pairs, so retries are idempotent.
    """
    steps = [
        logs.archive_source("role_creations", creation_log),
        logs.archive_source("ban_history", ban_log),
        Sink("created_pairs", Files(f"{state_dir}/created"), _PAIR_SCHEMA, _PAIR_KEY),
        Sink("banned_pairs", Files(f"{state_dir}/banned"), _PAIR_SCHEMA, _PAIR_KEY),
        Sink(
            "watchlist",
            target,
            f"{_PAIR_SCHEMA}, banned_roles BIGINT",
            _PAIR_KEY,
            remove_when="banned_roles IS NULL",
        ),
        EachBatch("watchlist", _union_role_events, _update_watchlist),
    ]
    return Job("device_watchlist", DATABASE, steps, Settings(trigger_seconds=MINUTE))


def _union_role_events(scope: Scope) -> DataFrame:
    """Union both logs. Bans without a device get an empty device ID, which matches no creation."""
    creations = scope.table("role_creations").filter(has_device())
    device = when(has_device(), col("device_id")).otherwise("")
    bans = scope.table("ban_history").select("role_id", device, lit(True))
    return (
        creations.selectExpr(*_PAIR_KEY, "false AS is_ban")
        .union(bans)
        .filter(all_not_null("role_id"))
    )


def _update_watchlist(sightings: DataFrame, scope: Scope, _: str) -> None:
    created_sink = scope.sink("created_pairs")
    banned_sink = scope.sink("banned_pairs")
    with cached(sightings.distinct()) as events:
        creations, bans = (
            events.filter(cond).select(_PAIR_KEY) for cond in ("NOT is_ban", "is_ban")
        )
        affected = [
            creations,
            *(created_sink.lookup(bans.select(column)) for column in _PAIR_KEY),
        ]
        created_sink.write(creations)
        banned_sink.write(bans)
        with cached(reduce(DataFrame.unionByName, affected).distinct()) as pairs:
            ban_counts = (
                banned_sink.lookup(pairs.select("device_id"))
                .groupBy("device_id")
                .count()
            )
            banned_roles = (
                banned_sink.lookup(pairs.select("role_id")).select("role_id").distinct()
            )
            updates = join_skewed(
                join_skewed(pairs, ban_counts, ["device_id"]),
                banned_roles.withColumn("is_banned", lit(True)),
                ["role_id"],
                "left",
            )
            scope.sink("watchlist").write(
                updates.selectExpr(*_PAIR_KEY, "IF(is_banned, NULL, count)")
            )


def banned_device_watchlist(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Cuts = DEFAULT_CUTOFFS,
    target: Target | None = None,
) -> DataFrame:
    """Replay both logs and return a snapshot of the watchlist after each delivery.

    The watchlist is stored in `target`, or in workspace files by default.
    """
    creations, bans = (
        TopicReplay(
            logs.read(spark, data_dir, log).select("received_at", *_PAIR_KEY), cutoffs
        )
        for log in ("role_creations", "ban_history")
    )
    snapshots = []
    with Workspace(spark) as workspace:
        target = target or workspace.files("watchlist")
        job = watchlist_job(
            creations.topic, bans.topic, workspace.files("pairs").path, target
        )
        for delivery in creations.deliveries():
            bans.deliver(delivery)
            workspace.run(job)
            stored = (
                job.sinks[-1].read(spark).select(lit(delivery).alias("delivery"), "*")
            )
            # File reads are isolated from later writes; database reads must be materialized.
            snapshots.append(
                stored if isinstance(target, Files) else materialize(stored, "listed")
            )
    return reduce(DataFrame.union, snapshots)
