"""Multi-batch streaming job tests: restarts, batch replay and state eviction."""

from __future__ import annotations

import time
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_seconds

from tests.support import assert_rows
from tocsin import (
    EachBatch,
    Insert,
    Jdbc,
    Job,
    RunningTotals,
    Settings,
    Sink,
    Source,
    logs,
)
from tocsin.queries.errors import hosts, services
from tocsin.queries.operations.exports import error_ingest_job
from tocsin.queries.players import ban_streams, signups
from tocsin.queries.players.watchlist import watchlist_job
from tocsin.sinks import keyed
from tocsin.sources.connectors import TOPIC_COLUMNS
from tocsin.storage import Folder
from tocsin.streaming.sessions import signal_end_of_input
from tocsin.streaming.windows import calendar_days

ERROR_SOURCE_FIELDS = {
    "related_app_id": 0,
    "child_app": "api",
    "summary": "s",
    "level": 2,
    "ip": "192.0.2.1",
}


@pytest.fixture
def target(workspace):
    return workspace.files("target")


@pytest.fixture
def errors(feed):
    return feed("ip STRING, mtime INT")


@pytest.fixture
def after(spark, workspace):
    """Return a function that runs a job on all pending input and reads its last sink."""

    def run(job):
        workspace.run(job.with_settings(parallelism=2))
        return job.sinks[-1].read(spark)

    return run


@pytest.fixture
def state_of(spark, workspace):
    """Return a function that reads the state store of one of a job's stateful operators."""

    def read_state(job, **options):
        run_dir = (
            f"{workspace.runner.state_root}/{workspace.database}/{job.name}/start-0001"
        )
        return spark.read.load(
            f"{run_dir}/outputs/{job.outputs[0].name}", "statestore", **options
        )

    return read_state


@pytest.fixture
def remembered(spark, workspace, monkeypatch):
    """Return a reader for the hosts in a job's running-totals state, compacted on every write."""
    monkeypatch.setattr(keyed, "MAX_OPEN_FOLDERS", 1)

    def read_hosts(job):
        run_dir = (
            f"{workspace.runner.state_root}/{workspace.database}/{job.name}/start-0001"
        )
        state_dir = Folder(spark, f"{run_dir}/outputs/{job.outputs[0].name}/totals")
        latest = max(
            name for name in state_dir.names() if name.startswith("writes-0000000001")
        )
        return {
            row.ip
            for row in spark.read.parquet(state_dir / latest).select("key.ip").collect()
        }

    return read_hosts


def fail_after_applying(workspace, job):
    *declarations, output = job.steps

    def apply_then_fail(*args):
        output.apply(*args)
        raise RuntimeError("made-up failure")

    failing_output = EachBatch(output.name, output.query, apply_then_fail)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        workspace.run(replace(job, steps=[*declarations, failing_output]))


def test_signup_burst_accumulates_across_batches(feed, target, after):
    creations = feed("ip STRING, upf INT, account_name STRING, mtime INT")
    job = signups.signup_bursts_job(creations.files, target, min_accounts=3)
    creations.deliver(("x", 1, "a", 610), ("x", 1, "b", 620))
    assert_rows(after(job), [])
    creations.deliver(("x", 1, "a", 900), ("x", 1, "c", 910))
    assert_rows(after(job), [("x", 600, 3)])


def test_new_accounts_keep_earliest_creation_across_restarts(feed, target, after):
    creations = feed("msg_id BIGINT, upf INT, account_name STRING, mtime INT")
    job = signups.new_accounts_job(creations.files, target)
    creations.deliver((1, 1, "a", 500), (2, 1, "b", 9_000_000))
    after(job)
    creations.deliver((3, 1, "a", 500), (4, 1, "b", 0))
    assert_rows(after(job).select("account_name", "msg_id"), [("a", 1), ("b", 4)])


def test_idle_hosts_are_reset_and_evicted_from_state(errors, target, after, remembered):
    job = hosts.host_counts_job(errors.files, target, idle_seconds=100)
    errors.deliver(("steady", 1000), ("pausing", 1000), ("gone", 990))
    after(job)
    errors.deliver(("steady", 1100), ("steady", 950), ("pausing", 1101))
    after(job)
    errors.deliver(("steady", 1150))
    expected = [
        ("steady", 4, 950, 1150),
        ("pausing", 1, 1101, 1101),
        ("gone", 1, 990, 990),
    ]
    assert_rows(after(job), expected)
    assert remembered(job) == {"steady", "pausing"}


def test_idle_counts_match_in_batch_mode(spark, workspace, awkward_dir, target):
    job = hosts.host_counts_job(logs.files(awkward_dir, "error_history"), target)
    workspace.run(job, "batch")
    assert_rows(
        job.sinks[0].read(spark), hosts.idle_state_counts(spark, awkward_dir).collect()
    )


def test_idle_counts_are_independent_of_input_splits(errors, target, after):
    event_times = [*range(0, 500, 100), *range(601, 3000, 100)]
    for split_index in range(3):
        errors.deliver(*(("busy", seconds) for seconds in event_times[split_index::3]))
    job = hosts.host_counts_job(errors.files, target, idle_seconds=100)
    assert_rows(after(job), [("busy", 24, 601, 2901)])


@pytest.mark.parametrize("idle_seconds, count", [(1, 1), (3600, 2)])
def test_processing_time_timeout_evicts_keys(
    errors, target, after, remembered, idle_seconds, count
):
    job = hosts.host_totals_job(errors.files, target, idle_seconds)
    errors.deliver(("back", 5), ("gone", None))
    after(job)
    time.sleep(2)
    errors.deliver(("back", 5))
    assert_rows(
        after(job), [("back", count, None, 5, None), ("gone", 1, None, None, None)]
    )
    errors.deliver(("back", 5))
    after(job)
    assert len(remembered(job)) == count


def test_running_totals_preserve_types_on_batch_replay(
    feed, target, after, monkeypatch
):
    sales = feed("shop STRING, price DECIMAL(6,2), share DOUBLE, note STRING")
    measures = {
        "price": ("sum", "price"),
        "share": ("sum", "share"),
        "mean": ("avg", "price"),
        "first": ("min", "note"),
        "notes": ("count", "note"),
    }
    schema = "shop STRING, price DECIMAL(9,2), share DOUBLE, mean DOUBLE, first STRING, notes INT"
    steps = [
        Source("sales", sales.files, sales.columns),
        Sink("totals", target, schema, key=["shop"]),
        RunningTotals("totals", "SELECT * FROM sales", ["shop"], measures),
    ]
    job = Job("sales", "any", steps, Settings(idle_seconds=3600))
    sales.deliver(("a", Decimal("0.10"), 0.75, "y"))
    after(job)
    sales.deliver(("a", Decimal("0.40"), 0.75, None), ("a", None, None, "x"))
    original_upsert = keyed.KeyedParquetTable.upsert

    def fail_after_saving_state(table, df, unique=False, keep=None):
        original_upsert(table, df, unique, keep)
        if keep is not None:
            raise RuntimeError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(keyed.KeyedParquetTable, "upsert", fail_after_saving_state)
        after(job)
    assert_rows(after(job), [("a", Decimal("0.50"), 1.5, 0.25, "x", 2)])


def test_idle_timeout_rejects_queries_with_unbounded_state(workspace, errors, target):
    def run(sql: str) -> None:
        sink = Sink("counts", target, "ip STRING, errors INT", key=["ip"])
        steps = [
            logs.archive_source("error_history", errors.files),
            sink,
            Insert("counts", sql),
        ]
        workspace.run(Job("counts", "any", steps, Settings(idle_seconds=1)))

    counts_sql = "SELECT ip, count(*) FROM error_history GROUP BY ip"
    for sql in (counts_sql, "SELECT DISTINCT ip, 1 FROM error_history"):
        with pytest.raises(ValueError, match="RunningTotals"):
            run(sql)
    run(f"{counts_sql}, window(etime, '1 hour')")


def test_jdbc_watchlist_updates_from_both_streams(feed, workspace, database_url, after):
    creations, bans = (feed("role_id BIGINT, device_id STRING") for _ in range(2))
    state_path = workspace.files("pairs").path
    job = watchlist_job(
        creations.files, bans.files, state_path, Jdbc(database_url, "watched")
    )
    creations.deliver((1, "d"), (2, "d"), (3, "0-0"))
    bans.deliver((9, "d"), (9, "0-0"))
    assert_rows(after(job), [(1, "d", 1), (2, "d", 1)])
    creations.deliver((4, "d"), (9, "d"))
    bans.deliver((1, None), (8, "d"))
    fail_after_applying(workspace, job)
    assert_rows(after(job), [(2, "d", 2), (4, "d", 2)])


def test_incident_is_emitted_once_when_session_closes(
    spark, feed, errors, target, after
):
    signals = feed("received_at TIMESTAMP").files
    job = hosts.incidents_job(errors.files, signals, target)
    errors.deliver(("a", 1000))
    assert_rows(after(job), [])
    errors.deliver(("a", 1300), ("b", 1700))
    assert_rows(after(job), [("a", 1000, 1600, 2, None)])
    signal_end_of_input(spark, signals)
    assert_rows(after(job), [("a", 1000, 1600, 2, None), ("b", 1700, 2000, 1, None)])


def test_host_can_drop_out_of_top_n_and_reenter(workspace, errors, target, after):
    job = hosts.top_hosts_job(errors.files, target, places=2)
    errors.deliver(*((host, 10) for host in "aaabbc"))
    assert_rows(after(job), [(0, 1, "a", 3), (0, 2, "b", 2)])
    errors.deliver(*((host, 20) for host in "ccc"))
    fail_after_applying(workspace, job)
    assert_rows(after(job), [(0, 1, "c", 4), (0, 2, "a", 3)])
    errors.deliver(*((host, 30) for host in "bb"))
    assert_rows(after(job), [(0, 1, "b", 4), (0, 2, "c", 4)])


def test_replayed_batch_is_not_double_counted_after_backfill(
    spark, feed, workspace, target, after
):
    archive_df = spark.sql("SELECT 'api' AS child_app, 5 AS mtime, '' AS detail")
    services.backfill_hourly_errors(archive_df, target)
    topic = feed(TOPIC_COLUMNS)
    job = services.hourly_errors_job(topic.files, target)
    topic.publish(
        ERROR_SOURCE_FIELDS | {"detail": "", "mtime": 6},
        ERROR_SOURCE_FIELDS | {"mtime": 720_000},
    )
    fail_after_applying(workspace, job)
    topic.publish(ERROR_SOURCE_FIELDS | {"detail": "", "mtime": 7})
    assert_rows(after(job).drop("last_batch"), [("api", 0, 3), ("api", 720_000, 0)])


def test_headcount_tracks_category_changes_and_deletes_empty_categories(
    feed, workspace, target, after
):
    bans = feed("msg_id BIGINT, role_id BIGINT, category INT, mtime INT")
    job = ban_streams.headcount_job(bans.files, workspace.files("roles"), target)
    bans.deliver((1, 10, 1, 100), (2, 20, 2, 100))
    after(job)
    bans.deliver((3, 10, 2, 100), (4, 20, 3, 99))
    fail_after_applying(workspace, job)
    assert_rows(after(job).drop("last_batch"), [(2, 2)])
    bans.deliver((5, 30, 1, 0))
    assert_rows(after(job).drop("last_batch"), [(1, 1), (2, 2)])


def test_ban_join_handles_out_of_order_events_and_evicts_old_state(
    feed, target, after, state_of
):
    creations, bans = (
        feed("msg_id BIGINT, role_id BIGINT, mtime INT") for _ in range(2)
    )
    job = ban_streams.quick_bans_job(
        creations.files, bans.files, target, within_seconds=100
    )
    bans.deliver((1, 10, 1100))
    after(job)
    creations.deliver((2, 10, 1000), (3, 20, 5000))
    bans.deliver((4, 30, 5000))
    after(job)
    bans.deliver((5, 20, 5000), (6, 20, 5100), (7, 20, 5101))
    assert_rows(
        after(job).drop("category"), [(10, 2, 1, 100), (20, 3, 5, 0), (20, 3, 6, 100)]
    )
    for side in ("left", "right"):
        assert 10 not in {row.key[0] for row in state_of(job, joinSide=side).collect()}


def test_ingest_writes_no_duplicates_after_restart(spark, feed, target, after):
    topic = feed(TOPIC_COLUMNS)
    job = error_ingest_job(topic.files, target.path)
    topic.publish({"mtime": 0})
    after(job)
    topic.publish({"mtime": 86_400})
    assert_rows(after(job).select("log_date"), [("1970-01-01",), ("1970-01-02",)])
    assert "log_date=1970-01-02" in Folder(spark, target.path).names()


def test_calendar_day_window_accounts_for_dst(spark):
    noon_df = spark.sql("SELECT TIMESTAMP '2024-10-27 12:00:00Z' AS etime")
    day_df = calendar_days(noon_df, "Europe/Berlin")
    assert_rows(
        day_df.select(unix_seconds("closes_at") - col("window_start")), [(25 * 3600,)]
    )
