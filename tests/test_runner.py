"""Tests for defining, declaring, starting, stopping and rebuilding jobs."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.support import assert_rows
from tocsin import (
    AlreadyRunning,
    Database,
    Files,
    Insert,
    Jdbc,
    Job,
    JobRunner,
    Json,
    Kafka,
    QueryChanged,
    Settings,
    Sink,
    Source,
    View,
    Workspace,
    logs,
    parse_job,
    select,
)
from tocsin.plans.documents import deserialize_step
from tocsin.sources.connectors import TOPIC_COLUMNS

MESSAGE_SCHEMA = "logs STRUCT<mtime INT>"


def build_window_count_sql(duration: str) -> str:
    return f"""
        SELECT unix_seconds(window.start), count(*) FROM ticks GROUP BY window(etime, '{duration}')"""


@pytest.fixture
def topic(feed):
    return feed(TOPIC_COLUMNS)


@pytest.fixture
def counts(workspace):
    return Sink(
        "counts", workspace.files("counts"), "start INT, ticks INT", key=["start"]
    )


@pytest.fixture
def job(workspace, topic, counts):
    source = logs.topic("ticks", topic.files, MESSAGE_SCHEMA)
    steps = [source, counts, Insert("counts", build_window_count_sql("1 minute"))]
    return Job(
        "每分钟 ticks",
        workspace.database,
        steps,
        Settings(trigger_seconds=0, parallelism=2),
    )


def publish_ticks(topic, *event_times):
    topic.publish(*({"mtime": seconds} for seconds in event_times))


def test_streaming_job_updates_open_windows_and_drops_late_records(
    spark, workspace, job, topic, counts
):
    running_job = workspace.runner.run(job)
    for event_times, expected in [
        ((6010, 6020), [(6000, 2)]),
        ((6015, 6060), [(6000, 3), (6060, 1)]),
        ((6030, 6061), [(6000, 3), (6060, 2)]),
    ]:
        publish_ticks(topic, *event_times)
        running_job.catch_up()
        assert_rows(counts.read(spark), expected)


def test_runner_lists_and_stops_jobs_and_rejects_duplicate_starts(
    spark, workspace, job
):
    other_sink = Sink(
        "other", workspace.files("other"), "start INT, ticks INT", key=["start"]
    )
    other_job = replace(
        job,
        name="other",
        steps=[other_sink, Insert("other", build_window_count_sql("1 hour"))],
    )
    runner = workspace.runner
    runner.run(job)
    with pytest.raises(AlreadyRunning):
        JobRunner(spark, runner.state_root).run(job, force=True)
    assert [started.job for started in runner.run_all([job, other_job])] == [other_job]
    assert runner.running(workspace.database) == ["other", job.name]
    runner.stop(other_job)
    assert runner.down([job, other_job]) == ["other"]
    runner.stop_all(workspace.database)
    assert runner.running(workspace.database) == []


def test_start_at_latest_skips_backlog_only_on_first_run(
    spark, workspace, job, topic, counts
):
    publish_ticks(topic, 60)
    workspace.run(job, start_at="latest")
    publish_ticks(topic, 61)
    workspace.run(job, start_at="latest")
    assert_rows(counts.read(spark), [(60, 1)])


def test_forced_start_creates_new_checkpoint_and_keeps_old_one(
    spark, tmp_path, job, topic, counts
):
    runner = JobRunner(spark, str(tmp_path))
    publish_ticks(topic, 60, 61)
    runner.run(job, "backlog").wait()
    runner.run(job, "backlog", force=True).wait()
    publish_ticks(topic, 62)
    runner.run(job, "backlog").wait()
    assert_rows(counts.read(spark), [(60, 1)])
    assert (
        len(list(Path(tmp_path, job.database, job.name).glob("*/outputs/counts/state")))
        == 2
    )


def test_resuming_with_changed_sql_requires_accept_changes(
    spark, workspace, job, topic, counts
):
    publish_ticks(topic, 1, 2, 3)
    workspace.run(job)
    publish_ticks(topic, 4)
    hourly_job = replace(
        job, steps=[*job.tables, Insert("counts", build_window_count_sql("1 hour"))]
    )
    for start_job in (workspace.runner.run, workspace.runner.rebuild):
        with pytest.raises(QueryChanged):
            start_job(hourly_job, "backlog")
    assert_rows(counts.read(spark), [(0, 3)])

    equivalent_job = replace(
        job, steps=[*job.tables, Insert("counts", build_window_count_sql("60 seconds"))]
    )
    workspace.runner.rebuild(equivalent_job, "backlog", accept_changes=True).wait()
    assert_rows(counts.read(spark), [(0, 4)])
    workspace.run(equivalent_job)
    with pytest.raises(QueryChanged):
        workspace.run(job)


def test_start_at_latest_uses_offsets_not_timestamps(
    spark, workspace, job, topic, counts
):
    timestamp = datetime(2024, 4, 1, tzinfo=UTC)
    payload = '{"logs":{"mtime":60}}'
    topic.deliver((1, timestamp, None, payload))
    workspace.run(job, start_at="latest")
    topic.deliver(
        (2, timestamp, None, payload), (3, timestamp.replace(year=2020), None, payload)
    )
    workspace.run(job)
    assert_rows(counts.read(spark), [(60, 2)])


def test_qualified_source_is_streamed_or_rejected(spark, workspace, job, topic):
    table_name = f"{workspace.database}.ticks"
    sink = Sink("copies", workspace.files("copies"), "origin STRING, mtime INT")
    sql = f"SELECT '{table_name}', {table_name}.logs.mtime FROM `{workspace.database}` . TICKS"
    for seconds in (1, 2):
        publish_ticks(topic, seconds)
        workspace.run(replace(job, steps=[job.steps[0], sink, Insert("copies", sql)]))
    assert_rows(sink.read(spark), [(table_name, 1), (table_name, 2)])

    static_insert = Insert(
        "copies",
        lambda scope: scope.spark.table(table_name).select("msg_key", "msg_id"),
    )
    with pytest.raises(ValueError, match="only once"):
        workspace.run(replace(job, steps=[static_insert]))


def test_view_is_reusable_across_databases_and_preserves_event_time(
    spark, workspace, job, topic
):
    def create_view(condition: str) -> None:
        view = View("recent", f"SELECT etime, 1 AS recent FROM ticks WHERE {condition}")
        workspace.run(replace(job, steps=[job.steps[0], view]), "batch")

    create_view("logs.mtime > 5")
    publish_ticks(topic, 1, 10, 70)
    assert_rows(
        select(spark, workspace.database, "SELECT sum(recent) FROM recent"), [(2,)]
    )
    with Workspace(spark) as other_workspace:
        sink = Sink("closed", other_workspace.files("closed"), "start INT, ticks INT")
        sql = build_window_count_sql("1 minute").replace(
            "ticks", f"{workspace.database}.recent"
        )
        downstream_job = replace(job, steps=[sink, Insert("closed", sql)])
        other_workspace.run(downstream_job)
        assert_rows(sink.read(spark), [(0, 1)])
        create_view("true")
        with pytest.raises(QueryChanged):
            other_workspace.run(downstream_job)


def test_non_monotonic_having_filter_raises_or_warns(workspace, job, caplog):
    def run_with_having(condition: str) -> None:
        insert = Insert(
            "counts", f"{build_window_count_sql('1 minute')} HAVING {condition}"
        )
        workspace.run(replace(job, steps=[*job.tables, insert]), force=True)

    with pytest.raises(ValueError, match="remove_when"):
        run_with_having("count(*) < 2")
    run_with_having(
        "2 <= count(*) AND min(logs.mtime) < 5 AND window.start IS NOT NULL"
    )
    assert "remove_when" not in caplog.text
    run_with_having("avg(logs.mtime) > 2")
    assert "remove_when" in caplog.text


def test_submission_aborts_on_first_error(spark, workspace, job):
    skipped_sink = Sink("never", workspace.files("never"), "n INT")
    invalid_job = replace(
        job, steps=[*job.steps, View("v", "SELECT absent FROM ticks"), skipped_sink]
    )
    with pytest.raises(AnalysisException, match="absent"):
        workspace.runner.run(invalid_job)
    assert Database(spark, workspace.database).view_names() == ["counts", "ticks"]
    assert workspace.runner.running(workspace.database) == []


def test_batch_step_reads_output_of_earlier_steps(spark, workspace, job, topic):
    publish_ticks(topic, 60, 61, 120)
    total_sink = Sink("total", workspace.files("total"), "ticks INT")
    steps = [*job.steps, total_sink, Insert("total", "SELECT sum(ticks) FROM counts")]
    workspace.run(replace(job, steps=steps), "batch")
    assert_rows(total_sink.read(spark), [(3,)])


def test_job_does_not_modify_caller_session(spark, workspace, job, topic):
    def get_session_state():
        return (
            spark.conf.getAll,
            spark.catalog.currentDatabase(),
            spark.catalog.listTables(),
        )

    publish_ticks(topic, 60)
    initial_state = get_session_state()
    workspace.run(job.with_settings(time_zone="Asia/Kolkata"))
    assert get_session_state() == initial_state


def test_two_inserts_can_share_a_keyed_sink(spark, workspace, job, topic, counts):
    publish_ticks(topic, 60)
    second_insert = Insert("COUNTS", "SELECT -1, count(*) FROM Ticks", name="total")
    workspace.run(replace(job, steps=[*job.steps, second_insert]))
    assert_rows(counts.read(spark), [(60, 1), (-1, 1)])


def test_active_job_stops_between_batches_without_data_loss(
    spark, workspace, job, topic, counts
):
    for _ in range(6):
        publish_ticks(topic, 60)
    throttled_files = replace(topic.files, options={"maxFilesPerTrigger": "1"})
    throttled_job = replace(
        job, steps=[replace(job.steps[0], connector=throttled_files), *job.steps[1:]]
    )
    (stream,) = workspace.runner.run(throttled_job).streams
    while (
        stream.isActive
        and not Path(counts.connector.path.removeprefix("file:")).exists()
    ):
        time.sleep(0.01)
    workspace.runner.stop(throttled_job)
    assert stream.exception() is None and stream.lastProgress is not None
    workspace.run(throttled_job)
    assert_rows(counts.read(spark), [(60, 6)])


def test_append_sink_rejects_writes_invisible_to_readers(spark, workspace, job, topic):
    def make_copy_job(folder: str) -> Job:
        sink = Sink("copies", workspace.files(folder), "mtime INT")
        insert = Insert("copies", "SELECT logs.mtime FROM ticks")
        return replace(job, steps=[job.steps[0], sink, insert])

    publish_ticks(topic, 60)
    workspace.run(make_copy_job("first"))
    with pytest.raises(ValueError, match="a folder of its own"):
        workspace.run(make_copy_job("first"), "batch")
    for folder, force in (("second", False), ("first", True)):
        with pytest.raises(ValueError, match="anew together"):
            workspace.runner.rebuild(make_copy_job(folder), force=force)
    workspace.runner.rebuild(make_copy_job("first"), "backlog").wait()
    workspace.runner.rebuild(
        make_copy_job("second"), "backlog", force=True, start_at="earliest"
    ).wait()
    for folder in ("first", "second"):
        assert_rows(make_copy_job(folder).sinks[0].read(spark), [(60,)])


def test_partition_columns_preserve_schema_order(spark, tmp_path):
    spark.sql("SELECT 1 AS n, '007' AS day").write.partitionBy("day").parquet(
        f"{tmp_path}/t"
    )
    source = Source(
        "t", Files(f"{tmp_path}/t", partition_by=["day"]), "day STRING, n INT"
    )
    assert_rows(source.read(spark), [("007", 1)])


def test_duplicate_view_name_is_rejected(workspace, job):
    with pytest.raises(ValueError, match="already"):
        workspace.run(
            replace(job, steps=[View("v", "SELECT 1"), View("V", "SELECT 2")]), "batch"
        )


def test_duplicate_output_name_is_rejected():
    with pytest.raises(ValueError, match="its own name"):
        Job("twice", "any", [Insert("t", "SELECT 1"), Insert("t", "SELECT 2")])


def test_file_source_is_queryable_with_plain_spark_sql(spark, workspace, topic):
    publish_ticks(topic, 7)
    database = Database(spark, workspace.database)
    database.declare(logs.topic("ticks", topic.files, MESSAGE_SCHEMA))
    assert_rows(
        spark.sql(f"SELECT unix_seconds(etime) FROM {database.name}.ticks"), [(7,)]
    )
    database.drop("ticks")
    assert [
        table for table in spark.catalog.listTables(database.name) if table.namespace
    ] == []
    assert len(list(Path(topic.files.path).iterdir())) == 1


def test_declarations_round_trip_through_catalog(spark, workspace):
    # The addresses are placeholders; declaring a table does not open a connection.
    database = Database(spark, workspace.database)
    mysql = Jdbc(
        "jdbc:mysql://db.invalid/x", "t", secrets={"password": "TEST_PASSWORD"}
    )
    kafka = Kafka("broker.invalid:9092", "it's ${odd}\\")
    for table in (
        Sink("remote", mysql, "k INT, v STRING", key=("k",)),
        Source(
            "live",
            kafka,
            MESSAGE_SCHEMA,
            Json(),
            {"twice": "logs.mtime * 2"},
            start_at="latest",
        ),
    ):
        database.declare(table)
        assert database.declaration(table.name) == table
    assert spark.table(f"{database.name}.live").columns[-2:] == ["logs", "twice"]
    with pytest.raises(PySparkException, match="through tocsin.select"):
        spark.table(f"{database.name}.remote").count()
    assert_rows(select(spark, database.name, "SELECT 1"), [(1,)])


def test_drop_ignores_tables_not_declared_by_tocsin(spark, workspace):
    spark.range(3).write.saveAsTable(f"{workspace.database}.managed")
    Database(spark, workspace.database).drop("managed")
    assert spark.table(f"{workspace.database}.managed").count() == 3


def test_failed_declaration_leaves_no_partial_state(spark, workspace, topic):
    database = Database(spark, workspace.database)
    source = logs.topic("t", topic.files, MESSAGE_SCHEMA)
    with pytest.raises(AnalysisException):
        database.declare(replace(source, computed={"etime": "absent"}))
    assert database.declare(source) == source


def test_parse_job_substitutes_variables_and_validates_config():
    config_text = """
        name = "j"
        database = "d"
        steps = [{ kind = "insert", into = "${target}", query = "SELECT ';', '$.path'" }]
    """
    assert parse_job(config_text, {"target": "t"}).steps == [
        Insert("t", "SELECT ';', '$.path'")
    ]
    with pytest.raises(ValueError, match="variable 'target'"):
        parse_job(config_text)
    with pytest.raises(ValueError, match="not 'upsert'"):
        parse_job(config_text.replace("insert", "upsert"), {"target": "t"})


def test_numeric_connector_options_are_converted_to_strings():
    connector = {"kind": "files", "path": "/logs", "options": {"maxFilesPerTrigger": 5}}
    source = deserialize_step(
        {"kind": "source", "name": "t", "columns": "n INT", "connector": connector}
    )
    assert source.connector.options == {"maxFilesPerTrigger": "5"}
