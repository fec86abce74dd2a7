from __future__ import annotations

import json
import logging

from pyspark.sql.functions import array_repeat, col

from tocsin import logs, select
from tocsin.plans.metrics import Metric, read_metrics
from tocsin.queries.alarms.specs import metric_spec_run, metrics_job
from tocsin.sources.connectors import TOPIC_COLUMNS


def test_invalid_metrics_are_logged_with_rejection_reason(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        metric_spec_run(spark, awkward_dir)
    assert caplog.messages[:3] == [
        "spec 1: metric 2 rejected: unit 'day' is neither 'minute' nor 'hour'",
        "spec 1: metric None rejected: id is missing",
        "spec 1: metric 3 rejected: group_field is missing",
    ]


def test_duplicate_names_get_numeric_suffixes(spark, awkward_dir):
    (first, second, *_), _ = read_metrics(logs.read(spark, awkward_dir, "metric_specs"))
    assert (first.table, second.table) == ("same_table", "same_table_2")
    assert first.columns == ("level", "mtime_2", "mdate", "mtime", "cnt")


def test_each_metric_has_its_own_table_with_the_declared_columns(
    spark, workspace, sample_dir
):
    metrics, _ = read_metrics(
        logs.read(spark, sample_dir, "metric_specs").filter("spec_id = 2")
    )
    topics = {name: logs.files(sample_dir, name) for name in logs.MESSAGE_SCHEMAS}
    job = metrics_job(metrics, topics, lambda metric: workspace.files(metric.table))
    workspace.run(job, "batch")
    stored_df = select(
        spark, workspace.database, "SELECT * FROM ops_metrics__metric_703"
    )
    assert stored_df.columns == ["related_app_id", "level", "mdate", "mtime", "with_ip"]
    assert stored_df.count() > 0


def test_metrics_close_windows_independently_and_resume_after_adding_a_metric(
    spark, workspace, feed
):
    def make_metric(metric_id: int, seconds: int) -> Metric:
        columns = ("mdate", "mtime", "cnt")
        return Metric(
            1,
            metric_id,
            (1,),
            "bans",
            seconds,
            (),
            "mtime",
            "ops",
            f"t{metric_id}",
            columns,
        )

    def publish_and_count(metrics: list[Metric], *event_times: int) -> list[dict]:
        headers = {"app_id": 1, "log_name": "bans"}
        topic.publish(
            *(
                json.dumps({"headers": headers, "logs": {"mtime": t}})
                for t in event_times
            )
        )
        topics = {"ban_messages": topic.files}
        job = metrics_job(metrics, topics, lambda m: workspace.files(m.table))
        workspace.run(job)
        return [dict(sink.read(spark).drop("mdate").collect()) for sink in job.sinks]

    topic = feed(TOPIC_COLUMNS)
    per_minute = make_metric(1, 60)
    hourly = make_metric(2, 3600)
    added = make_metric(3, 3600)
    assert publish_and_count([per_minute, hourly], 10, 70) == [{0: 1, 60: 1}, {0: 2}]
    assert publish_and_count([added, per_minute, hourly], 20, 80) == [
        {0: 2},
        {0: 1, 60: 2},
        {0: 4},
    ]


def test_read_metrics_handles_thousands_of_metrics(spark, sample_dir):
    spec_df = logs.read(spark, sample_dir, "metric_specs").filter("spec_id = 2")
    large_spec_df = spec_df.withColumn(
        "executors", array_repeat(col("executors")[0], 2_100)
    )
    metrics, _ = read_metrics(large_spec_df)
    assert len({metric.table for metric in metrics}) == 2_100
