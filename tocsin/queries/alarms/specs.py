"""Compute all metrics from a spec table in a single streaming query."""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    from_json,
    inline,
    lit,
    try_element_at,
)
from pyspark.sql.types import StringType, StructField, StructType

from tocsin import (
    Connector,
    EachBatch,
    Job,
    Scope,
    Settings,
    Sink,
    Source,
    Target,
    Workspace,
    logs,
)
from tocsin.functions.sqltext import literal, quoted
from tocsin.functions.times import local_date_text
from tocsin.plans.metrics import Metric, read_metrics
from tocsin.session import run_concurrently
from tocsin.sources.connectors import TOPIC_COLUMNS
from tocsin.sources.messages import validate_messages
from tocsin.sources.schemas import parse_columns
from tocsin.storage import cached
from tocsin.streaming.windows import EVENT_TIME, WINDOW_COLUMNS, tumbling

_OVERVIEW_SCHEMA = "spec_id BIGINT, metric_id INT, group_key STRING, mdate STRING, mtime BIGINT, cnt BIGINT"

_log = logging.getLogger(__name__)


def metric_table(metric: Metric, target: Target) -> Sink:
    """Build the metric's sink, using its declared column names and keyed by group and window."""
    *keys, mdate, mtime, count = metric.columns
    dtypes = {
        **dict.fromkeys([*keys, mdate], "STRING"),
        mtime: "BIGINT",
        count: "BIGINT",
    }
    columns = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in dtypes.items())
    name = f"{metric.database}__{metric.table}"
    return Sink(name, target, columns, key=[*keys, mtime], on_null="drop")


def metrics_job(
    metrics: Sequence[Metric],
    topics: Mapping[str, Connector],
    get_target: Callable[[Metric], Target],
) -> Job:
    """Build a job that computes `metrics` over `topics` and writes each to its own table.

    Topic names must match the keys of `logs.MESSAGE_SCHEMAS`. Regardless of the number of
    metrics, each topic is read and parsed once, and all counts share one shuffle and one state
    store. Metrics can be added or removed between restarts.
    """
    sinks = {
        metric.fingerprint: metric_table(metric, get_target(metric))
        for metric in metrics
    }
    fields = sorted(
        {name for m in metrics for name in (*m.group_fields, m.counted_field)}
    )

    def compute_counts(scope: Scope) -> DataFrame:
        messages = reduce(
            DataFrame.union, (_messages(scope, topic, fields) for topic in topics)
        )
        events = messages.select(
            EVENT_TIME, "fields", inline(_matching_metrics(metrics, fields))
        )
        return (
            tumbling(events, col("window_seconds"))
            .withColumn("group", expr("transform(grouped, at -> fields[at])"))
            .groupBy("metric", "group", *WINDOW_COLUMNS)
            .agg(expr("count(fields[counted]) AS count"))
            .withColumn(
                "date", local_date_text("window_start", scope.settings.time_zone)
            )
        )

    def write_batch(batch_df: DataFrame, scope: Scope, _: str) -> None:
        def upsert_metric(fingerprint: int) -> None:
            sink = sinks[fingerprint]
            group_exprs = (f"group[{i}]" for i in range(len(sink.key) - 1))
            metric_df = batch_df.filter(col("metric") == fingerprint)
            columns = (*group_exprs, "date", "window_start", "count")
            scope.sink(sink.name).write(metric_df.selectExpr(*columns), unique=True)

        with cached(batch_df):
            (updated_fingerprints,) = batch_df.agg(collect_set("metric")).first()
            run_concurrently(scope.spark, upsert_metric, updated_fingerprints)

    sources = [
        Source(f"raw_{name}", topic, TOPIC_COLUMNS) for name, topic in topics.items()
    ]
    steps = [
        *sources,
        *sinks.values(),
        EachBatch("metrics", compute_counts, write_batch),
    ]
    # Message field names may differ only by case.
    settings = Settings(logs.HOME_TIME_ZONE, spark={"spark.sql.caseSensitive": "true"})
    return Job("metric_specs", "metrics", steps, settings)


def _messages(scope: Scope, topic: str, fields: Sequence[str]) -> DataFrame:
    """Return the topic's well-formed messages, with `fields` as an array of raw string values."""
    base = parse_columns(logs.MESSAGE_SCHEMAS[topic])
    log_schema = base["logs"].dataType
    extra = [
        StructField(name, StringType())
        for name in fields
        if name not in log_schema.names
    ]
    schema = StructType(
        [base["headers"], StructField("logs", StructType([*log_schema, *extra]))]
    )
    field_exprs = ", ".join(f"message.logs.{quoted(name)}" for name in fields)
    return (
        validate_messages(scope.table(f"raw_{topic}"), schema)
        .filter("well_formed")
        .selectExpr(
            f"timestamp_seconds(try_cast(message.logs.mtime AS INT)) AS {EVENT_TIME}",
            "try_cast(message.headers.app_id AS INT) AS app_id",
            "message.headers.log_name",
            f"array({field_exprs}) AS fields",
        )
        .withWatermark(EVENT_TIME, "0 seconds")
    )


def _matching_metrics(metrics: Sequence[Metric], fields: Sequence[str]) -> Column:
    """Look up a message's metrics in one constant map, so the plan does not grow per metric."""
    metrics_by_app_and_log = defaultdict(list)
    for metric in metrics:
        entry = {
            "metric": metric.fingerprint,
            "window_seconds": metric.window_seconds,
            "grouped": [fields.index(name) for name in metric.key_fields],
            "counted": fields.index(metric.counted_field),
        }
        for app_id in metric.app_ids if metric.log_name is not None else ():
            metrics_by_app_and_log[f"{app_id} {metric.log_name}"].append(entry)
    entry_type = (
        "STRUCT<metric BIGINT, window_seconds BIGINT, grouped ARRAY<INT>, counted INT>"
    )
    lookup = from_json(
        lit(json.dumps(metrics_by_app_and_log)), f"MAP<STRING, ARRAY<{entry_type}>>"
    )
    return try_element_at(lookup, expr("concat(CAST(app_id AS STRING), ' ', log_name)"))


def _to_overview(metric: Metric, metric_df: DataFrame) -> DataFrame:
    *keys, mdate, mtime, count = map(quoted, metric.columns)
    group_columns = [
        keys[metric.key_fields.index(name)] for name in metric.group_fields
    ]
    return metric_df.selectExpr(
        f"CAST({metric.spec_id} AS BIGINT) AS spec_id",
        f"CAST({metric.metric_id} AS INT) AS metric_id",
        f"concat_ws({', '.join([literal('|'), *group_columns])}) AS group_key",
        f"{mdate} AS mdate",
        f"{mtime} AS mtime",
        f"{count} AS cnt",
    )


def metric_spec_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics through the enabled specs and return the union of all metric tables.

    Invalid executor entries are logged as warnings.
    """
    metrics, rejections = read_metrics(logs.read(spark, data_dir, "metric_specs"))
    for rejected in rejections:
        _log.warning(
            "spec %s: metric %s rejected: %s",
            rejected.spec_id,
            rejected.metric_id,
            rejected.reason,
        )
    if not metrics:
        return spark.createDataFrame([], _OVERVIEW_SCHEMA)
    topics = {name: logs.files(data_dir, name) for name in logs.MESSAGE_SCHEMAS}
    with Workspace(spark) as workspace:
        job = metrics_job(
            metrics, topics, lambda m: workspace.files(f"{m.database}/{m.table}")
        )
        workspace.run(job)
    metric_sinks = zip(metrics, job.sinks, strict=True)
    return reduce(
        DataFrame.union, (_to_overview(m, sink.read(spark)) for m, sink in metric_sinks)
    )
