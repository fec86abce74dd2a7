"""Chain jobs through intermediate topics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tocsin import (
    Connector,
    Files,
    Insert,
    Job,
    Json,
    Kafka,
    Scope,
    Sink,
    Source,
    Workspace,
    logs,
)
from tocsin.sources.schemas import columns_sql, parse_columns, type_sql

DATABASE = "routing"
# Maps each output topic to the SQL predicate that selects its errors.
ROUTES = {"urgent": "logs.level >= 4", "routine": "(logs.level >= 4) IS NOT TRUE"}
_MESSAGES_SQL = "SELECT msg_key, struct(msg_id), struct(logs.*) FROM error_messages"


def _record_type() -> StructType:
    return parse_columns(logs.MESSAGE_SCHEMAS["error_messages"])["logs"].dataType


def _routed_message_schema() -> str:
    return f"headers STRUCT<source_id: BIGINT>, logs {type_sql(_record_type())}"


def routing_job(error_topic: Connector, topics: Mapping[str, Files | Kafka]) -> Job:
    """Build a job that routes each well-formed error to its topic, preserving its key and ID."""
    steps = [
        logs.topic(
            "error_messages", error_topic, logs.MESSAGE_SCHEMAS["error_messages"]
        )
    ]
    for name, condition in ROUTES.items():
        sink = Sink(
            name,
            topics[name],
            f"msg_key STRING, {_routed_message_schema()}",
            topic=True,
        )
        steps += [sink, Insert(name, f"{_MESSAGES_SQL} WHERE {condition}")]
    return Job("route_errors", DATABASE, steps)


def collecting_job(topics: Mapping[str, Connector], target: Files) -> Job:
    """Build a job that appends each routed message's payload and decoded fields to one table."""

    def union_topics(scope: Scope) -> DataFrame:
        columns = ["headers.source_id", "msg_key", "payload", "logs.*"]
        streams = (
            scope.table(f"{name}_in").select(lit(name), *columns) for name in topics
        )
        return reduce(DataFrame.union, streams)

    sources = [
        Source(f"{name}_in", topic, _routed_message_schema(), Json(keep_payload=True))
        for name, topic in topics.items()
    ]
    envelope_schema = "topic STRING, source_id BIGINT, msg_key STRING, payload STRING"
    sink = Sink(
        "routed_errors", target, f"{envelope_schema}, {columns_sql(_record_type())}"
    )
    return Job(
        "collect_errors", DATABASE, [*sources, sink, Insert(sink.name, union_topics)]
    )


def error_topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route errors to the urgent and routine topics and return the downstream job's output."""
    with Workspace(spark) as workspace:
        topics = {name: workspace.files(name) for name in ROUTES}
        consumer_job = collecting_job(topics, workspace.files("routed_errors"))
        workspace.run(routing_job(logs.files(data_dir, "error_messages"), topics))
        workspace.run(consumer_job)
        return consumer_job.sinks[0].read(spark)
