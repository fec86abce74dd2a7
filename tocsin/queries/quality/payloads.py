"""Audits of raw topic payloads against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tocsin import Sink, Target, logs
from tocsin.plans.workspace import scratch_files
from tocsin.sources.audits import field_presence, malformed, profile_field_types
from tocsin.sources.schemas import parse_columns


def _audit_all_topics(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[DataFrame, StructType], DataFrame],
) -> DataFrame:
    results = (
        audit(logs.read(spark, data_dir, topic), parse_columns(schema)).select(
            lit(topic).alias("topic"), "*"
        )
        for topic, schema in logs.MESSAGE_SCHEMAS.items()
    )
    return reduce(DataFrame.union, results)


def quarantine_table(target: Target) -> Sink:
    """Define the sink that stores malformed messages unchanged for repair and replay."""
    return Sink(
        "quarantine",
        target,
        "topic STRING, msg_id BIGINT, reason STRING, payload STRING",
    )


def malformed_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every message that would fail a strict job and return the quarantine table."""
    table = quarantine_table(scratch_files(spark, "quarantine"))
    table.write(_audit_all_topics(spark, data_dir, malformed).hint("rebalance"))
    return table.read(spark)


def missing_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each schema field is missing, null or populated in well-formed messages.

    Missing fields are what `Json(fail_on_missing_field=True)` would fail on.
    """
    return _audit_all_topics(spark, data_dir, field_presence)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field and JSON type found in `logs`, and whether the schema declares the field."""

    def detect_schema_drift(messages: DataFrame, schema: StructType) -> DataFrame:
        is_declared = col("field_name").isin(schema["logs"].dataType.names)
        return profile_field_types(messages, "logs").withColumn("declared", is_declared)

    return _audit_all_topics(spark, data_dir, detect_schema_drift)
