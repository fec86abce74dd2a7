"""Export logs to file-based tables partitioned by date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, unix_micros

from tocsin import Connector, Files, Insert, Job, Scope, Settings, Sink, Workspace, logs
from tocsin.functions.times import MINUTE, local_date_text
from tocsin.session import run_concurrently
from tocsin.storage import scratch_path

_PARTITION_COLUMNS = ["log_date"]
# Text logs compress more than 10x. Gzip files are not splittable, so cap the records per file.
_TEXT_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "500000"}


def error_ingest_job(topic: Connector, output_dir: str) -> Job:
    """Build a job that appends well-formed errors to Parquet exactly once, even across restarts."""

    def flatten_messages(scope: Scope) -> DataFrame:
        log_date = local_date_text("logs.mtime", scope.settings.time_zone)
        return scope.table("error_messages").select(
            "msg_id", "headers.*", "logs.*", log_date
        )

    schema = """
        msg_id BIGINT, app_id INT, log_name STRING, related_app_id INT, child_app STRING,
        summary STRING, level INT, ip STRING, detail STRING, mtime INT, log_date STRING"""
    steps = [
        logs.topic("error_messages", topic, logs.MESSAGE_SCHEMAS["error_messages"]),
        Sink(
            "error_records", Files(output_dir, partition_by=_PARTITION_COLUMNS), schema
        ),
        Insert("error_records", flatten_messages),
    ]
    settings = Settings(logs.HOME_TIME_ZONE, trigger_seconds=5 * MINUTE)
    return Job("error_topic_ingest", "archives", steps, settings)


def error_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire error topic into a file-based table and return the decoded messages."""
    with Workspace(spark) as workspace:
        output_dir = workspace.files("error_records").path
        job = error_ingest_job(logs.files(data_dir, "error_messages"), output_dir)
        workspace.run(job)
        (table,) = job.sinks
        return table.read(spark)


def export_errors(errors: DataFrame, output_dir: str) -> dict[str, Sink]:
    """Write archived errors as Parquet, CSV and JSON, and return the sink for each format.

    The text formats are derived from the Parquet output, so rows are shuffled by date only once.
    """
    spark = errors.sparkSession
    schema = f"{logs.TABLE_SCHEMAS['error_history']}, log_date STRING"
    sinks = {
        name: Sink(
            f"errors_{name}",
            Files(f"{output_dir}/{name}", name, _PARTITION_COLUMNS, options),
            schema,
        )
        for name, options in (
            ("parquet", {}),
            ("csv", _TEXT_WRITE_OPTIONS),
            ("json", _TEXT_WRITE_OPTIONS),
        )
    }
    parquet_sink, *text_sinks = sinks.values()
    dated_errors = errors.withColumn(
        "log_date", local_date_text("mtime", logs.HOME_TIME_ZONE)
    )
    # Rebalance to avoid small files while still splitting skewed dates across multiple tasks.
    parquet_sink.write(dated_errors.hint("rebalance", *_PARTITION_COLUMNS))
    run_concurrently(
        spark, lambda sink: sink.write(parquet_sink.read(spark)), text_sinks
    )
    return sinks


def _compute_checksums(errors: DataFrame) -> DataFrame:
    text_length = expr("coalesce(length(summary), 0) + coalesce(length(detail), 0)")
    return errors.groupBy("log_date").agg(
        count("*").alias("row_count"),
        count_if(col("detail").isNull()).alias("null_details"),
        count_if(col("detail") == "").alias("empty_details"),
        F.sum(text_length).alias("text_chars"),
        F.max("pid").alias("max_pid"),
        unix_micros(F.max("received_at")).alias("max_received_us"),
    )


def file_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the error archive in each format, read it back and return daily checksums."""
    errors = logs.read(spark, data_dir, "error_history")
    checksums = (
        _compute_checksums(table.read(spark)).select(
            lit(name).alias("file_format"), "*"
        )
        for name, table in export_errors(errors, scratch_path(spark, "exports")).items()
    )
    return reduce(DataFrame.union, checksums)
