"""Connectors for external systems: files, Kafka topics and relational databases.

Connectors are plain data so they can be stored in the catalog. Credentials are never stored: a
connector's `secrets` maps options to environment variables that are read at runtime.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, every, isnotnull, isnull
from pyspark.sql.types import StructType

from tocsin.functions.sqltext import literal, quoted

# The topic schema, shared by Kafka topics and file-backed topics.
TOPIC_COLUMNS = "msg_id BIGINT, received_at TIMESTAMP, msg_key STRING, payload STRING"

# A stream's connector-specific start position. None starts from the beginning.
Position = Mapping[str, int | list[str]] | str | None

MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Spark's text format defaults trim spaces, mangle newlines and truncate timestamps to milliseconds.
_LOSSLESS_FORMAT_OPTIONS = {
    "json": MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **MICROSECOND_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multi-line files are not splittable across tasks, so limit their size.
        "maxRecordsPerFile": "500000",
    },
}


def _with_secrets(
    options: Mapping[str, str], secrets: Mapping[str, str]
) -> dict[str, str]:
    missing = sorted(set(secrets.values()) - set(os.environ))
    if missing:
        raise LookupError(f"set the environment variables {', '.join(missing)}")
    return {
        **options,
        **{option: os.environ[env_var] for option, env_var in secrets.items()},
    }


def _reject_inline_passwords(options: Mapping[str, str], address: str) -> None:
    settings = [address, *(f"{option}={value}" for option, value in options.items())]
    if any(
        re.search(r"(?i)(password|pwd)\s*=|://[^/@]*:[^/@]*@", text)
        for text in settings
    ):
        raise ValueError(
            "declarations are stored in the catalog; pass passwords through secrets"
        )


def _get_end_position(df: DataFrame) -> Position:
    """Return the maximum `msg_id` if every row has one, otherwise the input file paths."""
    if "msg_id" in df.columns:
        max_id, all_have_ids = df.agg(
            F.max("msg_id"), every(isnotnull("msg_id"))
        ).first()
        if all_have_ids:
            return {"msg_id": max_id}
    return {"files": df.agg(collect_set("_metadata.file_path")).first()[0]}


def _filter_after_position(df: DataFrame, position: Position) -> DataFrame:
    match position:
        case None | {"files": []}:
            return df
        case {"files": paths}:
            return df.filter(
                f"_metadata.file_path NOT IN ({', '.join(map(literal, paths))})"
            )
        case {"msg_id": max_id}:
            return df.filter((col("msg_id") > max_id) | isnull("msg_id"))
    raise ValueError(f"{position!r} is no position in files; force a new start")


@dataclass(frozen=True)
class Files:
    """A file or a directory of files. Streaming reads process each new file once."""

    path: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def write_options(self) -> dict[str, str]:
        return {**_LOSSLESS_FORMAT_OPTIONS.get(self.format, {}), **self.options}

    def read_options(self) -> dict[str, str]:
        defaults = (
            {"mode": "FAILFAST"} if self.format in _LOSSLESS_FORMAT_OPTIONS else {}
        )
        if self.format == "csv":
            # Use a null marker that never occurs in the data, so only unquoted empty fields are
            # read as null and "" stays an empty string.
            defaults["nullValue"] = uuid.uuid4().hex
        return {**defaults, **self.write_options()}

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.load(self.path, self.format, schema, **self.read_options())

    def read_stream(
        self, spark: SparkSession, schema: StructType, after: Position
    ) -> DataFrame:
        """Stream the files, skipping messages up to `after`, a position returned by `end`."""
        # Streaming reads need a directory or a glob, so use a glob if the path may be a file.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        may_be_file = name.endswith(f".{self.format}") and not self.partition_by
        path = f"{parent}{slash}{{{name}}}" if may_be_file else self.path
        df = spark.readStream.load(path, self.format, schema, **self.read_options())
        return _filter_after_position(df, after)

    def end(self, spark: SparkSession, schema: StructType) -> Position:
        return _get_end_position(self.read(spark, schema))


@dataclass(frozen=True)
class LogFiles:
    """A directory of text files read as a topic, with one message per line.

    Files must be added atomically. For each message, `received_at` is the file's modification
    time, `msg_key` is the file name and `msg_id` is null.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        lines_df = spark.read.options(**self.options).text(self.path)
        return self._as_topic(lines_df).select(*schema.names)

    def read_stream(
        self, spark: SparkSession, schema: StructType, after: Position
    ) -> DataFrame:
        lines_df = spark.readStream.options(**self.options).text(self.path)
        return self._as_topic(_filter_after_position(lines_df, after)).select(
            *schema.names
        )

    def end(self, spark: SparkSession, schema: StructType) -> Position:
        return _get_end_position(spark.read.options(**self.options).text(self.path))

    @staticmethod
    def _as_topic(lines_df: DataFrame) -> DataFrame:
        return lines_df.selectExpr(
            "CAST(NULL AS BIGINT) AS msg_id",
            "_metadata.file_modification_time AS received_at",
            "_metadata.file_name AS msg_key",
            "value AS payload",
        )


@dataclass(frozen=True)
class Kafka:
    """A Kafka topic. Requires Spark's `spark-sql-kafka` package on the classpath."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    secrets: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _reject_inline_passwords(self.options, self.servers)

    def read_options(self, after: str | None = None) -> dict[str, str]:
        options = _with_secrets(self.options, self.secrets)
        return {
            **options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": after or options.get("startingOffsets", "earliest"),
        }

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        records_df = spark.read.load(format="kafka", **self.read_options())
        return self.as_topic(records_df).select(*schema.names)

    def read_stream(
        self, spark: SparkSession, schema: StructType, after: str | None
    ) -> DataFrame:
        records_df = spark.readStream.load(format="kafka", **self.read_options(after))
        return self.as_topic(records_df).select(*schema.names)

    def end(self, spark: SparkSession, schema: StructType) -> str:
        """Return "latest". Spark fetches the offsets from the broker and checkpoints them."""
        return "latest"

    def append(self, messages_df: DataFrame) -> None:
        """Publish rows with the topic schema. Task retries may produce duplicate messages."""
        options = _with_secrets(self.options, self.secrets)
        options |= {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        records_df = messages_df.selectExpr("msg_key AS key", "payload AS value")
        records_df.write.save(format="kafka", **options)

    @staticmethod
    def as_topic(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to the topic schema; `msg_id` is the offset within a partition."""
        return records_df.selectExpr(
            "offset AS msg_id",
            "timestamp AS received_at",
            "CAST(key AS STRING) AS msg_key",
            "CAST(value AS STRING) AS payload",
        )


@dataclass(frozen=True)
class Jdbc:
    """A table in a relational database.

    `options` are passed to Spark's JDBC data source; set `partitionColumn`, `lowerBound` and
    `upperBound` to read a source in parallel. `key_digest` names an extra column that holds a hash
    of a sink's primary key and serves as a surrogate key. Tables that the library creates with
    string key columns always have one, since databases limit key length and may ignore case or
    trailing spaces.
    """

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict)
    secrets: Mapping[str, str] = field(default_factory=dict)
    key_digest: str | None = None
    max_connections: int = 8

    def __post_init__(self) -> None:
        _reject_inline_passwords(self.options, self.url)

    def properties(self) -> dict[str, str]:
        options = {"numPartitions": str(self.max_connections), **self.options}
        return _with_secrets(options, self.secrets)

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        predicates: list[str] | None = None,
    ) -> DataFrame:
        """Read the table, with one partition per SQL condition in `predicates` if given."""
        df = spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=self.properties()
        )
        return df.select(*(col(quoted(c.name)).cast(c.dataType) for c in schema))

    def append(self, df: DataFrame) -> None:
        df.write.jdbc(self.url, self.table, "append", self.properties())


Connector = Files | LogFiles | Kafka | Jdbc
