"""Sink definitions for the tables that jobs write to."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timestamp,
    expr,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tocsin.functions.nulls import all_not_null
from tocsin.functions.sqltext import literal, quoted
from tocsin.sinks.appended import append
from tocsin.sinks.keyed import DELETED, KeyedParquetTable, PrimaryKey
from tocsin.sinks.relational import KeyedDatabaseTable
from tocsin.sources.connectors import MICROSECOND_TIMESTAMP_OPTIONS, Files, Jdbc, Kafka
from tocsin.sources.messages import Json
from tocsin.sources.schemas import columns_sql, parse_columns, type_sql
from tocsin.sources.source import Source

Target = Files | Jdbc | Kafka
MESSAGE_KEY = "msg_key"


@dataclass(frozen=True)
class Sink:
    """A target table. Writes are upserts if it has a primary key and appends otherwise.

    Attributes:
        columns: DDL column list. Input columns are matched by position and cast to these types.
        key: primary key columns. These must be non-null, as must columns declared NOT NULL.
        version: columns that order rows with the same key. Older rows never replace newer ones.
        keep_oldest: reverse the version order to keep the earliest row for each key.
        on_null: "fail" the write on a null in a required column, or "drop" the row.
        remove_when: SQL condition that marks an input row as a delete for its key. Database
            sinks keep no tombstone, so the key's version is lost too.
        topic: publish each row as a JSON message, to Kafka or to files with the topic schema.
            The `msg_key` column, if present, is the message key; the rest form the payload.
    """

    name: str
    connector: Target
    columns: str
    key: Sequence[str] = ()
    version: Sequence[str] = ()
    keep_oldest: bool = False
    on_null: str = "fail"
    remove_when: str | None = None
    topic: bool = False

    def __post_init__(self) -> None:
        keyed_files = bool(self.key) and isinstance(self.connector, Files)
        if not isinstance(
            self.connector, Files | Kafka if self.topic else Files | Jdbc
        ):
            raise ValueError(
                f"{self.name}: a sink is files, a database table or a Kafka topic"
            )
        if self.topic and self.key:
            raise ValueError(f"{self.name}: a topic is appended to and has no key")
        if self.on_null not in ("fail", "drop"):
            raise ValueError(
                f"{self.name}: on_null is 'fail' or 'drop', not {self.on_null!r}"
            )
        if self.version and not self.key:
            raise ValueError(f"{self.name}: a version needs a key")
        if self.remove_when and not self.key:
            raise ValueError(f"{self.name}: only a keyed table can remove rows")
        if keyed_files and (
            self.connector.format != "parquet" or self.connector.partition_by
        ):
            raise ValueError(
                f"{self.name}: a keyed file table is unpartitioned Parquet"
            )

    @property
    def schema(self) -> StructType:
        schema = parse_columns(self.columns)
        unknown_cols = [
            name for name in (*self.key, *self.version) if name not in schema.names
        ]
        if unknown_cols:
            raise ValueError(f"{self.name} has no column {', '.join(unknown_cols)}")
        return schema

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.schema if c.name in self.key or not c.nullable]

    @property
    def message_schema(self) -> StructType:
        return StructType(
            [column for column in self.schema if column.name != MESSAGE_KEY]
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        """Prepare `df` for writing: rename and cast its columns and apply the null policy."""
        is_valid = all_not_null(*self.required)
        if self.on_null == "fail":
            error_msg = concat(
                lit(f"{self.name} requires a value in "), self._null_columns()
            )
            is_valid = when(is_valid, True).otherwise(raise_error(error_msg))
        valid_df = self._bound(df).filter(is_valid)
        return self._messages(valid_df) if self.topic else valid_df

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return rows with nulls in required columns, listing those columns in `null_columns`."""
        rejected_df = self._bound(df).filter(~all_not_null(*self.required))
        return rejected_df.withColumn("null_columns", self._null_columns())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current contents."""
        return SinkTable(spark, self).read()

    def write(self, df: DataFrame) -> None:
        """Write a single batch. For repeated writes, reuse a `SinkTable`."""
        SinkTable(df.sparkSession, self).write(df)

    def _bound(self, df: DataFrame) -> DataFrame:
        schema = self.schema
        if len(df.columns) != len(schema):
            raise ValueError(
                f"{self.name} has {len(schema)} columns, but the query gives {len(df.columns)}"
            )
        return df.toDF(*schema.names).selectExpr(
            *(
                f"CAST({quoted(c.name)} AS {type_sql(c.dataType)}) {quoted(c.name)}"
                for c in schema
            )
        )

    def _messages(self, df: DataFrame) -> DataFrame:
        payload = struct(*map(quoted, self.message_schema.names))
        key = col(MESSAGE_KEY) if MESSAGE_KEY in df.columns else lit(None)
        return df.select(
            lit(None).cast("long").alias("msg_id"),
            current_timestamp().alias("received_at"),
            key.cast("string").alias(MESSAGE_KEY),
            to_json(
                payload, {**MICROSECOND_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
            ).alias("payload"),
        )

    def _null_columns(self) -> Column:
        names = (
            expr(f"IF({quoted(n)} IS NULL, {literal(n)}, NULL)") for n in self.required
        )
        return concat_ws(",", *names)


class SinkTable:
    """A sink bound to a Spark session. A lock serializes writes from streams that share it."""

    def __init__(self, spark: SparkSession, sink: Sink) -> None:
        self.sink = sink
        self._spark = spark
        self._turn = threading.Lock()
        self._keyed: KeyedParquetTable | KeyedDatabaseTable | None = None
        key = PrimaryKey(sink.key, sink.version, sink.keep_oldest)
        if sink.key and isinstance(sink.connector, Jdbc):
            self._keyed = KeyedDatabaseTable(spark, sink.connector, sink.schema, key)
        elif sink.key:
            self._keyed = KeyedParquetTable(
                spark, sink.connector.path, sink.schema, key
            )

    def read(self) -> DataFrame:
        if self._keyed:
            return self._keyed.read()
        sink = self.sink
        if sink.topic:
            source = Source(
                sink.name, sink.connector, columns_sql(sink.message_schema), Json()
            )
            df = source.read(self._spark)
        else:
            df = sink.connector.read(self._spark, sink.schema)
        return df.select(*map(quoted, sink.schema.names))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, which holds a subset of the primary key columns."""
        if not set(keys_df.columns) <= set(self.sink.key):
            raise ValueError(
                f"{', '.join(keys_df.columns)} is no part of the key of {self.sink.name}"
            )
        return self._keyed.lookup(keys_df)

    def write(self, df: DataFrame, unique: bool = False) -> None:
        """Write `df`. Set `unique` if it is already deduplicated by key to avoid a shuffle."""
        df = self.sink.accepted(df)
        if self.sink.remove_when:
            df = df.withColumn(DELETED, expr(self.sink.remove_when))
        with self._turn:
            if self._keyed:
                self._keyed.upsert(df, unique)
            elif isinstance(self.sink.connector, Files):
                append(self.sink.connector, df)
            else:
                self.sink.connector.append(df)
