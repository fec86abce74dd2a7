"""Upserts into a relational database.

Spark's JDBC writer cannot upsert, so executors append each batch to a staging table in parallel,
and the database then merges it into the target table with a single statement.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, struct, to_json
from pyspark.sql.types import IntegralType, StringType, StructType

from tocsin.functions.sqltext import quoted
from tocsin.operators.joins import filter_by_keys
from tocsin.sinks.keyed import DELETED, PrimaryKey
from tocsin.sinks.upsert_sql import dialect_for
from tocsin.sources.connectors import Jdbc

DEFAULT_DIGEST_COLUMN = "key_digest"
_DIGEST_LENGTH = 64
_STAGING_ATTEMPTS = 3


class KeyedDatabaseTable:
    """A database table with a primary key, created on the first write if it does not exist."""

    def __init__(
        self, spark: SparkSession, database: Jdbc, schema: StructType, key: PrimaryKey
    ) -> None:
        self._spark = spark
        self._database = database
        self._schema = schema
        self._key = key
        self._dialect = dialect_for(database.url)

    def read(self) -> DataFrame:
        """Read the table in parallel by key range. Return no rows if it does not exist yet."""
        with closing(_Connection(self._spark, self._database)) as connection:
            if not connection.has_table():
                return self._spark.createDataFrame([], self._schema)
            predicates = self._key_ranges(connection)
        return self._database.read(self._spark, self._schema, predicates)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, which holds a subset of the primary key columns."""
        return filter_by_keys(self.read(), keys_df)

    def upsert(self, df: DataFrame, unique: bool = False) -> None:
        """Insert, update or delete rows by key in a single transaction. Idempotent."""
        df = df if unique else self._key.winners(df)
        target = self._database.table
        staging = f"{target}_{uuid.uuid4().hex[:8]}"
        with closing(_Connection(self._spark, self._database)) as connection:
            merge_keys = list(self._key.columns)
            if digest_col := self._digest_column(connection):
                key_json = to_json(
                    struct(*map(quoted, merge_keys)), {"timeZone": "UTC"}
                )
                df = df.withColumn(digest_col, sha2(key_json, 256))
                merge_keys, varchar_lengths = [digest_col], {digest_col: _DIGEST_LENGTH}
            else:
                varchar_lengths = self._longest_text_keys(df)
            if not connection.has_table():
                self._create(target, df.drop(DELETED), varchar_lengths)
                connection.execute(self._dialect.unique_index(target, merge_keys))

            columns = df.drop(DELETED).columns
            statements = [
                self._dialect.upsert(target, staging, columns, merge_keys, self._key)
            ]
            if DELETED in df.columns:
                df = df.withColumn(DELETED, col(DELETED).cast("int"))
                statements.append(
                    self._dialect.removal(target, staging, merge_keys, self._key)
                )
            self._create(staging, df, varchar_lengths)
            try:
                self._stage(connection, staging, df, merge_keys)
                connection.execute(*statements)
            finally:
                connection.execute(f"DROP TABLE {staging}")

    @property
    def _text_keys(self) -> list[str]:
        return [
            name
            for name in self._key.columns
            if self._schema[name].dataType == StringType()
        ]

    def _digest_column(self, connection: _Connection) -> str | None:
        """Return the key digest column, if any. An externally created table may not have one."""
        if self._database.key_digest or not self._text_keys:
            return self._database.key_digest
        missing = (
            connection.has_table()
            and DEFAULT_DIGEST_COLUMN not in connection.column_names()
        )
        return None if missing else DEFAULT_DIGEST_COLUMN

    def _longest_text_keys(self, df: DataFrame) -> dict[str, int]:
        if not self._text_keys:
            return {}
        lengths = df.agg(
            *(F.max(octet_length(quoted(n))) for n in self._text_keys)
        ).first()
        return {
            name: length or 1
            for name, length in zip(self._text_keys, lengths, strict=True)
        }

    def _key_ranges(self, connection: _Connection) -> list[str] | None:
        """Build JDBC partition predicates on the key digest, falling back to an integer key."""
        database = self._database
        digest_col = self._digest_column(connection)
        key_types = {name: self._schema[name].dataType for name in self._key.columns}
        int_keys = [
            name for name, dtype in key_types.items() if isinstance(dtype, IntegralType)
        ]
        split_indices = range(1, database.max_connections)
        if "partitionColumn" in database.options or not (digest_col or int_keys):
            return None
        column = self._dialect.quote(digest_col or int_keys[0])
        if digest_col:
            bounds = [
                f"'{256 * i // database.max_connections:02x}'" for i in split_indices
            ]
        else:
            min_key = connection.number(f"SELECT MIN({column}) FROM {database.table}")
            span = (
                connection.number(f"SELECT MAX({column}) FROM {database.table}")
                - min_key
                + 1
            )
            bounds = [
                min_key + span * i // database.max_connections for i in split_indices
            ]
        starts = ["1 = 1", *(f"{column} >= {bound}" for bound in bounds)]
        ends = [*(f"{column} < {bound}" for bound in bounds), "1 = 1"]
        return [f"{start} AND {end}" for start, end in zip(starts, ends, strict=True)]

    def _stage(
        self,
        connection: _Connection,
        staging: str,
        df: DataFrame,
        merge_keys: Sequence[str],
    ) -> None:
        """Load the staging table. Reload it if a task retried after committing left duplicates."""
        key_sql = ", ".join(map(self._dialect.quote, merge_keys))
        duplicates_sql = (
            f"SELECT {key_sql} FROM {staging} GROUP BY {key_sql} HAVING COUNT(*) > 1"
        )
        duplicate_count_sql = f"SELECT COUNT(*) FROM ({duplicates_sql}) repeats"
        keys_may_collide = not set(merge_keys).isdisjoint(self._text_keys)
        for _ in range(_STAGING_ATTEMPTS):
            self._load(staging, df)
            if self._dialect.takes_repeats and not keys_may_collide:
                return
            if not connection.number(duplicate_count_sql):
                return
            connection.execute(f"DELETE FROM {staging}")
        raise RuntimeError(
            f"{self._database.table} takes different keys for equal; give it a key_digest"
        )

    def _create(self, table: str, df: DataFrame, lengths: Mapping[str, int]) -> None:
        """Create an empty table. Compared or indexed string columns need VARCHAR `lengths`."""
        properties = self._database.properties()
        if lengths:
            types = ", ".join(
                f"{quoted(name)} VARCHAR({size})" for name, size in lengths.items()
            )
            properties.setdefault("createTableColumnTypes", types)
        df.limit(0).write.jdbc(self._database.url, table, "append", properties)

    def _load(self, table: str, df: DataFrame) -> None:
        df.write.jdbc(self._database.url, table, "append", self._database.properties())


class _Connection:
    """A JDBC connection opened through Spark, so it uses the same driver JARs and credentials."""

    def __init__(self, spark: SparkSession, database: Jdbc) -> None:
        jvm = spark._jvm
        settings = {
            **database.properties(),
            "url": database.url,
            "dbtable": database.table,
        }
        self._jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._options = self._jdbc.JdbcOptionsInWrite(
            jvm.PythonUtils.toScalaMap(settings)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
        self._connection = dialect.createConnectionFactory(self._options).apply(-1)

    def has_table(self) -> bool:
        return self._jdbc.JdbcUtils.tableExists(self._connection, self._options)

    def column_names(self) -> list[str]:
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(
                f"SELECT * FROM {self._options.table()} WHERE 1 = 0"
            )
            metadata = result.getMetaData()
            return [
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            ]

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        self._connection.setAutoCommit(False)
        try:
            with closing(self._connection.createStatement()) as statement:
                for sql in statements:
                    statement.executeUpdate(sql)
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)

    def number(self, query: str) -> int:
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(query)
            result.next()
            return result.getLong(1)

    def close(self) -> None:
        self._connection.close()
