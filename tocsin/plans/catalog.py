"""Table, view and function declarations persisted in the Spark catalog.

Each declaration is stored in a view's comment. With a Hive metastore, it persists across
applications. A file source's view is a real query, so any Spark SQL client can read it by name.
The others need a connection or file listing at runtime and are read through `Scope`.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tocsin.functions.sqltext import literal, quoted
from tocsin.plans.documents import serialize_declaration, deserialize_step
from tocsin.plans.job import Declaration, LocationFunction, Table
from tocsin.plans.views import View
from tocsin.sources.connectors import Files
from tocsin.sources.schemas import columns_sql, type_sql
from tocsin.sources.source import Source

_DECLARATION_PREFIX = "tocsin declaration: "
_STORED_SUFFIX = "__stored"

_log = logging.getLogger(__name__)


class Database:
    """Manages the declarations in a single catalog database."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    def create(self, comment: str = "", location: str | None = None) -> Database:
        """Create the database if it does not exist."""
        if not self.spark.catalog.databaseExists(quoted(self.name)):
            location_clause = f"LOCATION {literal(location)}" if location else ""
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)}"
                f" COMMENT {literal(comment)} {location_clause}"
            )
        return self

    def declare(self, table: Table | LocationFunction) -> Declaration:
        """Register and return `table`, or return the existing declaration with the same name."""
        existing = self.declaration(table.name)
        if existing:
            if isinstance(existing, View):
                raise ValueError(f"{table.name} is already the name of a view")
            if _declaration_comment(existing) != _declaration_comment(table):
                _log.warning(
                    "%s.%s keeps its earlier declaration", self.name, table.name
                )
            return existing
        comment = literal(_declaration_comment(table))
        create_view_sql = (
            f"CREATE VIEW {self._qualified(table.name)} COMMENT {comment} AS"
        )
        if not _is_file_source(table):
            self.spark.sql(f"{create_view_sql} {_placeholder_view_sql(table)}")
            return table

        backing_table = self._qualified(table.name + _STORED_SUFFIX)
        connector = table.connector
        options = {**connector.read_options(), "path": connector.path}
        options_sql = ", ".join(
            f"{literal(name)} {literal(value)}" for name, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE {backing_table} ({columns_sql(table.stored_schema)})"
            f" USING {connector.format} OPTIONS ({options_sql})"
        )
        try:
            self.spark.sql(f"{create_view_sql} {table.select_sql(backing_table)}")
        except Exception:
            self.spark.sql(f"DROP TABLE {backing_table}")
            raise
        return table

    def store_view(self, view: View, schema: StructType) -> None:
        """Create or replace a view declaration. Fails if another kind of object has that name."""
        create_clause = (
            "CREATE OR REPLACE"
            if isinstance(self.declaration(view.name), View)
            else "CREATE"
        )
        self.spark.sql(
            f"{create_clause} VIEW {self._qualified(view.name)} COMMENT {literal(_declaration_comment(view))}"
            f" AS {_raise_on_read_sql(view.name, schema)}"
        )

    def declaration(self, name: str) -> Declaration | None:
        """Return the declaration stored under `name`, or None if there is none."""
        if not self.spark.catalog.tableExists(self._qualified(name)):
            return None
        comment = self.spark.catalog.getTable(self._qualified(name)).description or ""
        if not comment.startswith(_DECLARATION_PREFIX):
            return None
        return deserialize_step(json.loads(comment.removeprefix(_DECLARATION_PREFIX)))

    def view_names(self) -> list[str]:
        """List the names of the database's persistent views, which include all declarations."""
        views = self.spark.sql(f"SHOW VIEWS IN {quoted(self.name)}").collect()
        return sorted(view.viewName for view in views if not view.isTemporary)

    def drop(self, name: str) -> None:
        """Drop a declaration if it exists. The underlying data is external and is not deleted."""
        table = self.declaration(name)
        if table is None:
            return
        self.spark.sql(f"DROP VIEW {self._qualified(name)}")
        if _is_file_source(table):
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self._qualified(name + _STORED_SUFFIX)}"
            )

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"


def reads_catalog_view(df: DataFrame) -> bool:
    """Return whether `df` reads a source through its catalog view, which is always a batch read."""
    return (
        f"{_STORED_SUFFIX}["
        in df._jdf.queryExecution().analyzed().collectLeaves().toString()
    )


def _declaration_comment(declaration: Declaration) -> str:
    return _DECLARATION_PREFIX + json.dumps(serialize_declaration(declaration))


def _is_file_source(declaration: Declaration) -> bool:
    """Check for an unpartitioned file source; the catalog would not discover new partitions."""
    return (
        isinstance(declaration, Source)
        and isinstance(declaration.connector, Files)
        and not declaration.connector.partition_by
    )


def _placeholder_view_sql(declaration: Table | LocationFunction) -> str:
    if isinstance(declaration, Source):
        return declaration.select_sql(
            f"({_raise_on_read_sql(declaration.name, declaration.stored_schema)})"
        )
    if isinstance(declaration, LocationFunction):
        return _raise_on_read_sql(
            declaration.name, StructType().add("location", StringType())
        )
    return _raise_on_read_sql(declaration.name, declaration.schema)


def _raise_on_read_sql(name: str, schema: StructType) -> str:
    """Build a query with `schema` that raises an error explaining how to read the table."""
    error_message = literal(f"read {name} through tocsin.select or a job")
    return f"SELECT inline(CAST(raise_error({error_message}) AS ARRAY<{type_sql(schema)}>))"
