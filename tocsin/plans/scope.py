"""The tables, views and settings available to a job or an ad hoc query."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.sqltext import quoted, extract_table_names, replace_table_name
from tocsin.operators.locations import IpLocations
from tocsin.plans.catalog import Database
from tocsin.plans.job import Declaration, Job, LocationFunction, Settings, Table
from tocsin.plans.views import Query, View
from tocsin.session import rebind_to_session, clone_session
from tocsin.sinks.sink import Sink, SinkTable
from tocsin.sources.connectors import Position
from tocsin.sources.source import Source


class Scope:
    """An isolated Spark session that resolves a database's declarations by name.

    If `start_fn` is given, sources are read as streams from the position it returns.

    Attributes:
        revising: Whether the output being built accepts early results (update mode).
        borrowed_views: Views that have been loaded from the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        start_fn: Callable[[Source], Position] | None = None,
    ) -> None:
        self.settings = job.settings
        self.revising = job.settings.early_results
        self.borrowed_views: list[View] = []
        self.spark = clone_session(spark, job.spark_settings)
        self.spark.catalog.setCurrentDatabase(job.database)
        self._job = job
        self._database = Database(self.spark, job.database)
        self._start_of = start_fn
        self._declared: dict[str, Declaration | None] = {}
        self._views: dict[str, View] = {}
        self._sinks: dict[str, SinkTable] = {}
        self._guests: dict[str, str] = {}

    def declare(self, step: Table | LocationFunction) -> None:
        self._declared[step.name.lower()] = self._database.declare(step)
        if isinstance(step, LocationFunction):
            self._bind(step.name.lower())

    def create_view(self, view: View) -> None:
        """Register a temp view for this job, and persist plain SQL views for later jobs."""
        name = view.name.lower()
        if name in self._views or not isinstance(self._declaration(name), View | None):
            raise ValueError(f"{view.name} is already the name of a table or view")
        df = view.rows(self)
        if view.can_be_stored and view != self._declaration(name):
            self._database.store_view(view, df.schema)
        df.createOrReplaceTempView(quoted(name))
        self._views[name] = view

    def set_revising(self, update_mode: bool) -> None:
        """Switch between early and final-only results, rebuilding the job's views if needed."""
        if update_mode != self.revising:
            self.revising = update_mode
            if any(view.depends_on_revising for view in self._views.values()):
                for name, view in self._views.items():
                    view.rows(self).createOrReplaceTempView(quoted(name))

    def table(self, name: str) -> DataFrame:
        """Return a declared table or view as a DataFrame."""
        self._bind(name.lower())
        return self.spark.table(quoted(name))

    def query(self, query: Query) -> DataFrame:
        if callable(query):
            return query(self)
        # Bind only names the SQL may reference; other tables may need unavailable credentials.
        tokens = set(re.findall(r"\w+", query.lower()))
        table_refs = extract_table_names(self.spark, query)
        for name in tokens.intersection(self._database.view_names()):
            if (name,) in table_refs or not isinstance(self._declaration(name), View):
                self._bind(name)
        # Rewrite qualified names: Spark resolves them to catalog views, which are never streaming.
        for parts in sorted(parts for parts in table_refs if len(parts) > 1):
            if local_name := self._local_name(*parts[-2:]):
                query = replace_table_name(query, parts, local_name)
        return self.spark.sql(query)

    def sink(self, name: str) -> SinkTable:
        """Return a handle for writing to a declared sink and reading its current contents."""
        name = name.lower()
        if name not in self._sinks:
            declaration = self._declaration(name)
            if not isinstance(declaration, Sink):
                raise ValueError(
                    f"{name} is not a sink declared in {self._database.name}"
                )
            self._sinks.setdefault(name, SinkTable(self.spark, declaration))
        return self._sinks[name]

    def _declaration(self, name: str) -> Declaration | None:
        name = name.lower()
        if name not in self._declared:
            self._declared[name] = self._database.declaration(name)
        return self._declared[name]

    def _bind(self, name: str) -> None:
        """Register a declaration in the session, reloading it to pick up earlier steps' writes."""
        match None if name in self._views else self._declaration(name):
            case LocationFunction(ranges) if not self.spark.catalog.functionExists(
                name
            ):
                IpLocations(self.table(ranges)).register(name)
                return
            case View() as view:
                if view not in self.borrowed_views:
                    self.borrowed_views.append(view)
                df = view.rows(self)
            case Source() as source if self._start_of and source.can_stream:
                df = source.read_stream(self.spark, self._start_of(source))
            case Source() | Sink() as table:
                df = table.read(self.spark)
            case _:
                return
        df.createOrReplaceTempView(quoted(name))

    def _local_name(self, database: str, name: str) -> str | None:
        """Bind a declaration from any database and return its local name, or None if not found."""
        exists_locally = name in self._views or self._declaration(name) is not None
        if database == self._database.name.lower():
            self._bind(name)
            return name if exists_locally else None
        if not Database(self.spark, database).declaration(name):
            return None

        def get_start(source: Source) -> Position:
            return self._start_of(replace(source, name=f"{database}.{source.name}"))

        scope = Scope(
            self.spark,
            replace(self._job, database=database),
            self._start_of and get_start,
        )
        scope.borrowed_views = self.borrowed_views
        name_available = (
            not exists_locally and self._guests.setdefault(name, database) == database
        )
        local_name = name if name_available else f"{database}__{name}"
        rebind_to_session(self.spark, scope.table(name)).createOrReplaceTempView(
            quoted(local_name)
        )
        return local_name


def select(
    spark: SparkSession, database: str, sql: str, time_zone: str = "UTC"
) -> DataFrame:
    """Run a Spark SQL query against the tables, views and functions declared in a database."""
    scope = Scope(
        spark, Job("ad hoc", database, steps=(), settings=Settings(time_zone))
    )
    return rebind_to_session(spark, scope.query(sql))
