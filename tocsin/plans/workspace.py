"""Run a job once, isolated from production, and return its result as a DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tocsin.plans.catalog import Database
from tocsin.plans.job import Job
from tocsin.plans.runner import JobRunner
from tocsin.sources.connectors import Connector, Files
from tocsin.storage import scratch_path


class Workspace:
    """A temporary database and scratch directory in shared storage, for ad hoc and test runs.

    Exiting the `with` block stops its jobs and drops the database. Output files are retained
    because results are read from them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = scratch_path(spark, "workspace")
        self.database = f"tocsin_{uuid.uuid4().hex[:12]}"
        self.runner = JobRunner(spark, f"{self.folder}/state")

    def __enter__(self) -> Workspace:
        Database(self.spark, self.database).create(
            "one-off run", f"{self.folder}/database"
        )
        return self

    def __exit__(self, *_: object) -> None:
        self.runner.stop_all(self.database)
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")

    def files(self, name: str) -> Files:
        """Return a file connector for a new table in this workspace."""
        return Files(f"{self.folder}/tables/{name}")

    def own(self, job: Job) -> Job:
        """Return a copy of the job that uses this workspace's database."""
        return replace(job, database=self.database)

    def run(self, job: Job, mode: str = "backlog", **kwargs: Any) -> None:
        """Run the job in this workspace and wait for it to finish; see `JobRunner.run`."""
        self.runner.run(self.own(job), mode, **kwargs).wait()


def scratch_files(spark: SparkSession, name: str) -> Files:
    """Return a file connector at a new scratch path, for a table that needs no database."""
    return Files(scratch_path(spark, name))


def backlog_result(
    spark: SparkSession, job_factory: Callable[..., Job], *inputs: Connector
) -> DataFrame:
    """Run `job_factory(*inputs, target)` in backlog mode and return the contents of its sink."""
    with Workspace(spark) as workspace:
        job = job_factory(*inputs, workspace.files("result"))
        workspace.run(job)
        (sink,) = job.sinks
        return sink.read(spark)
