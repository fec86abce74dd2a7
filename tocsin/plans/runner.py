"""Start, list, stop and rebuild jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tocsin.plans.catalog import Database
from tocsin.plans.job import Job
from tocsin.plans.state import SavedState
from tocsin.plans.submission import Submission, stream_name
from tocsin.storage import shared_root
from tocsin.streaming.control import stop_between_batches

MODES = ("stream", "backlog", "batch")

_log = logging.getLogger(__name__)


class AlreadyRunning(RuntimeError):
    """Raised when starting a job that is already running."""


class JobRunner:
    """The entry point for running jobs in a Spark session.

    State is stored under `state_root`, which defaults to a directory in shared cluster storage.
    """

    def __init__(self, spark: SparkSession, state_root: str | None = None) -> None:
        self.spark = spark
        self.state_root = state_root or f"{shared_root(spark)}/state"

    def run(
        self,
        job: Job,
        mode: str = "stream",
        *,
        force: bool = False,
        start_at: str | None = None,
        accept_changes: bool = False,
    ) -> Submission:
        """Create the job's database and tables if needed, then run its steps in order.

        Args:
            mode: "stream" runs until stopped. "backlog" streams all available data, then stops.
                Both return immediately and resume from the latest checkpoint. "batch" reads the
                sources in full, without checkpointing, and blocks until complete.
            force: Ignore existing state without deleting it, and start from the latest offsets.
            start_at: Override the start position ("earliest" or "latest") when not resuming.
            accept_changes: Resume even if the job's SQL has changed since the state was saved.
        """
        if mode not in MODES:
            raise ValueError(f"mode is one of {MODES}, not {mode!r}")
        if self._streams(job.database, job.name):
            raise AlreadyRunning(f"{job.database}.{job.name} is already running")
        state = None
        if mode != "batch":
            start_at = start_at or ("latest" if force else None)
            state = SavedState(
                self.spark, self.state_root, job, force, start_at, accept_changes
            )
        return Submission(
            self.spark, job, state, backlog_only=mode == "backlog"
        ).start()

    def run_all(
        self, jobs: Iterable[Job], mode: str = "stream", **kwargs: Any
    ) -> list[Submission]:
        """Start each job, skipping any that are already running. Streams run concurrently."""
        submissions = []
        for job in jobs:
            try:
                submissions.append(self.run(job, mode, **kwargs))
            except AlreadyRunning as exc:
                _log.info("%s", exc)
        return submissions

    def running(self, database: str) -> list[str]:
        """Return the names of the database's jobs that are active in this session."""
        names = ((stream.name or "").split("/") for stream in self.spark.streams.active)
        return sorted(
            {parts[1] for parts in names if len(parts) == 3 and parts[0] == database}
        )

    def down(self, jobs: Iterable[Job]) -> list[str]:
        """Return the names of jobs with at least one inactive output stream, for monitoring."""
        active = {stream.name for stream in self.spark.streams.active}
        return [
            job.name
            for job in jobs
            if any(
                stream_name(job.database, job.name, o.name) not in active
                for o in job.outputs
            )
        ]

    def stop(self, job: Job) -> None:
        """Gracefully stop the job if it is running, preserving window state and source offsets."""
        stop_between_batches(self._streams(job.database, job.name))

    def stop_all(self, database: str) -> None:
        """Gracefully stop all running jobs in the database; see `stop`."""
        for name in self.running(database):
            stop_between_batches(self._streams(database, name))

    def drop_tables(self, job: Job) -> None:
        """Drop the job's tables, views and functions, preserving their data and the saved state."""
        database = Database(self.spark, job.database)
        for step in job.declarations:
            database.drop(step.name)

    def rebuild(self, job: Job, mode: str = "stream", **kwargs: Any) -> Submission:
        """Apply changed declarations by stopping the job, recreating its tables and resuming.

        As in `run`, resuming from saved state with changed SQL requires `accept_changes`.
        """
        self.stop(job)
        self.drop_tables(job)
        return self.run(job, mode, **kwargs)

    def _streams(self, database: str, job_name: str) -> list[StreamingQuery]:
        prefix = stream_name(database, job_name, "")
        return [
            s for s in self.spark.streams.active if (s.name or "").startswith(prefix)
        ]
