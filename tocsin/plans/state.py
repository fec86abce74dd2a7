"""Manage job checkpoints and state under `<root>/<database>/<job>/start-<n>/`."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from tocsin.plans.job import Job
from tocsin.sources.connectors import Position
from tocsin.sources.source import START_POINTS, Source
from tocsin.storage import Folder


class QueryChanged(RuntimeError):
    """Raised when saved state was built by different SQL, so its aggregates may be incompatible."""


class SavedState:
    """A job's latest state directory, or a new one if `force_new`. Old state is never deleted.

    `start_at` overrides the sources' start positions, but has no effect once they are persisted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        job: Job,
        force_new: bool,
        start_at: str | None,
        accept_changes: bool,
    ) -> None:
        if start_at not in (None, *START_POINTS):
            raise ValueError(f"start_at is one of {START_POINTS}, not {start_at!r}")
        job_dir = Folder(spark, f"{root}/{job.database}/{job.name}")
        names = [name for name in job_dir.names() if re.fullmatch(r"start-\d+", name)]
        # A run that failed before starting any stream has no checkpoint to resume from.
        resumable = (
            []
            if force_new
            else [name for name in names if job_dir.has(f"{name}/outputs")]
        )
        next_id = (
            max((int(name.removeprefix("start-")) for name in names), default=0) + 1
        )
        self._spark = spark
        self._folder = Folder(
            spark, job_dir / max(resumable, default=f"start-{next_id:04d}")
        )
        self._start_at = start_at
        self._accept_changes = accept_changes

    def checkpoint(self, output: str) -> str:
        """Return the checkpoint path holding an output's source offsets and window state."""
        return self._folder / f"outputs/{output}"

    def totals(self, output: str) -> str:
        """Return the path where an output's running totals are stored."""
        return f"{self.checkpoint(output)}/totals"

    def check_query(self, output: str, sql: str) -> None:
        """Record the output's SQL. Resuming existing state with new SQL requires `accept_changes`.

        Spark detects changed keys or aggregates, but not other changes such as the window size.
        """
        history = Folder(self._spark, self._folder / f"queries/{output}")
        versions = [
            name for name in history.names() if re.fullmatch(r"\d{6}\.sql", name)
        ]
        if versions and history.read_text(versions[-1]) == sql:
            return
        has_state = any(
            self._folder.has(f"outputs/{output}/{n}") for n in ("state", "totals")
        )
        if has_state and not self._accept_changes:
            raise QueryChanged(
                f"the SQL of {output} has changed: accept that or force a new start"
            )
        history.write_text(f"{len(versions) + 1:06d}.sql", sql)

    def start_of(self, source: Source) -> Position:
        """Return the source's start position, persisting it so that restarts do not skip data."""
        path = f"sources/{source.name}.json"
        if self._folder.has(path):
            return json.loads(self._folder.read_text(path))["after"]
        from_latest = (self._start_at or source.start_at) == "latest"
        position = source.end(self._spark) if from_latest else None
        self._folder.write_text(path, json.dumps({"after": position}))
        return position
