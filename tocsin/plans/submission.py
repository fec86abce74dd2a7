"""Execute a job's steps in order."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tocsin.plans.catalog import Database, reads_catalog_view
from tocsin.plans.job import (
    EachBatch,
    Insert,
    Job,
    LocationFunction,
    Output,
    RunningTotals,
    Show,
    Step,
)
from tocsin.plans.scope import Scope
from tocsin.plans.state import SavedState
from tocsin.plans.views import View
from tocsin.session import rebind_to_session, overridden
from tocsin.sinks.appended import create_append_writer
from tocsin.sinks.results import deliver
from tocsin.sinks.sink import Sink
from tocsin.sources.connectors import Files
from tocsin.sources.source import Source
from tocsin.storage import Folder, scratch_path
from tocsin.streaming.checks import check_filters_are_monotonic, check_state_is_bounded
from tocsin.streaming.control import stop_between_batches, await_streams
from tocsin.streaming.defaults import stream_defaults
from tocsin.streaming.idle import IdleTimeoutTotals

# Callback that takes a batch DataFrame and a string batch ID.
Write = Callable[[DataFrame, str], None]


def stream_name(database: str, job_name: str, output_name: str) -> str:
    """Return the query name that identifies a job output in `spark.streams`."""
    return f"{database}/{job_name}/{output_name}"


class Submission:
    """A single job run, in streaming mode if `state` is given and in batch mode otherwise."""

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        state: SavedState | None,
        backlog_only: bool,
    ) -> None:
        self.job = job
        self.streams: list[StreamingQuery] = []
        self._spark = spark
        self._state = state
        self._backlog_only = backlog_only
        Database(spark, job.database).create()
        self._scope = Scope(spark, job, state and state.start_of)

    def start(self) -> Submission:
        """Execute the steps. On the first error, stop any streams already started and re-raise."""
        try:
            for step in self.job.steps:
                self._apply(step)
        except BaseException:
            self.stop()
            raise
        return self

    def wait(self) -> None:
        """Block until the job terminates, and raise if it failed."""
        await_streams(self.streams)

    def catch_up(self) -> None:
        """Block until the streams have processed all available input and written the results."""
        for stream in self.streams:
            stream.processAllAvailable()

    def stop(self) -> None:
        """Stop the streams. State is checkpointed with every batch, so they can be resumed."""
        stop_between_batches(self.streams)

    def _apply(self, step: Step) -> None:
        match step:
            case Source() | Sink() | LocationFunction():
                self._scope.declare(step)
            case View():
                self._scope.create_view(step)
            case Insert() | EachBatch() | RunningTotals() | Show():
                self._run(step)
            case _:
                raise TypeError(f"{step!r} is not a step")

    def _run(self, output: Output) -> None:
        sink = (
            self._scope.sink(output.into).sink if isinstance(output, Insert) else None
        )
        supports_updates = (
            bool(sink.key) if sink else not isinstance(output, RunningTotals)
        )
        self._scope.set_revising(self.job.settings.early_results and supports_updates)
        rows = self._scope.query(output.query)
        if self._state and reads_catalog_view(rows):
            raise ValueError(
                f"{output.name} would read a source only once; name it directly"
            )
        rows, write_fn = self._writing(output, rows)
        if rows.isStreaming:
            self._start_stream(output, sink, rows, write_fn)
        else:
            write_fn(rows, uuid.uuid4().hex)

    def _writing(self, output: Output, rows: DataFrame) -> tuple[DataFrame, Write]:
        """Return the DataFrame that the output consumes and the callback that writes each batch."""
        scope = self._scope
        match output:
            case Insert():
                return rows, lambda batch, _: scope.sink(output.into).write(batch)
            case EachBatch():
                return rows, lambda batch, batch_id: output.apply(
                    batch, scope, batch_id
                )
            case Show():
                path = output.folder or scratch_path(scope.spark, "result")
                return rows, partial(
                    _show_batch, Folder(scope.spark, path), output.rows
                )
        timeout = self.job.settings.idle_seconds
        if timeout is None:
            raise ValueError(f"{output.name} needs the job setting idle_seconds")
        path = self._state and self._state.totals(output.name)
        totals = IdleTimeoutTotals(
            rows, output.keys, output.measures, timeout, output.time, path
        )
        return totals.records, partial(totals.add, scope.sink(output.into).write)

    def _start_stream(
        self, output: Output, sink: Sink | None, rows: DataFrame, write_fn: Write
    ) -> None:
        settings = self.job.settings
        update_mode = self._scope.revising
        if sink and update_mode:
            check_filters_are_monotonic(rows, output.name)
        if settings.idle_seconds is not None:
            check_state_is_bounded(rows, output.name)
        self._state.check_query(output.name, self._sql_behind(output))
        checkpoint = self._state.checkpoint(output.name)
        writer = self._stream_writer(sink, rows, write_fn, checkpoint)
        if self._backlog_only:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{settings.trigger_seconds} seconds"
            )

        defaults = stream_defaults(self._scope.spark, checkpoint, update_mode)
        with overridden(self._spark, defaults | self.job.spark_settings):
            stream = writer.start(
                outputMode="update" if update_mode else "append",
                queryName=stream_name(self.job.database, self.job.name, output.name),
                checkpointLocation=checkpoint,
            )
        self.streams.append(stream)

    def _sql_behind(self, output: Output) -> str:
        """Serialize the SQL and parameters of the output and views in scope to detect changes."""
        lines = []
        catalog_views = sorted(self._scope.borrowed_views, key=repr)
        for step in (*catalog_views, *self.job.views, output):
            if isinstance(step, View | RunningTotals):
                fields = {
                    k: v for k, v in vars(step).items() if k not in ("query", "into")
                }
                lines.append(f"-- {json.dumps(fields)}")
            if isinstance(step.query, str):
                lines.append(" ".join(step.query.split()))
        return "\n".join(lines)

    def _stream_writer(
        self, sink: Sink | None, rows: DataFrame, write_fn: Write, checkpoint: str
    ) -> DataStreamWriter:
        """Build a writer in the caller's session so listeners and `spark.streams` see the query."""
        if sink:
            # Validate against the sink now so mismatches fail at startup, not on the first batch.
            sink_df = sink.accepted(rows)
            if not sink.key and isinstance(sink.connector, Files):
                return create_append_writer(
                    sink.connector, rebind_to_session(self._spark, sink_df), checkpoint
                )
        checkpoint_id = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:12]

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Rebind to the job's session so the write uses adaptive query execution, which Spark
            # disables for the streaming query itself.
            write_fn(
                rebind_to_session(self._scope.spark, batch),
                f"{checkpoint_id}-{batch_id}",
            )

        return rebind_to_session(self._spark, rows).writeStream.foreachBatch(
            write_batch
        )


def _show_batch(folder: Folder, preview_rows: int, rows: DataFrame, batch: str) -> None:
    if not folder.has_table(f"batch-{batch}"):
        deliver(rows, folder / f"batch-{batch}", preview_rows, "append")
