"""Helpers to await and gracefully stop streaming queries."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 0.01


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        stop_between_batches(queries)


def stop_between_batches(
    queries: Sequence[StreamingQuery], timeout_seconds: float = 60
) -> None:
    """Stop each query after its current micro-batch completes.

    A batch still running after `timeout_seconds` is interrupted and replayed on restart.
    """
    deadline = time.monotonic() + timeout_seconds
    for query in queries:
        completed_batch_id = _last_batch_id(query)
        while (
            _is_processing_batch(query) and _last_batch_id(query) == completed_batch_id
        ):
            if time.monotonic() > deadline:
                break
            time.sleep(_POLL_SECONDS)
        query.stop()


def _is_processing_batch(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress if query.isActive else None
    return progress["batchId"] if progress else None
