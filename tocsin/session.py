"""Helpers for sharing a Spark application between jobs with isolated settings and temp views."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_OVERRIDE_LOCK = threading.RLock()
_MAX_CONCURRENT_ACTIONS = 8


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return an isolated clone of `spark`, with its views and functions and `settings` applied."""
    with _OVERRIDE_LOCK:
        clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session of this application to `spark`. No data is copied."""
    view_name = f"tocsin_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, e.g. while starting a streaming query, which copies them."""
    with _OVERRIDE_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to `items` concurrently, running its Spark actions in the caller's job group."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
