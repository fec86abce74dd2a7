"""Dropping repeats within windows, for exact distinct counts on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_micros

from tocsin.streaming.windows import WINDOW_COLUMNS

# Spark rejects chained aggregations in update mode because updated rows could be double-counted.
# `first_sightings` emits each row only once, so jobs that count its output disable the check.
DISTINCT_COUNT_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
IS_NEW = "_is_new"


def first_sightings(windowed_df: DataFrame, *columns: str, revising: bool) -> DataFrame:
    """Return the distinct combinations of window and `columns`.

    In update mode (`revising`), each combination is emitted in the first micro-batch that
    contains it. In append mode, it is emitted when its window closes.

    State holds one small entry per combination, distributed across partitions and evicted when
    the window closes. Unlike streaming `dropDuplicates`, this deduplicates before the shuffle,
    so a heavily duplicated record does not cause skew.
    """
    if not windowed_df.isStreaming:
        return windowed_df.select(*WINDOW_COLUMNS, *columns).distinct()
    # In streaming, current_timestamp() is the micro-batch timestamp and is stable across replays.
    distinct_df = (
        windowed_df.withColumn("_batch", unix_micros(current_timestamp()))
        .groupBy(*WINDOW_COLUMNS, *columns)
        .agg((F.min("_batch") == F.max("_batch")).alias(IS_NEW))
    )
    return (distinct_df.filter(IS_NEW) if revising else distinct_df).drop(IS_NEW)
