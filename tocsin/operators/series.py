"""Aggregation of logs into time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import window_start


def count_per_window(
    records: DataFrame,
    keys: Sequence[str],
    seconds: int,
    count_col: str,
    time_col: str = "mtime",
) -> DataFrame:
    """Count records by `keys` and `window_start`, skipping those with a null key or `time_col`.

    The length of a key's series depends on its time span rather than its record count, so window
    functions are safe to run on the result even for hot keys.
    """
    return (
        records.filter(all_not_null(*keys, time_col))
        .groupBy(*keys, window_start(time_col, seconds).alias("window_start"))
        .agg(count("*").alias(count_col))
    )
