"""Detection of archived records that a per-record watermark would have dropped as late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, struct

from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import window_start
from tocsin.operators.sequences import max_before, apply_window_functions


def with_watermark(records: DataFrame, arrival: str, time: str) -> DataFrame:
    """Deduplicate records, drop those with a null `time`, and add the `watermark` at arrival.

    The watermark is the maximum event time of all preceding records in `arrival` order.
    """
    watermarked = apply_window_functions(
        records.filter(all_not_null(time)), [], [arrival], watermark=max_before(time)
    )
    return watermarked.withColumn("watermark", col("watermark").cast("long"))


def with_watermark_sender(
    records: DataFrame, arrival: str, time: str, sender: str
) -> DataFrame:
    """Like `with_watermark`, but also add `pacemaker`: the `sender` that first set that watermark."""
    watermark_candidate = struct(time, bitwise_not(arrival).alias("earliness"), sender)
    candidates = records.filter(all_not_null(time)).withColumn(
        "_claim", watermark_candidate
    )
    return apply_window_functions(
        candidates, [], [arrival], lead=max_before("_claim")
    ).select(
        *records.columns,
        col("lead")[time].cast("long").alias("watermark"),
        col("lead")[sender].alias("pacemaker"),
    )


def seconds_late(time: str, window_seconds: Column | int) -> Column:
    """Return seconds since the record's window closed: negative if open, null for the first record."""
    return col("watermark") - (window_start(time, window_seconds) + window_seconds)
