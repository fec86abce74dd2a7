"""Mergeable quantile sketches, stored as tables of counts per logarithmic bucket.

Follows the design of DDSketch (Masson, Rim and Lee, VLDB 2019). Merging sums the counts, so a sketch
is independent of how its input was partitioned. Its size depends on the range of the values rather
than the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, when, zeroifnull

RELATIVE_ERROR = 0.01
_BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of the non-negative `value_col` for each key, as a `count` per `bucket`.

    Nulls are ignored. Zeros go in the null bucket, which sorts first.
    """
    bucket = F.round(log(value_col) / _BUCKET_WIDTH).cast("int").alias("bucket")
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each key's value `count` and named quantiles, accurate to `RELATIVE_ERROR`."""
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(key_window)
    bucket_value = zeroifnull(exp(col("bucket") * _BUCKET_WIDTH))
    estimates = (
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    cdf = merge(sketches, keys).withColumn("reached", cumulative_fraction)
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
