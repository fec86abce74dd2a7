"""Exact heavy-hitter detection for high-cardinality columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tocsin.functions.nulls import all_not_null

_NUM_BUCKETS = 8_192


def find_frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return values found in at least 1/`one_in` of the non-null rows, with `count` and `total`.

    Counts are exact, but most rare values are never shuffled. The first pass counts rows in a
    fixed number of hash buckets. A frequent value must fall in a frequent bucket, of which there
    are at most `one_in`, so only the values in those buckets are counted individually.
    """
    values = df.select(column).filter(all_not_null(column))
    bucket = pmod(xxhash64(column), lit(_NUM_BUCKETS))
    bucket_counts = values.groupBy(bucket.alias("bucket")).count()
    total, top_buckets = bucket_counts.agg(
        coalesce(F.sum("count"), lit(0)),
        F.slice(
            sort_array(collect_list(struct("count", "bucket")), asc=False), 1, one_in
        ),
    ).first()
    candidate_buckets = [
        bucket_id for count, bucket_id in top_buckets if count * one_in >= total
    ]
    return (
        values.filter(bucket.isin(candidate_buckets))
        .groupBy(column)
        .count()
        .filter(col("count") * one_in >= total)
        .withColumn("total", lit(total).cast("long"))
    )
