"""Joins with size-checked broadcasting and skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, BinaryType, IntegralType, StringType

from tocsin.functions.sqltext import quoted

BROADCAST_LIMIT_SETTING = "spark.tocsin.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
STREAM_SALTS_SETTING = "spark.tocsin.streamSalts"
DEFAULT_STREAM_SALTS = 16


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether a table of `size` bytes is within the broadcast limit."""
    return size <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def get_stream_salt_count(spark: SparkSession) -> int:
    """Return the number of salts used to split a stream's hot keys in a shuffled lookup join.

    Each salt adds one copy of the lookup table to the shuffle.
    """
    salt_count = int(spark.conf.get(STREAM_SALTS_SETTING, str(DEFAULT_STREAM_SALTS)))
    if salt_count < 1:
        raise ValueError(f"{STREAM_SALTS_SETTING} is at least 1, not {salt_count}")
    return salt_count


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a lookup table on `keys` and an optional `condition`.

    The lookup table is broadcast if its `size` in bytes, estimated when omitted, is within the
    limit. Otherwise both sides are shuffled, and hot keys in `df` are split across tasks.
    """
    if size is None:
        size = lookup.agg(estimate_size_bytes(lookup)).first()[0]
    if fits_broadcast(df.sparkSession, size):
        return _join(df, broadcast(lookup), keys, how, condition)
    if not df.isStreaming:
        return join_skewed(df, lookup.hint("merge"), keys, how, condition)
    # Stateful streams run without adaptive query execution, so salt the join key manually.
    salt_count = get_stream_salt_count(df.sparkSession)
    salted = df.withColumn("_salt", spark_partition_id() % salt_count)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(salt_count - 1)))
    )
    return _join(
        salted, replicated_lookup.hint("merge"), [*keys, "_salt"], how, condition
    ).drop("_salt")


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join two large tables so that adaptive query execution can split hot keys in `left`.

    Spark splits a skewed partition only if the join does not share a shuffle with an upstream or
    downstream aggregation. Adding the keys' hash as a join key forces dedicated shuffles.
    """
    key_hash = F.hash(*keys)
    left = left.withColumn("_digest", key_hash)
    right = right.withColumn("_digest", key_hash)
    return _join(left, right, ["_digest", *keys], how, condition).drop("_digest")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys`, without shuffling `df` if `keys` can be broadcast.

    The min/max of each integer column in `keys` is pushed down to the scan for file skipping.
    """
    keys = keys.distinct()
    integer_cols = [
        quoted(field.name)
        for field in keys.schema
        if isinstance(field.dataType, IntegralType)
    ]
    bounds = (array(F.min(name), F.max(name)) for name in integer_cols)
    size, *ranges = keys.agg(estimate_size_bytes(keys), *bounds).first()
    for name, (min_value, max_value) in zip(integer_cols, ranges, strict=True):
        df = df.filter(col(name).between(min_value, max_value))
    return join_lookup(df, keys, keys.columns, "semi", size=size)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join two DataFrames, keeping only the left side's copy of the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            f"{quoted(key)} = {quoted(alias)}" for key, alias in right_aliases.items()
        )
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
