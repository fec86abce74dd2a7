"""Incremental table maintenance from micro-batches, for cases Spark's state store cannot handle.

Spark replays a batch if it fails before committing its progress, so these updates are
idempotent. Existing rows are looked up by the batch's keys, which keeps the shuffle small for a
small batch regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from tocsin.functions.nulls import all_not_null
from tocsin.operators.ranking import top_per_key
from tocsin.sinks.sink import SinkTable

# String column in incrementally updated tables: the ID of the last batch applied to each row.
LAST_BATCH = "last_batch"


def apply_increments(
    table: SinkTable,
    increments_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    batch_id: str,
) -> DataFrame:
    """Return the rows (keys, `count_col`, `LAST_BATCH`) to upsert to apply increments exactly once.

    `increments_df` must have one row per key, and `batch_id` identifies its micro-batch.
    """
    existing_df = table.lookup(increments_df.select(*keys))
    previous_df = existing_df.select(*keys, col(count_col).alias("_before"), LAST_BATCH)
    return (
        increments_df.join(previous_df, list(keys), "left")
        .filter(~col(LAST_BATCH).eqNullSafe(batch_id))
        .select(
            *keys,
            (col(count_col) + coalesce("_before", lit(0))).alias(count_col),
            lit(batch_id).alias(LAST_BATCH),
        )
    )


def compute_group_deltas(
    table: SinkTable,
    updates_df: DataFrame,
    member_col: str,
    group_col: str,
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the net `change` in each group's size from applying `updates_df` to `table`.

    Both must have one row per member. A member's latest row by `version_cols` determines its group.
    """
    existing_df = table.lookup(updates_df.select(member_col))
    previous_df = existing_df.select(
        member_col, struct(*version_cols).alias("_was"), col(group_col).alias("_left")
    )
    newer_df = updates_df.join(previous_df, member_col, "left").filter(
        col("_was").isNull() | (struct(*version_cols) > col("_was"))
    )
    deltas_df = newer_df.selectExpr(
        f"stack(2, {group_col}, 1, _left, -1) AS ({group_col}, change)"
    )
    return (
        deltas_df.filter(all_not_null(group_col))
        .groupBy(group_col)
        .agg(F.sum("change").alias("change"))
    )


def update_leaderboard(
    leaderboard: SinkTable,
    totals_df: DataFrame,
    period_col: str,
    member_col: str,
    count_col: str,
    top_n: int,
) -> DataFrame:
    """Return the updated `top_n` rows (period, place, member, count) per period in `totals_df`.

    Counts never decrease, so only the existing `leaderboard` and the top rows of the updated
    `totals_df` need to be ranked. Ties are broken by `member_col` in ascending order.
    """
    order_by = [desc(count_col), member_col]
    batch_top_df = top_per_key(totals_df, [period_col], order_by, top_n).select(
        period_col, member_col, count_col
    )
    existing_top_df = leaderboard.lookup(totals_df.select(period_col)).select(
        period_col, member_col, count_col
    )
    candidates_df = (
        existing_top_df.unionByName(batch_top_df)
        .groupBy(period_col, member_col)
        .agg(F.max(count_col).alias(count_col))
    )
    return top_per_key(candidates_df, [period_col], order_by, top_n).select(
        period_col, "place", member_col, count_col
    )
