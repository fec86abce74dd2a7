"""Top-N selection per key and pagination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

Order = Sequence[Column | str]


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based rank in `rank_col`.

    Spark applies the limit in each task before the shuffle, so even hot keys shuffle few rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire first row in `order`."""
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def page(rows: DataFrame, order: Order, number: int, size: int) -> DataFrame:
    """Return page `number` (1-based) of the global ranking, with the rank prepended as `place`.

    This avoids a full sort: each task keeps only its top `number * size` rows, and only that
    many are ranked overall.
    """
    top_rows = rows.orderBy(*order).limit(number * size)
    ranked = top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )
    return ranked.filter(col("place") > (number - 1) * size)
