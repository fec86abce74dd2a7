"""Subtotals using grouping sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, grouping_id, lit


def aggregate_grouping_sets(
    df: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    summed: Sequence[str],
    further: Sequence[Column] = (),
) -> DataFrame:
    """Sum the `summed` columns and compute any `further` aggregates for each grouping set.

    `left_out` is the grouping ID: a bitmask of the dimensions omitted from a row's grouping set,
    with the first dimension as the most significant bit. It distinguishes subtotals from nulls in
    the data. Each input row is replicated per grouping set, so pre-aggregate the input.

    The empty grouping set yields a row even for empty input, as in standard SQL but unlike Spark.
    """
    placeholder_row = df.sparkSession.sql("SELECT true AS _blank")
    return (
        df.unionByName(placeholder_row, allowMissingColumns=True)
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            grouping_id().cast("int").alias("left_out"),
            count_if(col("_blank").isNull()).alias("_rows"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in summed),
            *further,
        )
        .filter(f"_rows > 0 OR left_out = {2 ** len(dimensions) - 1}")
        .drop("_rows")
    )
