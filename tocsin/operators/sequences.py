"""Window functions and run detection (gaps and islands) for partitions too large for one task.

A regular window shuffles all rows for a key to one task, or the entire table if there is no key.
These operators split the sort order into chunks, process each chunk independently, and carry a
few values per chunk across the boundaries to keep the results exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tocsin.operators.chunks import ChunkBoundaries


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed for chunk-by-chunk evaluation.

    Attributes:
        within: computes the chunk-local value, given a window over the chunk's rows.
        summary: aggregates a chunk into the state other chunks need, given the row sort key.
        carried: computes the carry-over from other chunks, given the summaries and their window.
        combined: merges the results of `within` and `carried` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def row_number() -> ChunkedWindowFunction:
    """Compute the 1-based row number within each key."""
    return ChunkedWindowFunction(
        within=lambda window: F.row_number().over(window),
        summary=lambda _: count("*"),
        carried=lambda counts, window: F.sum(counts).over(_before(window)),
        combined=lambda local_number, offset: local_number + coalesce(offset, lit(0)),
    )


def max_before(column: str) -> ChunkedWindowFunction:
    """Compute the maximum of `column` over all preceding rows; null for the first row."""
    return ChunkedWindowFunction(
        within=lambda window: F.max(column).over(_before(window)),
        summary=lambda _: F.max(column),
        carried=lambda chunk_max, window: F.max(chunk_max).over(_before(window)),
        combined=greatest,
    )


def lag(*columns: str) -> ChunkedWindowFunction:
    """Get the previous row's `columns` as a struct; null for the first row."""
    return ChunkedWindowFunction(
        within=lambda window: F.lag(struct(*columns)).over(window),
        summary=lambda sort_key: max_by(struct(*columns), sort_key),
        carried=lambda last_rows, window: F.lag(last_rows).over(window),
        combined=coalesce,
    )


def lead(*columns: str) -> ChunkedWindowFunction:
    """Get the next row's `columns` as a struct; null for the last row."""
    return ChunkedWindowFunction(
        within=lambda window: F.lead(struct(*columns)).over(window),
        summary=lambda sort_key: min_by(struct(*columns), sort_key),
        carried=lambda first_rows, window: F.lead(first_rows).over(window),
        combined=coalesce,
    )


def _assign_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, ChunkBoundaries]:
    boundaries = ChunkBoundaries(df, [*keys, *order])
    return boundaries.numbered(df.distinct(), "_chunk"), boundaries


def apply_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: ChunkedWindowFunction,
) -> DataFrame:
    """Deduplicate `df` and add a column per function, partitioned by `keys` and sorted by `order`.

    `keys` may be empty. The `keys` and `order` columns must be non-null and together uniquely
    identify a row.
    """
    chunked, boundaries = _assign_chunks(df, keys, order)
    chunk_keys = [*keys, "_chunk"]

    # Only keys that appear in a boundary can span chunks, so there are at most two summaries per
    # boundary: few enough to sort in one task and broadcast.
    spanning_rows = (
        chunked.join(broadcast(boundaries.cuts()), list(keys), "semi")
        if keys
        else chunked
    )
    summaries = spanning_rows.groupBy(*chunk_keys).agg(
        *(f.summary(struct(*order)).alias(name) for name, f in functions.items())
    )
    cross_chunk_window = Window.partitionBy(*keys).orderBy("_chunk")
    carry_over = summaries.select(
        *chunk_keys,
        *(
            f.carried(col(name), cross_chunk_window).alias(f"_{name}")
            for name, f in functions.items()
        ),
    )

    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    local_results = chunked.withColumns(
        {name: f.within(chunk_window) for name, f in functions.items()}
    )
    return local_results.join(broadcast(carry_over), chunk_keys, "left").select(
        *df.columns,
        *(
            f.combined(col(name), col(f"_{name}")).alias(name)
            for name, f in functions.items()
        ),
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_same_run: Callable[[Column, Column], Column],
    run_filter: Column,
) -> DataFrame:
    """Group each key's distinct rows into runs in `order` and return those matching `run_filter`.

    `is_same_run(previous, current)` takes two adjacent rows as structs and returns whether they
    belong to the same run. Each run has its keys, its `first` and `last` rows as structs, and its
    `length`; `run_filter` is a predicate on these columns.
    """
    chunked, _ = _assign_chunks(df, keys, order)
    chunk_keys = [*keys, "_chunk"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    row_struct = struct(*(name for name in df.columns if name not in keys))
    with_neighbours = chunked.select(
        *chunk_keys,
        *order,
        row_struct.alias("last"),
        F.lag(row_struct).over(chunk_window).alias("_before"),
        F.lead(row_struct).over(chunk_window).alias("_after"),
        F.row_number().over(chunk_window).alias("_number"),
    )

    def is_run_boundary(earlier: Column, later: Column) -> Column:
        return earlier.isNull() | later.isNull() | ~is_same_run(earlier, later)

    run_start = when(
        is_run_boundary(col("_before"), col("last")), struct("last", "_number")
    )
    local_runs = (
        with_neighbours.withColumn(
            "_opening",
            last(run_start, ignorenulls=True).over(_cumulative_window(chunk_window)),
        )
        .filter(is_run_boundary(col("last"), col("_after")))
        .select(
            *chunk_keys,
            col("_opening.last").alias("first"),
            "last",
            "_number",
            expr("_number - _opening._number + 1 AS length"),
            expr("_opening._number = 1 AS _leading"),
            expr("_opening._number = 1 OR _after IS NULL AS _at_edge"),
        )
        .filter(col("_at_edge") | run_filter)
    )

    # Interior runs are complete and stay partitioned by chunk. Runs at a chunk's edges (at most
    # two) are grouped by key and merged where they continue across a chunk boundary.
    merge_keys = [*keys, "_home"]
    merge_window = Window.partitionBy(*merge_keys).orderBy("_chunk", "_number")
    is_new_run = ~col("_leading") | is_run_boundary(
        F.lag("last").over(merge_window), col("first")
    )
    sort_key = struct("_chunk", "_number")
    return (
        local_runs.withColumn("_home", when(~col("_at_edge"), col("_chunk")))
        .withColumn("_is_new", is_new_run)
        .withColumn("_run", count_if("_is_new").over(_cumulative_window(merge_window)))
        .groupBy(*merge_keys, "_run")
        .agg(
            min_by("first", sort_key).alias("first"),
            max_by("last", sort_key).alias("last"),
            F.sum("length").alias("length"),
        )
        .filter(run_filter)
        .drop("_home", "_run")
    )
