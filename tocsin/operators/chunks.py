"""Range partitioning of rows into chunks of similar size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from tocsin.functions.sqltext import quoted
from tocsin.sources.schemas import type_sql

# Cap the chunk count to keep the sample, the boundaries and any per-chunk state small.
MAX_CHUNKS = 50_000
ROWS_PER_CHUNK = 2_000_000
_CHUNKS_PER_TASK = 16
_SAMPLES_PER_CHUNK = 16


class ChunkBoundaries:
    """Range boundaries over a set of non-null sort columns.

    Boundaries are sampled, so they follow the data distribution: a key with a third of the rows
    spans a third of the chunks. They affect only load balancing, never the results.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        rows_per_chunk: int = ROWS_PER_CHUNK,
    ) -> None:
        self._spark = rows.sparkSession
        sort_keys = rows.select(*order)
        self._order = sort_keys.schema
        row_count = sort_keys.count()
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        target_chunks = min(
            max(row_count // rows_per_chunk, _CHUNKS_PER_TASK * num_partitions),
            MAX_CHUNKS,
        )
        sample = sort_keys.sample(
            min(1.0, target_chunks * _SAMPLES_PER_CHUNK / max(row_count, 1)), seed=1
        )
        boundaries = F.filter(
            sort_array(collect_list(struct(*order))),
            lambda _, index: (index + 1) % _SAMPLES_PER_CHUNK == 0,
        )
        boundaries_json, self._count = sample.agg(
            to_json(boundaries), size(boundaries)
        ).first()
        self._cuts = from_json(lit(boundaries_json), ArrayType(self._order))

    def numbered(
        self, rows: DataFrame, output_col: str, sort_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Add each row's chunk ID: the number of boundaries at or before its sort key.

        Supports batch and streaming input. `sort_cols` defaults to the columns the boundaries
        were built from. The binary search is unrolled into one projection per step so that Spark
        can compile it.
        """
        column_pairs = zip(sort_cols or self._order.names, self._order, strict=True)
        fields_sql = ", ".join(
            f"CAST({quoted(column)} AS {type_sql(field.dataType)}) AS {quoted(field.name)}"
            for column, field in column_pairs
        )
        rows = rows.withColumns(
            {
                "_cuts": self._cuts,
                "_position": expr(f"struct({fields_sql})"),
                output_col: lit(0),
            }
        )
        for step in (2**bit for bit in reversed(range(self._count.bit_length()))):
            reached_boundary = f"get(_cuts, {output_col} + {step - 1}) <= _position"
            rows = rows.withColumn(
                output_col, expr(f"{output_col} + IF({reached_boundary}, {step}, 0)")
            )
        return rows.drop("_cuts", "_position")

    def cuts(self) -> DataFrame:
        """Return the chunk boundaries, one per row."""
        return self._spark.range(1, numPartitions=1).select(inline(self._cuts))
