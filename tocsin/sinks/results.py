"""Saving and previewing query results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NullType, StringType

from tocsin.sources.schemas import map_leaf_types

PREVIEW_ROWS = 20


def deliver(
    df: DataFrame, path: str, preview_rows: int, mode: str = "errorifexists"
) -> None:
    """Write `df` to `path` as Parquet, then print a preview, the row count and the path.

    Parquet supports neither duplicate column names nor NullType, so duplicate names are suffixed
    with their column index and NullType is cast to string.
    """
    names = enumerate(df.columns)
    lowered = [name.lower() for name in df.columns]
    out_df = df.toDF(
        *(f"{name}_{i}" if lowered[i] in lowered[:i] else name for i, name in names)
    )
    schema = map_leaf_types(
        out_df.schema, lambda t: StringType() if t == NullType() else t
    )
    out_df.to(schema).write.parquet(path, mode)
    saved_df = df.sparkSession.read.schema(schema).parquet(path)
    saved_df.show(preview_rows, truncate=False)
    print(f"All {saved_df.count()} rows are in {path}")
