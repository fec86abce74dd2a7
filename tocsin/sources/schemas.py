"""Helpers for parsing, transforming and rendering schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from tocsin.functions.sqltext import quoted


def map_leaf_types(
    dtype: DataType, transform: Callable[[DataType], DataType]
) -> DataType:
    """Recursively apply `transform` to every scalar type in `dtype`, except map keys."""
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(f.name, map_leaf_types(f.dataType, transform), f.nullable)
                for f in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(map_leaf_types(dtype.elementType, transform))
    if isinstance(dtype, MapType):
        return MapType(dtype.keyType, map_leaf_types(dtype.valueType, transform))
    return transform(dtype)


@lru_cache(maxsize=256)
def parse_columns(ddl: str) -> StructType:
    """Parse a DDL column list. CHAR and VARCHAR become STRING to avoid truncation or padding."""
    return map_leaf_types(
        StructType.fromDDL(ddl),
        lambda leaf: StringType() if isinstance(leaf, CharType | VarcharType) else leaf,
    )


def type_sql(dtype: DataType) -> str:
    """Render `dtype` as a SQL type, with all nested fields nullable."""
    if isinstance(dtype, StructType):
        return f"STRUCT<{columns_sql(dtype)}>"
    if isinstance(dtype, ArrayType):
        return f"ARRAY<{type_sql(dtype.elementType)}>"
    if isinstance(dtype, MapType):
        return f"MAP<{type_sql(dtype.keyType)}, {type_sql(dtype.valueType)}>"
    return dtype.simpleString()


def columns_sql(schema: StructType) -> str:
    """Render `schema` as a DDL column list, with all fields nullable."""
    return ", ".join(
        f"{quoted(column.name)} {type_sql(column.dataType)}" for column in schema
    )
