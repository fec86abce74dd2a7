"""Helpers to pass input columns through an operator without clashing with its working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tocsin.llm.text import null_to_empty
from tocsin.operators.joins import join_lookup


def pack_columns(rows: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Pack all columns of `rows` into a `row` struct and add `working_cols` alongside it."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unpack_columns(
    rows: DataFrame, /, *keep_cols: str, **result_cols: Column
) -> DataFrame:
    """Unpack the `row` struct created by `pack_columns`.

    The working columns in `keep_cols` and the `result_cols` are added to the output, replacing
    any columns with the same name.
    """
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in field_names}
    columns |= {name.lower(): col(name) for name in keep_cols}
    columns |= {
        name.lower(): column.alias(name) for name, column in result_cols.items()
    }
    return rows.select(*columns.values())


def document_key() -> Column:
    """Return a null-safe join key that distinguishes documents with null or duplicate ids."""
    return struct("doc_id", xxhash64(null_to_empty("text")).alias("text_hash"))


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Return the `rows` whose `key` is ("semi") or is not ("anti") in the single-column `keys`."""
    return unpack_columns(
        join_lookup(pack_columns(rows, key=key), keys.toDF("key"), ["key"], how)
    )
