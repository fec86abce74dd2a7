"""Helpers for safely using identifiers, literals and DataFrames in SQL strings."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

_STRING_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
)


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape `text` as a SQL string literal, preventing Spark's `${variable}` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def select_from(df: DataFrame, build_query: Callable[[str], str]) -> DataFrame:
    """Register `df` as a temporary view and run the SQL returned by `build_query(view_name)`."""
    spark = df.sparkSession
    view_name = f"tocsin_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return spark.sql(build_query(view_name))
    finally:
        spark.catalog.dropTempView(view_name)


def extract_table_names(spark: SparkSession, sql: str) -> set[tuple[str, ...]]:
    """Return the tables Spark's parser finds in `sql`, as tuples of lowercase identifier parts."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql).toString()
    names = re.findall(r"'UnresolvedRelation \[(.*?)\]", plan)
    return {tuple(name.lower().split(", ")) for name in names}


def replace_table_name(sql: str, parts: Sequence[str], name: str) -> str:
    """Replace a qualified table name in `sql` with `name`, skipping strings and comments."""
    table_pattern = r"\s*\.\s*".join(rf"`?{re.escape(part)}\b`?" for part in parts)
    pattern = rf"(?is)({_STRING_OR_COMMENT_PATTERN})|(?<![\w.`]){table_pattern}"
    return re.sub(pattern, lambda match: match[1] or quoted(name), sql)
