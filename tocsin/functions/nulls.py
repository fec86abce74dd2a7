"""Predicates for filtering out rows with nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tocsin.functions.sqltext import quoted


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this pushes down to the file scan."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )
