"""Independent DuckDB reference SQL that defines each query's expected result.

Each SQL file is named after its query and stored next to the query's module. It may reference the
shared SQL files in this directory, such as `error_log`, as tables; they are included as CTEs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def expected_sql(query: Callable) -> str | None:
    """Return DuckDB reference SQL over the stored tables, or None if `query` has no SQL version."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _load_sql_with_ctes(path) if path.exists() else None


def _load_sql_with_ctes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    tokens = set(re.findall(r"\w+", sql)) - {path.stem}
    cte_paths = [
        cte_path
        for cte_path in sorted(_SQL_DIR.glob("*.sql"))
        if cte_path.stem in tokens
    ]
    if not cte_paths:
        return sql
    ctes = ",\n".join(
        f"{cte_path.stem} AS (\n{_load_sql_with_ctes(cte_path)})"
        for cte_path in cte_paths
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
