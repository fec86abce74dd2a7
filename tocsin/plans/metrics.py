"""Parse and validate metric definitions from a spec table."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row

from tocsin.functions.times import HOUR, MINUTE

UNIT_SECONDS = {"minute": MINUTE, "hour": HOUR}


@dataclass(frozen=True)
class Metric:
    """A windowed count of one log field, grouped by `group_fields`.

    `columns` lists the output table's columns: one per distinct group field, followed by the
    window date, the window start and the count.
    """

    spec_id: int
    metric_id: int
    app_ids: tuple[int, ...]
    log_name: str | None
    window_seconds: int
    group_fields: tuple[str, ...]
    counted_field: str
    database: str
    table: str
    columns: tuple[str, ...]

    @property
    def key_fields(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.group_fields))

    @property
    def fingerprint(self) -> int:
        """The hash used as this metric's state key. It changes only if this metric changes."""
        return int.from_bytes(hashlib.sha256(repr(astuple(self)).encode()).digest()[:7])


@dataclass(frozen=True)
class RejectedExecutor:
    """An invalid executor entry in a spec, with the reason it was rejected."""

    spec_id: int
    metric_id: int | None
    reason: str


def read_metrics(specs_df: DataFrame) -> tuple[list[Metric], list[RejectedExecutor]]:
    """Parse the executor entries of enabled specs into valid metrics and rejections.

    Missing table and column names fall back to defaults. Duplicate names get a numeric suffix
    so that metrics cannot overwrite each other.
    """
    executors = (
        specs_df.filter("enabled")
        .selectExpr(
            "spec_id",
            "app_ids",
            "log_name",
            "posexplode(executors) AS (place, executor)",
        )
        .select("spec_id", "app_ids", "log_name", "place", "executor.*")
        .orderBy("spec_id", "place")
        .collect()
    )
    metrics, rejections = [], []
    tables_by_database: dict[str, set[str]] = {}
    for executor in executors:
        reason = "; ".join(_validation_errors(executor))
        if reason:
            rejections.append(RejectedExecutor(executor.spec_id, executor.id, reason))
        else:
            metrics.append(_build_metric(executor, tables_by_database))
    return metrics, rejections


def _validation_errors(executor: Row) -> Iterator[str]:
    unit, length = executor.cycle_type or (None, None)
    if executor.type != "count":
        yield f"type {executor.type!r} is not 'count'"
    if unit not in UNIT_SECONDS:
        yield f"unit {unit!r} is neither 'minute' nor 'hour'"
    if length is None or length <= 0:
        yield f"a window cannot last {length} units"
    for name in ("id", "group_field", "calculate_field"):
        if executor[name] is None:
            yield f"{name} is missing"
    if None in (executor.group_field or ()):
        yield "a group field has no name"


def _build_metric(executor: Row, tables_by_database: dict[str, set[str]]) -> Metric:
    _, database, table = executor.store or (None, None, None)
    database = _sanitize_identifier(database or "metrics")
    table = _sanitize_identifier(table or f"metric_{executor.id}")
    used_names: set[str] = set()
    result_columns = [
        _make_unique_name(executor.mdate_field_name or "mdate", used_names),
        _make_unique_name(executor.mtime_field_name or "mtime", used_names),
        _make_unique_name(executor.result_field_name or "cnt", used_names),
    ]
    keys = [
        _make_unique_name(name, used_names)
        for name in dict.fromkeys(executor.group_field)
    ]
    return Metric(
        spec_id=executor.spec_id,
        metric_id=executor.id,
        app_ids=tuple(sorted(set(executor.app_ids or ()) - {None})),
        log_name=executor.log_name,
        window_seconds=UNIT_SECONDS[executor.cycle_type.unit] * executor.cycle_type.n,
        group_fields=tuple(executor.group_field),
        counted_field=executor.calculate_field,
        database=database,
        table=_make_unique_name(table, tables_by_database.setdefault(database, set())),
        columns=(*keys, *result_columns),
    )


def _sanitize_identifier(name: str) -> str:
    """Normalize a name for safe use as both a catalog identifier and a directory name."""
    return re.sub(r"\W", "_", name, flags=re.ASCII).lower()


def _make_unique_name(base_name: str, used_names: set[str]) -> str:
    name, suffix = base_name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.lower())
    return name
