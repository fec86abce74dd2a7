"""Plan validation for streaming queries that Spark accepts but that would not work as intended."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tocsin.streaming.distinct import IS_NEW
from tocsin.streaming.windows import WATERMARK_DELAY_KEY

# Monotonicity: the directions in which a value can change as rows are added, with false < true.
_UP, _DOWN, _EITHER = {1}, {-1}, {1, -1}
_AGGREGATE_DIRECTIONS = {
    **dict.fromkeys(
        ["count", "count_if", "max", "bool_or", "collect_list", "collect_set"], _UP
    ),
    **dict.fromkeys(["min", "bool_and"], _DOWN),
}
# Whether an expression increases (1) or decreases (-1) as each operand increases.
_OPERAND_SIGNS = {
    **dict.fromkeys(["Alias", "Cast", "Size"], (1,)),
    **dict.fromkeys(["Add", "And", "Or"], (1, 1)),
    **dict.fromkeys(["GreaterThan", "GreaterThanOrEqual", "Subtract"], (1, -1)),
    **dict.fromkeys(["LessThan", "LessThanOrEqual"], (-1, 1)),
    "Not": (-1,),
}

_log = logging.getLogger(__name__)


def check_filters_are_monotonic(df: DataFrame, name: str) -> None:
    """Reject filters on running aggregates that turn false as rows arrive. Warn if inconclusive.

    Streams do not emit retractions, so a keyed table would retain the stale row.
    """
    directions_by_id: dict[int, set[int]] = {}
    for node in _streaming_nodes(df._jdf.queryExecution().analyzed()):
        node_type = node.nodeName()
        if node_type == "Aggregate" or node_type == "Project" and directions_by_id:
            exprs = (
                node.aggregateExpressions()
                if node_type == "Aggregate"
                else node.projectList()
            )
            tracked_exprs = (
                expr for expr in _seq_to_list(exprs) if expr.name() != IS_NEW
            )
            directions_by_id |= {
                expr.exprId().id(): _infer_monotonicity(expr, directions_by_id)
                for expr in tracked_exprs
            }
        elif node_type == "Filter" and directions_by_id:
            directions = _infer_monotonicity(node.condition(), directions_by_id)
            message = (
                f"{name} would keep rows that stop meeting {node.condition().sql()}; use the"
                " sink's remove_when instead, or turn early_results off"
            )
            if directions == _DOWN:
                raise ValueError(message)
            if directions == _EITHER:
                _log.warning("%s", message)


def check_state_is_bounded(df: DataFrame, name: str) -> None:
    """Reject a query if a stateful operator has no watermark to evict its state."""
    for node in _streaming_nodes(df._jdf.queryExecution().analyzed()):
        match node.nodeName():
            case "Aggregate":
                keys = node.groupingExpressions()
            case "Deduplicate":
                keys = node.keys()
            case "Distinct":
                keys = node.output()
            case "Join" if node.left().isStreaming() and node.right().isStreaming():
                keys = node.condition().toList()
            case _:
                continue
        columns = [
            column
            for key in _seq_to_list(keys)
            for column in _seq_to_list(key.references().toSeq())
        ]
        if not any(
            column.metadata().contains(WATERMARK_DELAY_KEY) for column in columns
        ):
            raise ValueError(
                f"idle_seconds cannot bound the {node.nodeName()} in {name}; use a RunningTotals"
                " step, or windows of event time"
            )


def _seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _streaming_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield the streaming nodes of a logical plan in post-order (children first)."""
    if plan.isStreaming():
        for child in _seq_to_list(plan.children()):
            yield from _streaming_nodes(child)
        yield plan


def _infer_monotonicity(
    expr: JavaObject, directions_by_id: dict[int, set[int]]
) -> set[int]:
    node_type = expr.nodeName()
    if node_type == "AttributeReference":
        return directions_by_id.get(expr.exprId().id(), set())
    if node_type == "AggregateExpression":
        return _AGGREGATE_DIRECTIONS.get(expr.aggregateFunction().prettyName(), _EITHER)
    operand_directions = [
        _infer_monotonicity(child, directions_by_id)
        for child in _seq_to_list(expr.children())
    ]
    if node_type not in _OPERAND_SIGNS:
        return _EITHER if any(operand_directions) else set()
    signed_operands = zip(_OPERAND_SIGNS[node_type], operand_directions, strict=True)
    return {
        sign * direction
        for sign, directions in signed_operands
        for direction in directions
    }
