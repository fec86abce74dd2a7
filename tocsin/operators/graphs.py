"""Root resolution and connected components at any depth, in a logarithmic number of joins.

Each pass is materialized to shared storage to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tocsin.operators.joins import join_skewed
from tocsin.storage import materialize

# Pointer jumping: three jumps along the previous pass's paths quadruple each path's length.
_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow `edges` (`node`, `target`; one row per node) to a target with no outgoing edge.

    Returns each `node` with its `root` and the `hops` to it, both null if it leads to a cycle.
    """
    paths = edges.selectExpr("node", "target", "1L AS hops", "false AS arrived")
    paths, unresolved_count = _materialize_and_count(paths, "NOT arrived")
    while unresolved_count:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_arrived")
        active_paths = paths.filter("NOT arrived")
        for _ in range(_JUMPS_PER_PASS):
            active_paths = active_paths.join(next_paths, "target", "left").selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_arrived, true) AS arrived",
            )
        previous_count = unresolved_count
        paths, unresolved_count = _materialize_and_count(
            paths.filter("arrived").unionByName(active_paths), "NOT arrived"
        )
        # A chain has a node at every distance from its root, so if a pass resolves no nodes,
        # all remaining paths lead to cycles.
        if unresolved_count == previous_count:
            break
    return paths.selectExpr(
        "node", "IF(arrived, target, NULL) AS root", "IF(arrived, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph (`a`, `b`) with the smallest node in its component.

    Returns `node` and `component`, omitting each component's smallest node, which is its own label.

    Each node points to its smallest neighbour, if smaller than itself, and the resulting trees
    are contracted to single nodes. Every two passes at least halve the graph. Adjacency lists
    are never collected, so nodes can have any degree.
    """
    roots_by_level = []
    edges, edge_count = _materialize_and_count(_canonicalize_edges(edges))
    while edge_count:
        parent_edges = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        roots = find_roots(parent_edges).select("node", "root")
        roots_by_level.append(roots)
        edges, edge_count = _materialize_and_count(
            _canonicalize_edges(
                _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
            )
        )

    labels = roots_by_level.pop() if roots_by_level else edges.toDF("node", "root")
    for roots in reversed(roots_by_level):
        labels = materialize(
            _replace_with_roots(roots, "root", labels).unionByName(labels), "components"
        )
    return labels.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, if it has one."""
    joined = join_skewed(df, roots.toDF(column, "_root"), [column], "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the number of rows matching `condition`."""
    materialized = materialize(df, "graph")
    return materialized, materialized.filter(condition).count()
