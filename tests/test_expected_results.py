"""Check every query that has reference SQL against DuckDB's result for that SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import tocsin.queries
from tests.support import query_duckdb, collect_row_counts
from tocsin.queries.expected import expected_sql


def _discover_queries() -> Iterator[Callable]:
    for module_info in pkgutil.walk_packages(
        tocsin.queries.__path__, "tocsin.queries."
    ):
        for _, member in inspect.getmembers(importlib.import_module(module_info.name)):
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if is_module_function and expected_sql(member):
                yield member


@pytest.fixture(scope="module")
def results(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, which is faster and also verifies job isolation."""
    data_dirs = {
        "sample_dir": sample_dir,
        "awkward_dir": awkward_dir,
        "empty_dir": empty_dir,
    }
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [(params["query"], params["tables"]) for params in selected_params]

    def run_query(query: Callable, dataset_name: str):
        return query(spark, data_dirs[dataset_name]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", list(_discover_queries()), ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = query_duckdb(request.getfixturevalue(tables), expected_sql(query))
    actual = results[query, tables].result()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert collect_row_counts(actual) == collect_row_counts(expected)
    assert actual.num_rows or tables == "empty_dir"
