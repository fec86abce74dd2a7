"""Check that approximate queries match the exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import query_duckdb, collect_row_counts, write_tables
from tocsin.queries.errors.services import approx_distinct_alarm_keys
from tocsin.queries.players.accounts import approx_weekly_devices
from tocsin.queries.quality.timing import approx_delay_quantiles

LOCAL_DATE_SQL = "timezone('Asia/Shanghai', to_timestamp(mtime))::DATE"


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write tables whose per-group cardinality is too high for the sketches to be exact."""
    errors = [
        (
            n,
            n * 7919 % 100_003 * 1500,
            None,
            1,
            "api",
            f"s{n % 70_001}",
            1,
            "ip",
            None,
            None,
            9,
        )
        for n in range(100_000)
    ]
    role_creations = [
        {"upf": 1, "device_id": f"d{n % 50_021}", "mtime": n * 8}
        for n in range(100_000)
    ]
    tables = {"error_history": errors, "role_creations": role_creations}
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def index_by_key(row_counts, key_length: int) -> dict:
    assert set(row_counts.values()) <= {1}
    return {row[:key_length]: row[key_length:] for row in row_counts}


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 2 + 0.05 * exact


def test_approx_distinct_alarm_keys_within_tolerance(spark, tables):
    exact_sql = f"""
        SELECT child_app, {LOCAL_DATE_SQL}::VARCHAR, count(*),
               count(DISTINCT (related_app_id, summary, level, ip))
        FROM error_history
        WHERE COLUMNS(['related_app_id', 'child_app', 'summary', 'level', 'ip', 'mtime'])
              IS NOT NULL
        GROUP BY ALL"""
    expected = index_by_key(collect_row_counts(query_duckdb(tables, exact_sql)), 2)
    actual = index_by_key(
        collect_row_counts(approx_distinct_alarm_keys(spark, tables)), 2
    )
    assert actual.keys() == expected.keys()
    for group, (error_count, key_count) in actual.items():
        assert (
            error_count == expected[group][0]
            and key_count >= 1
            and close(key_count, expected[group][1])
        )


def test_approx_weekly_devices_within_tolerance(spark, tables):
    exact_sql = f"""
        WITH seen AS (
            SELECT DISTINCT upf, device_id, {LOCAL_DATE_SQL} AS day FROM role_creations
            WHERE trim(device_id, '0-') <> '')
        SELECT upf, d.day::VARCHAR, count(*) FILTER (seen.day = d.day), count(DISTINCT device_id)
        FROM (SELECT DISTINCT upf, day FROM seen) d JOIN seen USING (upf)
        WHERE seen.day BETWEEN d.day - 6 AND d.day
        GROUP BY ALL"""
    expected = index_by_key(collect_row_counts(query_duckdb(tables, exact_sql)), 2)
    actual = index_by_key(collect_row_counts(approx_weekly_devices(spark, tables)), 2)
    assert actual.keys() == expected.keys()
    assert all(all(map(close, actual[group], expected[group])) for group in actual)


def test_approx_delay_quantiles_within_rank_tolerance(spark, tables):
    exact_sql = """
        SELECT child_app, list_sort(list(epoch_us(received_at) // 1000 - mtime::BIGINT * 1000))
        FROM error_history WHERE mtime IS NOT NULL GROUP BY ALL"""
    delays_by_service = dict(zip(*query_duckdb(tables, exact_sql).to_pydict().values()))
    actual = index_by_key(collect_row_counts(approx_delay_quantiles(spark, tables)), 1)
    assert {service for (service,) in actual} == delays_by_service.keys()
    for (service,), (count, *quantiles, max_delay) in actual.items():
        delays = delays_by_service[service]
        assert (count, max_delay, quantiles) == (
            len(delays),
            delays[-1],
            sorted(quantiles),
        )
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
