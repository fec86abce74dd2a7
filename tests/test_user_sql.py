"""Tests for user SQL over declared tables: ad hoc queries, streaming queries and example jobs."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import query_duckdb, assert_rows, collect_row_counts
from tocsin import Database, Insert, Job, Settings, Show, Sink, Workspace, logs, select

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"

# Queries that are valid in both Spark SQL and DuckDB.
STANDARD_SQL = {
    "conditions": """
        SELECT msg_id, CASE WHEN auto = 1 THEN 'machine' ELSE 'staff' END FROM ban_history
        WHERE category BETWEEN 2 AND 4 AND upf IN (1, 2) AND (ip LIKE '24%' OR ip IS NULL)""",
    "outer join": """
        SELECT b.msg_id, c.msg_id FROM ban_history b FULL JOIN role_creations c USING (role_id)""",
    "subqueries": """
        SELECT msg_id FROM role_creations c
        WHERE account_name IN (SELECT account_name FROM ban_history)
          AND NOT EXISTS (SELECT 1 FROM ban_history b WHERE b.role_id = c.role_id)""",
    "range join": """
        SELECT rule_id, count(*) FROM alarm_rules JOIN error_history USING (related_app_id)
        WHERE level BETWEEN min_level AND max_level GROUP BY rule_id""",
    "grouping sets": """
        SELECT upf, category, count(DISTINCT role_id), avg(auto), min(mtime) FROM ban_history
        GROUP BY GROUPING SETS ((upf), (category), ()) HAVING count(*) > 5""",
    "window functions": """
        SELECT msg_id, dense_rank() OVER bans, lag(msg_id) OVER bans, count(*) OVER bans
        FROM ban_history WINDOW bans AS (PARTITION BY role_id ORDER BY msg_id)""",
    "paging": "SELECT msg_id FROM ban_history ORDER BY msg_id DESC LIMIT 5 OFFSET 10",
    "set operations": """
        (SELECT ip FROM ban_history INTERSECT SELECT ip FROM role_creations)
        UNION ALL (SELECT ip FROM error_history EXCEPT SELECT ip FROM ban_history)""",
    "scalar functions": r"""
        SELECT upper(trim(child_app)) || substring(summary, 2, 4), mtime % 7,
               regexp_extract(summary, '<(.*)>', 1), replace(ip, '.', '-')
        FROM error_history""",
}

# Expected rows assume errors from host "a" at 10, 70 and 200 seconds and host "b" at 20 and 900.
STREAMING_SQL = {
    "sliding windows": (
        """SELECT unix_seconds(window.start), count(*) FROM error_history
           GROUP BY window(etime, '2 minutes', '1 minute')""",
        [("-60", 2), ("0", 3), ("60", 1), ("120", 1), ("180", 1)],
    ),
    "sessions": (
        "SELECT ip, count(*) FROM error_history GROUP BY ip, session_window(etime, '1 minute')",
        [("a", 2), ("a", 1), ("b", 1)],
    ),
    "distinct counts": (
        """SELECT unix_seconds(window.start), count(*)
           FROM (SELECT window, ip FROM error_history GROUP BY window(etime, '5 minutes'), ip)
           GROUP BY window""",
        [("0", 2)],
    ),
    "interval join": (
        """SELECT a.ip, b.mtime FROM error_history a JOIN error_history b
           ON a.ip = b.ip AND b.etime > a.etime AND b.etime <= a.etime + INTERVAL 1 MINUTE""",
        [("a", 70)],
    ),
    "flattening": (
        "SELECT explode(map(ip, mtime, 'all', 1)) FROM error_history WHERE mtime = 900",
        [("b", 900), ("all", 1)],
    ),
}


@pytest.fixture(scope="module")
def declared(spark, sample_dir):
    with Workspace(spark) as workspace:
        for table in ("ban_history", "role_creations", "error_history", "alarm_rules"):
            source = logs.lookup(table, logs.files(sample_dir, table))
            Database(spark, workspace.database).declare(source)
        yield workspace.database


@pytest.mark.parametrize("sql", STANDARD_SQL.values(), ids=STANDARD_SQL)
def test_ad_hoc_sql_matches_duckdb(spark, declared, sample_dir, sql):
    assert collect_row_counts(select(spark, declared, sql)) == collect_row_counts(
        query_duckdb(sample_dir, sql)
    )


@pytest.mark.parametrize("sql, expected", STREAMING_SQL.values(), ids=STREAMING_SQL)
def test_streaming_sql_appends_only_finalized_rows(
    spark, workspace, feed, sql, expected
):
    errors = feed("ip STRING, mtime INT")
    errors.deliver(("a", 10), ("a", 70), ("a", 200), ("b", 20), ("b", 900))
    sink = Sink("found", workspace.files("found"), "label STRING, number INT")
    steps = [
        logs.archive_source("error_history", errors.files),
        sink,
        Insert("found", sql),
    ]
    workspace.run(Job("sql", "any", steps, Settings(parallelism=2)))
    assert_rows(sink.read(spark), expected)


@pytest.mark.parametrize("mode", ["backlog", "batch"])
def test_select_step_writes_full_result(spark, workspace, feed, tmp_path, capsys, mode):
    errors = feed("ip STRING")
    errors.deliver(*((str(n),) for n in range(100)))
    show = Show("SELECT ip, ip, NULL FROM error_history", folder=str(tmp_path))
    workspace.run(
        Job("look", "any", [logs.archive_source("error_history", errors.files), show]),
        mode,
    )
    assert "All 100 rows" in capsys.readouterr().out
    assert_rows(
        spark.read.parquet(f"{tmp_path}/*"),
        [(str(n), str(n), None) for n in range(100)],
    )
