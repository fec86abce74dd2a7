"""Tests for batch query plan properties that affect performance at scale but not results."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_rows, get_physical_plan, write_tables
from tocsin.queries.alarms import thresholds
from tocsin.queries.errors import reports, texts
from tocsin.queries.players import bans, servers
from tocsin.session import clone_session


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(thresholds.error_spikes(spark, sample_dir))
    assert "ReadSchema: struct<child_app:string,mtime:int>" in plan
    assert "PushedFilters: [IsNotNull(child_app), IsNotNull(mtime)]" in plan


@pytest.fixture
def small_tasks(spark):
    """Return a session with broadcast and AQE settings that plan kilobytes like gigabytes."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    return clone_session(spark, conf)


def max_rows_per_task(df) -> int:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_ranking_splits_service_with_many_ties_across_tasks(small_tasks, tmp_path):
    summaries = ["top", "top", *(f"{number:05d}" for number in range(5_000))]
    errors = [{"child_app": "api", "summary": summary} for summary in summaries]
    data_dir = write_tables(tmp_path, {"error_history": errors})
    ranked_df = reports.top_summaries_per_service(small_tasks, data_dir)
    ties = (("api", f"{number:05d}", 1, 2, 2, number + 2) for number in range(5_000))
    assert_rows(ranked_df, [("api", "top", 2, 1, 1, 1), *ties])
    assert max_rows_per_task(ranked_df) < 5_000 / 3


def test_join_splits_skewed_role_id_across_tasks(small_tasks, tmp_path):
    tables = {
        "role_creations": [
            {"msg_id": n, "role_id": 0 if n % 4 else n} for n in range(40_000)
        ],
        "ban_history": [{"msg_id": 1, "role_id": 0}, {"msg_id": 2, "role_id": -1}],
    }
    joined_df = bans.ban_role_join(small_tasks, write_tables(tmp_path, tables))
    assert joined_df.count() == 30_002
    assert max_rows_per_task(joined_df) < 30_000 / 3
