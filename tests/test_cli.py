from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from tests.support import assert_rows
from tocsin import Database
from tocsin.cli import main
from tocsin.queries.operations.user_sql import SERIOUS_ERRORS_JOB
from tocsin.sources.connectors import TOPIC_COLUMNS


def _run_cli_subprocess(working_dir: Path, *args: str) -> None:
    """Run a CLI command in a subprocess with an embedded Hive metastore stored in `working_dir`."""
    submit_args = (
        "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2"
        " --conf spark.sql.catalogImplementation=hive pyspark-shell"
    )
    env_overrides = {
        "PYSPARK_SUBMIT_ARGS": submit_args,
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }
    command = [sys.executable, "-m", "tocsin", *args]
    subprocess.run(
        command,
        cwd=working_dir,
        env=os.environ | env_overrides,
        check=True,
        timeout=600,
    )


def test_run_select_and_drop_tables_with_job_file(spark, feed, tmp_path):
    topic = feed(TOPIC_COLUMNS)
    topic.publish(
        {"child_app": "api", "level": 3, "mtime": 3601},
        {"child_app": "api", "level": 2},
    )
    job_args = [
        str(SERIOUS_ERRORS_JOB),
        f"--set=topic={topic.files.path}",
        f"--set=target={tmp_path}/t",
    ]
    main(["run", *job_args, "--mode=backlog", f"--state-root={tmp_path}/state"])
    main(
        [
            "select",
            "monitoring",
            "FROM serious_per_hour SELECT *",
            f"--output={tmp_path}/answer",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/answer"), [(3600, "api", "1")])
    main(["drop-tables", *job_args])
    assert Database(spark, "monitoring").view_names() == []


def test_table_definitions_persist_across_applications(spark, feed, tmp_path):
    topic = feed(TOPIC_COLUMNS)
    topic.publish(
        {"child_app": "api", "level": 3, "mtime": 3601},
        {"child_app": "api", "level": 2},
    )
    job_args = [
        str(SERIOUS_ERRORS_JOB),
        f"--set=topic={topic.files.path}",
        f"--set=target={tmp_path}/t",
    ]
    _run_cli_subprocess(
        tmp_path, "run", *job_args, "--mode=backlog", f"--state-root={tmp_path}/state"
    )
    sql = "SELECT *, (SELECT sum(logs.level) FROM error_log) AS levels FROM serious_per_hour"
    _run_cli_subprocess(
        tmp_path, "select", "monitoring", sql, f"--output={tmp_path}/answer"
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/answer"), [(3600, "api", "1", 5)])


def test_inline_job_prints_result(workspace, capsys):
    job = f"""
        name = "greeting"
        database = "{workspace.database}"
        steps = [{{ kind = "show", query = "SELECT 'a;b' AS text" }}]
    """
    main(["run", "--inline", job])
    assert "a;b" in capsys.readouterr().out


def test_resolves_builtin_query_by_dotted_path(spark, awkward_dir, capsys):
    main(["query", "errors.reports.error_rollup", awkward_dir])
    assert "with_detail" in capsys.readouterr().out
