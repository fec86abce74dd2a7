"""Run job files, ad hoc SQL and the built-in queries from the command line."""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tocsin import Job, JobRunner, parse_job, read_job, select
from tocsin.plans.runner import MODES
from tocsin.sinks.results import PREVIEW_ROWS, deliver
from tocsin.sources.source import START_POINTS
from tocsin.storage import scratch_path
from tocsin.streaming.control import await_streams


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in the Spark session configured by `spark-submit`."""
    options = _build_parser().parse_args(argv)
    options.command(SparkSession.builder.getOrCreate(), options)


def _build_parser() -> argparse.ArgumentParser:
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument(
        "files", nargs="*", type=Path, help="TOML job files, or folders of them"
    )
    job_parser.add_argument("--inline", metavar="TOML", help="a job given as text")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a value for ${NAME}",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="how many rows to print too"
    )

    parser = argparse.ArgumentParser(prog="tocsin", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[job_parser], help="run jobs side by side"
    )
    run_parser.add_argument("--mode", choices=MODES, default="stream")
    run_parser.add_argument(
        "--force", action="store_true", help="ignore saved state and start anew"
    )
    run_parser.add_argument(
        "--start-at", choices=START_POINTS, help="where to start without state"
    )
    run_parser.add_argument(
        "--rebuild", action="store_true", help="put changed tables into force"
    )
    run_parser.add_argument(
        "--accept-changes", action="store_true", help="resume under changed SQL"
    )
    run_parser.add_argument("--state-root", help="the folder for saved state")
    run_parser.set_defaults(command=_run)

    drop_parser = subparsers.add_parser(
        "drop-tables", parents=[job_parser], help="drop jobs' declarations"
    )
    drop_parser.set_defaults(command=_drop_tables)

    select_parser = subparsers.add_parser(
        "select", parents=[output_parser], help="run SQL over declared tables"
    )
    select_parser.add_argument("database")
    select_parser.add_argument("sql")
    select_parser.add_argument("--time-zone", default="UTC")
    select_parser.set_defaults(command=_run_select)

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run a built-in query"
    )
    query_parser.add_argument(
        "name", help="its path below tocsin.queries, as in alarms.bans.ban_alarm"
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.set_defaults(command=_run_query)
    return parser


def _load_jobs(options: argparse.Namespace) -> list[Job]:
    variables = {
        name: value for name, _, value in (pair.partition("=") for pair in options.set)
    }
    jobs = [parse_job(options.inline, variables)] if options.inline else []
    for path in options.files:
        files = sorted(path.rglob("*.toml")) if path.is_dir() else [path]
        jobs += [read_job(file, variables) for file in files]
    if not jobs:
        raise SystemExit("no job given")
    return jobs


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    runner = JobRunner(spark, options.state_root)
    start_job = runner.rebuild if options.rebuild else runner.run
    run_kwargs = {
        name: getattr(options, name) for name in ("force", "start_at", "accept_changes")
    }
    submissions = [
        start_job(job, options.mode, **run_kwargs) for job in _load_jobs(options)
    ]
    await_streams(
        [stream for submission in submissions for stream in submission.streams]
    )


def _drop_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    for job in _load_jobs(options):
        JobRunner(spark).drop_tables(job)


def _run_select(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(
        select(spark, options.database, options.sql, options.time_zone), options
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    module, _, function = f"tocsin.queries.{options.name}".rpartition(".")
    _output_result(
        getattr(importlib.import_module(module), function)(spark, options.data_dir),
        options,
    )


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    deliver(df, options.output or scratch_path(df.sparkSession, "result"), options.rows)
