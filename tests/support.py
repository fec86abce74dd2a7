"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tocsin import Files, logs
from tocsin.sources.schemas import parse_columns


def _to_arrow_table(columns: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    schema = to_arrow_schema(parse_columns(columns))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each table to `folder` as Parquet and return the path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in logs.TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class FileStreamSource:
    """A file-based streaming source that writes each batch of rows as one Parquet file."""

    def __init__(self, folder: Path, columns: str) -> None:
        self.files = Files(str(folder))
        self.columns = columns
        self._numbers = count(1)

    def deliver(self, *rows: Mapping | tuple) -> None:
        staging_path = Path(self.files.path, "_draft")
        pq.write_table(_to_arrow_table(self.columns, rows), staging_path)
        staging_path.rename(staging_path.with_name(f"{next(self._numbers)}.parquet"))

    def publish(self, *records: Mapping | str) -> None:
        """Write a batch of topic messages, each given as a `logs` object or a raw payload."""
        payloads = (
            record if isinstance(record, str) else json.dumps({"logs": record})
            for record in records
        )
        payloads_with_ids = zip(payloads, self._numbers)
        self.deliver(
            *(
                (msg_id, datetime.fromtimestamp(msg_id, UTC), None, payload)
                for payload, msg_id in payloads_with_ids
            )
        )


def collect_row_counts(data: DataFrame | pa.Table) -> Counter:
    """Count occurrences of each row tuple, with floats rounded to nine decimal places."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert collect_row_counts(df) == Counter(expected)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in logs.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
