from __future__ import annotations

import duckdb
import pytest

from tests.support import collect_row_counts
from tocsin.llm import queries
from tocsin.queries.expected import expected_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.near_duplicate_components,
        queries.url_verdicts,
        queries.warc_round_trip,
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("benchmark", "documents", "pages"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(expected_sql(query)).to_arrow_table()
    report_df = query(spark, sample_dir)
    assert report_df.columns == expected.column_names
    assert collect_row_counts(report_df) == collect_row_counts(expected)
