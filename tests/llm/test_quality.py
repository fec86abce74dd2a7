from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, collect_row_counts
from tocsin.llm.quality import drop_low_quality, evaluate_quality
from tocsin.llm.quantiles import RELATIVE_ERROR, merge, quantiles, build_quantile_sketch
from tocsin.llm.queries import quality_verdicts

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def _brute_force_metrics(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 4_000), np.zeros(1_000))
    rows = [(n % 3, value) for n, value in enumerate([*values.tolist(), None])]
    df = table(spark, "part INT, value DOUBLE", rows).selectExpr("*", "1 AS whole")
    partial_sketches = build_quantile_sketch(df, ["whole", "part"], "value")
    assert collect_row_counts(merge(partial_sketches, ["whole"])) == collect_row_counts(
        build_quantile_sketch(df, ["whole"], "value")
    )

    (row,) = quantiles(
        partial_sketches, ["whole"], low=0.1, middle=0.5, high=0.99
    ).collect()
    exact_quantiles = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert [row.low, row.middle, row.high] == pytest.approx(
        exact_quantiles, rel=RELATIVE_ERROR
    )


def test_edge_case_metrics_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "x " * 30_000),
        (21, "a b c d e"),
        (22, "a a a a a a"),
    ]
    metrics_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        metrics_df.select(*BASE_COLUMNS, "base_failed"),
        [_brute_force_metrics(*row) for row in rows],
    )


def test_thresholds_are_computed_per_group(spark):
    def generate_symbol_text(seed: int) -> str:
        return generate_text(seed, 120).replace(" ", "# ")

    typical_rows = [(n, generate_text(n, 120), "en", None) for n in range(300)]
    typical_rows += [
        (300 + n, generate_symbol_text(n), "en", "code") for n in range(60)
    ]
    typical_rows += [(400, generate_text(1, 120), None, "tiny"), typical_rows[0]]
    outliers = [
        (0, generate_symbol_text(1), "en", None),
        (None, generate_symbol_text(1), "en", "tiny"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*typical_rows, *outliers, (500, None, "en", "code")])
    )
    expected_df = with_conflicting_columns(documents(spark, typical_rows))
    assert collect_row_counts(drop_low_quality(docs)) == collect_row_counts(expected_df)


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_report_agrees_with_held_out_labels(spark, sample_dir, sample_documents):
    report = quality_verdicts(spark, sample_dir).toArrow()
    expected = [
        _brute_force_metrics(doc["doc_id"], doc["text"]) for doc in sample_documents
    ]
    assert collect_row_counts(report.select([*BASE_COLUMNS, "base_failed"])) == Counter(
        expected
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    rows = report.join(labels, "doc_id", join_type="inner").to_pylist()
    assert sum(row["kept"] == row["quality"] for row in rows) >= 0.95 * len(rows)
