from __future__ import annotations

from collections import Counter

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
from tocsin.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tocsin.llm.queries import source_mix

WEIGHT_COLUMNS = "source STRING, weight DOUBLE"
WEIGHTS = {"big": 1.0, "middle": 3.0, "small": 5.0, None: 2.0, "blank": 4.0}
SOURCES = (
    ["big"] * 600 + ["middle"] * 100 + ["small"] * 5 + [None] * 200 + ["unwanted"] * 9
)
ROWS = [
    (n, generate_text(n, 1 + n % 37), None, source) for n, source in enumerate(SOURCES)
]
ROWS += [(1_000, None, None, "blank"), (1_001, " ", None, "big")]


def _targets(sizes: Counter, weights: dict) -> dict:
    """Compute word budgets, capping each source at 3x its size and redistributing the excess."""
    capped = {source: 0 for source in sizes if source not in weights}
    while True:
        remaining = sizes.total() - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        budgets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if budgets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | budgets
        capped |= newly_capped


def _count_words_by_source(pairs) -> Counter:
    word_counts = Counter()
    for key, text in pairs:
        word_counts[key] += len(words(text))
    return word_counts


def test_plan_and_mix_fill_exact_budget_in_hash_order(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    weights_df = table(spark, WEIGHT_COLUMNS, WEIGHTS.items())
    targets = _targets(
        _count_words_by_source((row[3], row[1]) for row in ROWS), WEIGHTS
    )
    remaining = {source: round(target) for source, target in targets.items()}
    hashed_df = docs.selectExpr(
        "doc_id", "text", "source", "xxhash64(7, doc_id, text) AS turn"
    )
    expected = Counter()
    for doc_id, text, source, _ in 3 * hashed_df.orderBy("turn").collect():
        allocated = min(len(words(text)), remaining[source])
        expected[doc_id] += allocated
        remaining[source] -= allocated

    plan_rows = plan_mix(docs, weights_df, seed=7).collect()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert {row.doc_id: row.taken for row in plan_rows} == dict(expected)

    mixed_df = mix_sources(docs.repartition(5), weights_df, seed=7, epoch_column="pass")
    assert mixed_df.columns == [*docs.columns, "pass"]
    rows = mixed_df.collect()
    texts = {row[0]: row[1] for row in ROWS}
    assert _count_words_by_source((row.doc_id, row.text) for row in rows) == expected
    assert all(
        texts[row.doc_id].startswith(row.text) and row.epoch == "my epoch"
        for row in rows
    )
    assert len({(row.doc_id, row["pass"]) for row in rows}) == len(rows)


def test_duplicate_rows_do_not_exceed_budget(spark):
    docs = documents(spark, [(None, "a b c d e", None, "s")] * 4)
    weights_df = table(spark, WEIGHT_COLUMNS, [("s", 1.0), ("s", None)])
    plan_df = plan_mix(docs, weights_df, scale=0.5)
    assert_rows(plan_df.select("target", "taken"), [(10.0, 5), (10.0, 0)] * 2)
    assert_rows(
        mix_sources(docs, weights_df, scale=0.5).select("text"), [("a b c d e",)] * 2
    )


@pytest.mark.parametrize(("budget", "taken"), [(3, [3, 0, 0, 0]), (33, [10, 10, 8, 5])])
def test_truncates_only_one_duplicate_row(spark, budget, taken):
    rows = [(7, "a b c d e", lang, None) for lang in ["en", "de", "fr", None]]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (8, generate_text(8, 20), "it", "single")])
    )
    weights_df = table(spark, WEIGHT_COLUMNS, [(None, 1.0), ("single", 1.0)])
    plan_df = plan_mix(docs, weights_df, scale=budget / 20)
    assert_rows(
        plan_df.select("doc_id", "taken"),
        [(8, budget), *((7, count) for count in taken)],
    )

    mixed_rows, repartitioned_rows = (
        mix_sources(
            docs.repartition(num_partitions),
            weights_df,
            budget / 20,
            epoch_column="pass",
        ).collect()
        for num_partitions in (1, 4)
    )
    word_counts = _count_words_by_source((row.lang, row.text) for row in mixed_rows)
    assert sorted(word_counts.values(), reverse=True) == [budget, *filter(None, taken)]
    assert len({(row.lang, row["pass"]) for row in mixed_rows}) == len(mixed_rows)
    assert Counter(mixed_rows) == Counter(repartitioned_rows)


def test_upsampling_is_capped_at_max_epochs(spark):
    docs = documents(spark, make_edge_case_rows())
    mixed_df = mix_sources(
        docs, table(spark, WEIGHT_COLUMNS, [(None, 1.0)]), scale=9, max_epochs=2
    )
    assert_rows(
        mixed_df.select("doc_id", "text"),
        2 * [row for row in make_edge_case_rows() if words(row[1])],
    )


def test_weights_cycle_in_code_point_order(spark):
    sources = ["", "Z", "a", "\uffff", "😀", None]
    docs = documents(spark, [(1, None, None, source) for source in sources * 2])
    assert_rows(
        assign_cyclic_weights(docs, [1, 2, 3, 4]), zip(sources, [1, 2, 3, 4, 1, 2])
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).isEmpty()


def test_report_meets_targets_and_is_deterministic(spark, sample_dir, sample_documents):
    word_counts = _count_words_by_source(
        (doc["source"], doc["text"]) for doc in sample_documents
    )
    targets = _targets(
        word_counts, {source: 1 + n % 3 for n, source in enumerate(sorted(word_counts))}
    )
    report = source_mix(spark, sample_dir).toArrow()
    allocated_by_source = Counter()
    source_by_doc_id = {doc["doc_id"]: doc["source"] for doc in sample_documents}
    for row in report.to_pylist():
        allocated_by_source[source_by_doc_id[row["doc_id"]]] += row["taken"]
        assert row["taken"] <= 3 * row["size"]
    assert dict(allocated_by_source) == pytest.approx(targets, abs=0.5)
    assert collect_row_counts(source_mix(spark, sample_dir)) == collect_row_counts(
        report
    )
