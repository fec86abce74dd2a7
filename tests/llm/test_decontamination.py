from __future__ import annotations

import re

import pytest

from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_row_counts
from tocsin.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_COLUMNS = "item_id BIGINT, text STRING"
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (10, PASSAGE),
    (9, PASSAGE.removeprefix("alpha ") + " nu"),
    (2, "Short, item!"),
    (3, "École"),
    (None, "nameless"),
    (4, None),
    (5, "?!"),
]
ROWS = [
    (100, f"Intro: {PASSAGE.upper().replace(' ', ',\n')}. The end."),
    (101, PASSAGE.removesuffix(" kappa lambda mu")),
    (102, "a short item, then SHORT-ITEM; short item"),
    (103, "école nameless"),
    (None, "short item"),
    (104, "short item"),
    (104, "short item"),
    (104, "a clean text with the same id"),
]


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def _brute_force_contamination(text: str | None) -> tuple[int, int, list[int]]:
    words = _words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = _words(item)
        ngram_size = min(len(item), 10)
        ngrams = [
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1) if item
        ]
        for i in range(len(words)):
            if words[i : i + ngram_size] in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("hashes_per_scan", [1_000, 4])
def test_contamination_matches_brute_force(spark, hashes_per_scan):
    rows = [*ROWS, *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark_df = with_conflicting_columns(
        table(spark, BENCHMARK_COLUMNS, BENCHMARK_ITEMS)
    )
    result_rows = find_contamination(
        docs, benchmark_df, hashes_per_scan=hashes_per_scan
    ).collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in result_rows]
    expected = [
        (doc_id, *_brute_force_contamination(text)) for doc_id, text in set(rows)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.spans for row in result_rows if row.doc_id == 102] == [[(2, 3), (5, 8)]]


def test_removes_contaminated_documents_or_spans(spark):
    docs = with_conflicting_columns(documents(spark, [*ROWS, (105, None), (105, None)]))
    benchmark_df = table(spark, BENCHMARK_COLUMNS, BENCHMARK_ITEMS)
    clean_df = docs.filter("doc_id IN (101, 105) OR text LIKE 'a clean%'")
    assert collect_row_counts(
        drop_contaminated(docs, benchmark_df)
    ) == collect_row_counts(clean_df)

    result_df = remove_contaminated_spans(docs, benchmark_df)
    assert result_df.columns == docs.columns
    changed = [(100, "Intro: The end."), (102, "a then "), (103, "école "), (None, "")]
    unchanged = [ROWS[1], ROWS[-1], (105, None), (105, None)]
    assert_rows(
        result_df.select("doc_id", "text"), [*changed, (104, ""), (104, ""), *unchanged]
    )


def test_removes_very_long_contaminated_span(spark):
    text = generate_text(1, 100_000)
    docs = documents(spark, [(1, f"{text} end")])
    benchmark_df = table(spark, BENCHMARK_COLUMNS, [(1, text)])
    assert_rows(
        remove_contaminated_spans(docs, benchmark_df).select("text"), [("end",)]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        documents(spark, ROWS[:1]), table(spark, BENCHMARK_COLUMNS, [])
    )
    assert_rows(result_df.select("n_words", "n_hit"), [(15, 0)])
    assert drop_contaminated(
        documents(spark, []), table(spark, BENCHMARK_COLUMNS, BENCHMARK_ITEMS)
    ).isEmpty()
