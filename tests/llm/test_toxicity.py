"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_row_counts
from tocsin.llm.abuse_grammar import INSULTS, VIOLENT_VERBS, Grammar
from tocsin.llm.queries import toxicity_scores
from tocsin.llm.toxicity import drop_toxic, learn_lexicon, with_toxicity
from tocsin.llm.transducers import Transducer, compose, build_transition_tables

LABEL_COLUMNS = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def grammar() -> Grammar:
    return Grammar(["idiot", "kill"])


def test_compose_chains_transducers():
    emit_x_or_y = Transducer(0, lambda state, symbol: [(0, "x", 2.0), (0, "y", 3.0)])
    x_parity = Transducer(
        0, lambda state, symbol: [(1 - state, "z", 5.0)] if symbol == "x" else [], float
    )
    tables = build_transition_tables(compose(emit_x_or_y, x_parity), ["a"])
    assert tables.arcs == [{"a": [(1, "z", 10.0)]}, {"a": [(0, "z", 10.0)]}]
    assert tables.final == [0.0, 1.0]


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot", 1),
        ("You are an IDIOT!", 3),
        ("Idiot, you!", 3),
        ("You came. An idiot left.", 1),
        ("idiot idiot", 2),
        ("You aren't an idiot", 3 * 0.05),
        ("No, you idiot", 3),
        ("Not wise but an idiot", 1),
        ("They said you are an idiot", 3 * 0.2),
        ("I said you are an idiot", 3),
        ('The word "idiot" is rude', 0.2),
        ('"Hello." An idiot left.', 1),
        ("I will kill you", 3),
        ("I will never kill you", 3 * 0.05),
        ("The letter said: I will kill you", 3 * 0.2),
        ("Kill the process", 0.25 * 0.05),
        ("I will kill you, idiot", 6),
        ("A skill of the idiotic kind", 0),
    ],
)
def test_term_weight_depends_on_clause_context(grammar, text, weight):
    total = sum(sum(contexts.values()) for _, contexts in grammar.matches(text))
    assert total == pytest.approx(weight)


def test_lexicon_learns_insult_but_not_cooccurring_words(spark):
    clean_texts = [generate_text(seed, 40) for seed in range(200)]
    toxic_texts = [
        f"{generate_text(seed, 20)} zorp {generate_text(-seed, 20)}"
        for seed in range(200, 230)
    ]
    near_duplicates = [f"zorp on the quay at berth {i}" for i in range(20)]
    docs_df = documents(
        spark, enumerate([*clean_texts, *toxic_texts, *near_duplicates, None])
    )
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(251)]
    edge_case_labels = [(None, 1), (0, None), (200, 0), (999, 1)]
    labels_df = with_conflicting_columns(
        table(spark, LABEL_COLUMNS, labels + edge_case_labels)
    )
    lexicon = learn_lexicon(with_conflicting_columns(docs_df), labels_df)
    assert lexicon["zorp"] > 2
    assert lexicon.get("quay", 0) < 0.5


def test_falls_back_to_builtin_terms_without_labels(spark):
    lexicon = learn_lexicon(documents(spark, []), table(spark, LABEL_COLUMNS, []))
    assert set(lexicon) == INSULTS | VIOLENT_VERBS

    toxic_rows = [
        (50, f"{generate_text(1, 50_000)}. You moron! You jerk!"),
        (None, "I will kill you"),
    ]
    rows = [*make_edge_case_rows(), (51, "You are not a moron."), *toxic_rows]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'mine' AS score"
    )
    expected_df = docs_df.filter("coalesce(NOT text RLIKE 'jerk|kill', true)")
    assert collect_row_counts(drop_toxic(docs_df, lexicon)) == collect_row_counts(
        expected_df
    )

    rows_by_id = {row.doc_id: row for row in with_toxicity(docs_df, lexicon).collect()}
    assert (rows_by_id[50].n_clauses, rows_by_id[50].worst_clause) == (2, "you moron")
    assert (
        rows_by_id[0].score,
        rows_by_id[0].n_clauses,
        rows_by_id[0].worst_clause,
    ) == (0, 0, None)
    assert with_toxicity(documents(spark, []), {}).collect() == []


def test_holdout_recall_and_precision_meet_thresholds(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    held_out = toxicity_scores(spark, data_dir).filter("held_out").toArrow()
    rows = held_out.join(labels, "doc_id", join_type="inner").to_pylist()
    true_positives = sum(row["toxic"] and row["predicted"] for row in rows)
    assert true_positives >= 0.9 * sum(row["toxic"] for row in rows)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in rows)
