"""Score document toxicity from abusive clauses, using a lexicon learned from labels.

The weight of a match is its term's lexicon weight times a context weight from the grammar. A
clause with total match weight w is toxic with probability 1 - exp(-w), and a document is toxic if
any of its clauses is (noisy-OR).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    inline_outer,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from tocsin.llm.abuse_grammar import INSULTS, VIOLENT_VERBS, Grammar, terms_in
from tocsin.llm.batches import decode_texts, apply_text_udf, slice_text_batches
from tocsin.llm.rows import pack_columns, unpack_columns
from tocsin.llm.text import null_to_empty
from tocsin.storage import materialize

Lexicon = Mapping[str, float]

_VERDICT_SCHEMA = "STRUCT<score DOUBLE, n_clauses BIGINT, worst_clause STRING>"
# Thresholds for candidate terms: number of toxic texts, and log-likelihood ratio in nats.
_MIN_TOXIC_TEXTS = 3
_MIN_EVIDENCE = 5.0
# Baseline weight of a text with no matches, and the L1 and L2 penalties on term weights.
_BACKGROUND_RATE = 0.01
_L1_PENALTY = 0.1
_L2_PENALTY = 0.2
_FITTING_STEPS = 200
_STEP_SIZE = 0.15
_MIN_WEIGHT = 0.01
# Keep batches small: a text's terms take about 20x its size when stored as a Python set.
_COUNT_BATCH_BYTES = 1 << 20


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Learn toxicity weights for words and stems from `docs` and `labels` (`doc_id`, `toxic`).

    Trains on at most `max_examples` labelled ids, sampled by hash. The candidates are the built-in
    terms plus the `max_terms` terms most strongly associated with toxic texts. Features come from
    the text only. Label rows containing a null are ignored, texts are deduplicated, and
    conflicting labels resolve to toxic. With no labels, the lexicon has only the built-in terms.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    builtin_terms = sorted(INSULTS | VIOLENT_VERBS)
    terms = [
        *builtin_terms,
        *sorted(set(_select_candidate_terms(examples, max_terms)) - set(builtin_terms)),
    ]
    context_weights = apply_text_udf(
        docs.sparkSession,
        partial(_ContextWeightExtractor, terms),
        "ARRAY<STRUCT<term INT, context DOUBLE>>",
    )
    # The likelihood depends on clean texts only through their sum, so group them as one example.
    example_key = when(col("toxic"), xxhash64("text")).alias("example")
    matches = (
        examples.select(example_key, context_weights.alias("matches"))
        .select("example", inline_outer("matches"))
        .filter("term IS NOT NULL")
        .groupBy("example", "term")
        .agg(F.sum("context").alias("context"))
        .toArrow()
        .sort_by([("example", "ascending"), ("term", "ascending")])
    )
    weights = _fit_weights(matches, len(terms), len(builtin_terms))
    return {
        term: w
        for term, w in zip(terms, weights.tolist(), strict=True)
        if w >= _MIN_WEIGHT
    }


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `score` (0 to 1), `n_clauses` (clauses with a match) and the normalized `worst_clause`.

    A text with no matches, including a null or empty one, scores 0 and has a null `worst_clause`.
    If clauses tie, the first is returned. Rows are scored independently, without a shuffle.
    """
    verdict = apply_text_udf(
        docs.sparkSession, partial(_ToxicityScorer, dict(lexicon)), _VERDICT_SCHEMA
    )
    scored_df = pack_columns(docs, verdict=verdict).select("row", "verdict.*")
    return unpack_columns(scored_df, "score", "n_clauses", "worst_clause")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged and with duplicates kept."""
    scored_df = with_toxicity(pack_columns(docs, text=col("text")), lexicon)
    return unpack_columns(scored_df.filter(col("score") < threshold))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled ids and return their distinct texts with a `toxic` label."""
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    labelled_df = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("text").agg(bool_or("toxic").alias("toxic"))
    return materialize(deduplicated_df, "toxicity-examples")


def _select_candidate_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return the terms most associated with toxic texts, ranked by a likelihood ratio test."""
    n_toxic, n_total = examples.agg(count_if("toxic"), count("*")).first()
    toxic_rate = (n_toxic + 1) / (n_total + 2)
    toxic, clean = col("toxic"), col("clean")

    def llr_component(text_count: Column, expected_rate: float) -> Column:
        return when(
            text_count > 0,
            text_count * log(text_count / (toxic + clean) / expected_rate),
        )

    log_likelihood_ratio = llr_component(toxic, toxic_rate) + zeroifnull(
        llr_component(clean, 1 - toxic_rate)
    )
    top_terms_df = (
        examples.mapInArrow(_count_terms, "term STRING, toxic BIGINT, clean BIGINT")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic >= _MIN_TOXIC_TEXTS)
            & (toxic > math.sqrt(toxic_rate) * (toxic + clean))
        )
        .filter(log_likelihood_ratio >= _MIN_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(limit)
    )
    return [row.term for row in top_terms_df.collect()]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _COUNT_BATCH_BYTES):
        terms = pa.array(
            map(terms_in, decode_texts(batch["text"])), pa.list_(pa.string())
        )
        toxic = batch["toxic"].cast(pa.int64()).take(pc.list_parent_indices(terms))
        occurrences = pa.table(
            {"term": terms.flatten(), "toxic": toxic, "clean": pc.subtract(1, toxic)}
        )
        grouped = occurrences.group_by("term", use_threads=False)
        counts = grouped.aggregate([("toxic", "sum"), ("clean", "sum")])
        yield from counts.rename_columns(
            {"toxic_sum": "toxic", "clean_sum": "clean"}
        ).to_batches()


def _fit_weights(matches: pa.Table, n_terms: int, n_builtin: int) -> np.ndarray:
    """Fit term weights by maximizing the penalized likelihood of the labels.

    A term that only co-occurs with stronger predictors is redundant, so its weight decays to zero.
    As a prior, each built-in term (the first `n_builtin`) gets one toxic and one clean
    pseudo-example containing only that term.
    """
    toxic = matches.drop_null()
    clean = matches.filter(pc.field("example").is_null())
    builtin_ids = np.arange(n_builtin)
    toxic_example_ids = np.unique(toxic["example"].to_numpy(), return_inverse=True)[1]
    example_ids = np.append(builtin_ids, n_builtin + toxic_example_ids)
    term_ids = np.append(builtin_ids, toxic["term"].to_numpy())
    context_weights = np.append(np.ones(n_builtin), toxic["context"].to_numpy())
    costs = _L1_PENALTY + np.bincount(
        clean["term"].to_numpy(), clean["context"].to_numpy(), n_terms
    )
    costs[builtin_ids] += 1

    weights = np.full(n_terms, 0.1)
    for _ in range(_FITTING_STEPS):
        totals = _BACKGROUND_RATE + np.bincount(
            example_ids, weights[term_ids] * context_weights
        )
        clean_odds = np.exp(-totals) / -np.expm1(-totals)
        gains = np.bincount(
            term_ids, context_weights * clean_odds[example_ids], n_terms
        )
        weights *= (
            np.clip(gains / (costs + _L2_PENALTY * weights), 0.01, 100) ** _STEP_SIZE
        )
    return weights.round(6)


class _ContextWeightExtractor:
    """Sums the grammar's context weights by term id for each text."""

    def __init__(self, terms: list[str]) -> None:
        self._grammar = Grammar(terms)
        self._numbers = {term: term_id for term_id, term in enumerate(terms)}

    def __call__(self, texts: pa.Array) -> pa.Array:
        entry_type = pa.struct({"term": pa.int32(), "context": pa.float64()})
        return pa.array(
            [self._of(text) for text in decode_texts(texts)], pa.list_(entry_type)
        )

    def _of(self, text: str) -> list[tuple[int, float]]:
        totals = Counter()
        for _, context_weights in self._grammar.matches(text):
            totals.update(context_weights)
        return [(self._numbers[term], weight) for term, weight in totals.items()]


class _ToxicityScorer:
    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._grammar = Grammar(lexicon)

    def __call__(self, texts: pa.Array) -> pa.Array:
        fields = {
            "score": pa.float64(),
            "n_clauses": pa.int64(),
            "worst_clause": pa.string(),
        }
        return pa.array(
            [self._verdict(text) for text in decode_texts(texts)], pa.struct(fields)
        )

    def _verdict(self, text: str) -> tuple[float, int, str | None]:
        clauses, weights = [], []
        for clause, context_weights in self._grammar.matches(text):
            clauses.append(clause)
            weights.append(
                sum(
                    self._lexicon[term] * factor
                    for term, factor in context_weights.items()
                )
            )
        worst_clause = clauses[weights.index(max(weights))] if clauses else None
        return 1 - math.exp(-sum(weights)), len(clauses), worst_clause
