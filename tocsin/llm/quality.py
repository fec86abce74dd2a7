"""Quality filters with thresholds derived from the data for each language and source.

A document fails a rule if it lies far outside its group's interquartile range (IQR). Long words
therefore pass in languages where they are common, symbols pass in code sources, and a group without
low-quality documents loses no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tocsin.llm.quantiles import quantiles, build_quantile_sketch
from tocsin.llm.rows import document_key, filter_by_keys
from tocsin.llm.text import WORD_PATTERN, let, null_to_empty, extract_words
from tocsin.operators.joins import join_lookup, join_skewed
from tocsin.storage import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5
# Ratios over fewer words than this are noisy, so their outlier bounds are widened.
_MIN_STABLE_WORDS = 100


@dataclass(frozen=True)
class QualitySignal:
    """A per-document ratio that is compared with the quartiles of the document's group.

    Attributes:
        ratio: SQL expression over the columns of `compute_quality_metrics`.
        min_spread: lower bound on the IQR, needed because in many groups nearly all documents
            have the same value.
        fails_low: whether low outliers also fail.
    """

    ratio: str
    min_spread: float
    fails_low: bool = False


SIGNALS: Mapping[str, QualitySignal] = {
    "word_length": QualitySignal(
        "try_divide(word_chars, n_words)", 0.5, fails_low=True
    ),
    "symbols": QualitySignal("try_divide(n_symbols, n_words)", 0.02),
    "capitals": QualitySignal("try_divide(n_capitals, word_chars)", 0.04),
    "repeated_lines": QualitySignal("try_divide(n_dup_lines, n_lines)", 0.08),
    "repeated_words": QualitySignal("try_divide(n_repeat_words, n_words)", 0.05),
}


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Evaluate `docs` (`doc_id`, `text`, `lang`, `source`) against their own group quartiles.

    Returns one row per input row, including duplicates, with the columns of
    `compute_quality_metrics` and `apply_quality_rules`. A null language or source forms its own
    group. Equal values get the same result.
    """
    metrics = materialize(compute_quality_metrics(docs), "quality-measures")
    sketches = materialize(build_signal_sketches(metrics), "quality-sketches")
    return apply_quality_rules(
        metrics, compute_group_quartiles(sketches, min_documents), iqr_multiplier
    )


def drop_low_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    rejected = evaluate_quality(docs, iqr_multiplier, min_documents).filter("NOT kept")
    key = struct(document_key().alias("key"), "lang", "source")
    return filter_by_keys(
        docs, key, rejected.select(struct("key", "lang", "source")), "anti"
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's `key`, `doc_id`, `lang` and `source` with its text metrics.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`,
    `n_lines` (lines containing a word), `n_dup_lines` (those that duplicate an earlier line) and
    `n_repeat_words` (words covered by a repeated 5-gram). All are 0 for an empty text.
    """
    text = null_to_empty("text")
    tokenized_docs = docs.select(
        document_key().alias("key"),
        "doc_id",
        "lang",
        "source",
        text.alias("text"),
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _repeat_words),
    }
    metric_cols = {name: count.cast("long") for name, count in counts.items()}
    return tokenized_docs.withColumns(metric_cols).drop("text", "words", "lines")


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal`.

    Sketches from several corpora can be unioned.
    """
    ratios = (
        struct(lit(name).alias("signal"), expr(signal.ratio).alias("value"))
        for name, signal in SIGNALS.items()
    )
    signal_values = metrics.select("lang", "source", inline(array(*ratios)))
    return build_quantile_sketch(signal_values, ["lang", "source", "signal"], "value")


def compute_group_quartiles(sketches: DataFrame, min_documents: int = 50) -> DataFrame:
    """Compute `quartiles` per `lang` and `source`: a map from signal to its `low` and `high`.

    A group with fewer than `min_documents` falls back to the merged sketch for its language or,
    if that is also too small, for the whole corpus.
    """

    def compute_quartiles(name: str, min_count: int, *keys: str) -> DataFrame:
        bounds = when(col("count") >= min_count, struct("low", "high"))
        return quantiles(sketches, keys, low=0.25, high=0.75).select(
            *keys, bounds.alias(name)
        )

    parent_key = struct("lang", "signal").alias("parent")
    group_quartiles = compute_quartiles(
        "own", min_documents, "lang", "source", "signal"
    ).select("*", parent_key)
    language_quartiles = compute_quartiles(
        "language", min_documents, "lang", "signal"
    ).select("language", parent_key)
    corpus_quartiles = compute_quartiles("corpus", 0, "signal")
    map_entry = struct("signal", coalesce("own", "language", "corpus"))
    quartiles = (
        join_skewed(group_quartiles, language_quartiles, ["parent"])
        .join(broadcast(corpus_quartiles), "signal")
        .groupBy("lang", "source")
        .agg(map_from_entries(collect_list(map_entry)).alias("quartiles"))
    )
    return materialize(quartiles, "quality-quartiles")


def apply_quality_rules(
    metrics: DataFrame, quartiles: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Add `base_failed`, `outliers` (signal names) and `kept` (no base failure or outliers).

    In every group, the base rules reject texts with fewer than `MIN_WORDS` words or with more than
    `MAX_REPEAT_PERCENT` of their words in repeated n-grams. A signal is an outlier if it lies more
    than `iqr_multiplier` times the IQR outside the group's quartiles. A group without quartiles
    has no outliers.
    """
    group_key = struct("lang", "source").alias("group")
    joined = join_lookup(
        metrics.select("*", group_key),
        quartiles.select("quartiles", group_key),
        ["group"],
    )
    n_words = col("n_words")
    noise_factor = sqrt(greatest(try_divide(lit(_MIN_STABLE_WORDS), n_words), lit(1.0)))
    outlier_names = (
        when(_is_outlier(name, iqr_multiplier * noise_factor), name) for name in SIGNALS
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        joined.withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)
        .withColumn("outliers", array_compact(array(*outlier_names)))
        .withColumn("kept", expr("NOT base_failed AND size(outliers) = 0"))
        .drop("group", "quartiles")
    )


def _is_outlier(signal_name: str, iqr_multiplier: Column) -> Column:
    signal = SIGNALS[signal_name]
    quartiles = col("quartiles")[signal_name]
    value = expr(signal.ratio)
    low = quartiles["low"]
    high = quartiles["high"]
    margin = iqr_multiplier * greatest(high - low, lit(signal.min_spread))
    return (value > high + margin) | (lit(signal.fails_low) & (value < low - margin))


def _repeat_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    N-grams are hashed, and only those that share a hash are compared by text. Sorting makes
    duplicates adjacent, so a text of n words takes O(n log n).
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_repeated_words(hashes: Column) -> Column:
        # Pack each hash and start index into a long, because longs sort much faster than structs.
        packed_hashes = transform(
            hashes, lambda value, start: value.cast("long") * 2**32 + start
        )
        candidates = _filter_duplicates_by_key(
            packed_hashes, lambda packed: shiftright(packed, 32)
        )
        ngrams = transform(
            candidates,
            lambda packed: build_ngram_struct(pmod(packed, 2**32).cast("int")),
        )
        starts = _filter_duplicates_by_key(ngrams, lambda ngram: ngram["text"])["start"]
        covered = transform(
            starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1)
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(size(array_distinct(flatten(covered))))

    ngram_starts = sequence(lit(0), greatest(size(words) - _REPEAT_WINDOW, lit(0)))
    return let(
        transform(ngram_starts, lambda start: F.hash(*get_ngram(start))),
        count_repeated_words,
    )


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key = key(get(sorted_items, index - 1))
            next_key = key(get(sorted_items, index + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_adjacent_duplicates)
