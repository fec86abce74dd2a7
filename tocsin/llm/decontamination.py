"""Detect and remove benchmark contamination in training documents.

Texts are compared as words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Matching therefore ignores ASCII whitespace, punctuation and case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_prepend,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tocsin.llm.rows import document_key, filter_by_keys, pack_columns, unpack_columns
from tocsin.llm.text import (
    ascii_lower,
    let,
    null_to_empty,
    explode_word_windows,
    extract_words,
)
from tocsin.operators.joins import join_lookup
from tocsin.storage import materialize

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
HASHES_PER_SCAN = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Find every window of `window_words` words in `docs` that also occurs in `benchmark`.

    `benchmark` has columns `item_id` and `text`. A shorter item forms a single window, and an item
    with no words forms none. Only window hashes are broadcast, up to about `hashes_per_scan` at a
    time, so larger benchmarks need multiple scans. Hash matches are then verified by comparing
    the words. Document text is never shuffled.

    Returns one row per document with `key`, `doc_id`, `n_words`, `n_hit` (words covered by any
    matching window), `spans` (runs of those words, as 1-based `first` and `last` positions) and
    the sorted matching `item_ids`. Rows with the same id and text count as one document, even if
    the id is null. Duplicate items count once. Items with a null id match but are not listed.
    """
    items = benchmark.select("item_id", _normalized_words().alias("words"))
    benchmark_windows = materialize(
        explode_word_windows(items.filter("size(words) > 0"), window_words)
        .select(
            "item_id", _window_text(), size("window").alias("length"), _window_hash()
        )
        .distinct(),
        "benchmark-windows",
    )
    n_windows, lengths = benchmark_windows.agg(
        count("*"), collect_set("length")
    ).first()
    n_scans = max(-(-n_windows // hashes_per_scan), 1)
    candidates = [
        _find_candidate_windows(
            docs,
            benchmark_windows.filter(pmod("hash", n_scans) == scan),
            lengths or [window_words],
        )
        for scan in range(n_scans)
    ]
    verified = join_lookup(
        reduce(DataFrame.union, candidates), benchmark_windows.drop("hash"), ["phrase"]
    )

    covered_positions = sequence("start", col("start") + col("length") - 1)
    doc_matches = verified.groupBy("key", "n_words").agg(
        sort_array(array_distinct(flatten(collect_set(covered_positions)))).alias(
            "hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return doc_matches.select(
        "key",
        "key.doc_id",
        col("n_words").cast("long"),
        size("hit").cast("long").alias("n_hit"),
        let(col("hit"), _merge_consecutive_positions).alias("spans"),
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark window. Other rows, including duplicates, are unchanged."""
    contaminated = _find_contaminated_spans(docs, benchmark, window_words)
    return filter_by_keys(docs, document_key(), contaminated.select("key"), "anti")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove each matched word and its trailing separators from `text`, keeping all rows.

    Uncontaminated and null texts are unchanged. Words that become adjacent after a removal are
    not rescanned.
    """
    contaminated = _find_contaminated_spans(docs, benchmark, window_words)
    joined = join_lookup(pack_columns(docs, key=document_key()), contaminated, ["key"])
    text, spans = col("row.text"), col("spans")
    return unpack_columns(
        joined, text=when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    doc_matches = find_contamination(docs, benchmark, window_words)
    return materialize(
        doc_matches.filter("n_hit > 0").select("key", "spans"), "contaminated"
    )


def _normalized_words() -> Column:
    return extract_words(ascii_lower(null_to_empty("text")), f"[^{_SEPARATORS}]+")


def _window_hash() -> Column:
    return xxhash64("window").alias("hash")


def _window_text() -> Column:
    return concat_ws(" ", "window").alias("phrase")


def _find_candidate_windows(
    docs: DataFrame, benchmark_windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return hash-matched windows, plus each document's first so clean documents are retained."""
    tokenized = docs.select(
        document_key().alias("key"), _normalized_words().alias("words")
    ).select("*", size("words").alias("n_words"), explode(lit(lengths)).alias("length"))
    hashes = benchmark_windows.select("hash", lit(True).alias("is_known")).distinct()
    candidates = (
        explode_word_windows(tokenized, col("length"))
        .select("*", _window_hash())
        .join(broadcast(hashes), "hash", "left")
        .filter("is_known OR start = 1")
        .select("key", "n_words", "start", _window_text())
    )
    return materialize(candidates, "suspect-windows")


def _merge_consecutive_positions(positions: Column) -> Column:
    """Merge sorted positions into contiguous (`first`, `last`) spans."""

    def boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return zip_with(
        boundaries(-1),
        boundaries(1),
        lambda a, b: struct(a.alias("first"), b.alias("last")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def keep_outside_spans(words: Column) -> Column:
        prev_ends = array_prepend(spans["last"], 0)
        next_starts = array_append(spans["first"], size(words) + 1)
        return flatten(
            zip_with(
                prev_ends, next_starts, lambda a, b: F.slice(words, a + 1, b - a - 1)
            )
        )

    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    raw_words = extract_words(text, f"[^{_SEPARATORS}]+[{_SEPARATORS}]*")
    return concat_ws("", leading_separators, let(raw_words, keep_outside_spans))
