"""Exact corpus word counts, and a smoothed unigram model used as a baseline for other models.

Words are split on ASCII whitespace, and only ASCII letters are lowercased. Each text ends with an
end-of-sequence (EOS) token that is distinct from every word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from tocsin.llm.batches import split_words, apply_text_udf, slice_text_batches
from tocsin.llm.rows import pack_columns, unpack_columns
from tocsin.llm.text import null_to_empty
from tocsin.operators.joins import join_skewed, estimate_size_bytes
from tocsin.storage import materialize

COMMON_WORDS_BYTES = 24 << 20
_LOOKUP_SCHEMA = (
    "STRUCT<n_words BIGINT, n_known BIGINT, gain DOUBLE, others ARRAY<STRING>>"
)


@dataclass(frozen=True)
class WordCounts:
    """A materialized `table` of (`word`, `count`) rows, plus corpus totals."""

    table: DataFrame
    texts: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        return self.words + self.texts

    @property
    def distinct_tokens(self) -> int:
        return self.distinct_words + (self.texts > 0)


def count_words(docs: DataFrame) -> WordCounts:
    """Count words in all rows, including duplicates, pre-aggregating before the shuffle."""
    partial_counts_df = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        _compute_partial_counts, "word STRING, count BIGINT"
    )
    counts_df = partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    table = materialize(counts_df, "word-counts")
    n_words, n_distinct_words = table.agg(F.sum("count"), count("*")).first()
    return WordCounts(table, docs.count(), n_words or 0, n_distinct_words)


def score_with_word_model(
    docs: DataFrame,
    counts: WordCounts,
    smoothing: float = 0.5,
    common_words_bytes: int = COMMON_WORDS_BYTES,
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score`.

    The score is the log10 probability of the tokens with `smoothing` added to every count. All
    out-of-vocabulary (OOV) words share one entry. The most frequent words, up to
    `common_words_bytes`, are looked up in memory by each task and the rest through a join, so the
    vocabulary can be any size.

    Rows are scored independently, regardless of their ids. An empty text has only the EOS token.
    """
    min_count = _find_common_word_threshold(counts.table, common_words_bytes)
    common = counts.table.filter(col("count") >= min_count).toArrow()
    lookup = apply_text_udf(
        docs.sparkSession,
        lambda: partial(_look_up_common_words, common, smoothing),
        _LOOKUP_SCHEMA,
    )
    common_scores_df = materialize(
        pack_columns(docs, found=lookup).select(
            col("row").withField("text", lit("")).alias("row"),
            monotonically_increasing_id().alias("number"),
            "found.*",
        ),
        "word-lookups",
    )

    unmatched_df = common_scores_df.select("number", explode("others").alias("word"))
    rare_scores_df = (
        join_skewed(
            unmatched_df, counts.table.filter(col("count") < min_count), ["word"]
        )
        .groupBy("number")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(1 + col("count") / smoothing)).alias("rare_gain"),
        )
    )

    # Every token starts at the OOV log probability, and in-vocabulary tokens add a gain to it.
    oov_log_prob = math.log10(
        smoothing / (counts.tokens + smoothing * (counts.distinct_tokens + 1))
    )
    eos_gain = math.log10(1 + counts.texts / smoothing)
    n_tokens = col("n_words") + 1
    return unpack_columns(
        common_scores_df.join(rare_scores_df, "number", "left"),
        n_tokens=n_tokens,
        n_known=col("n_known") + zeroifnull("n_rare") + int(counts.texts > 0),
        base_score=n_tokens * oov_log_prob
        + col("gain")
        + zeroifnull("rare_gain")
        + eos_gain,
    ).drop("text")


def _compute_partial_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _find_common_word_threshold(table: DataFrame, budget_bytes: int) -> int:
    """Return a count threshold such that the words at or above it fit in `budget_bytes`."""
    log_bucket = floor(4 * log2("count"))
    buckets = (
        table.groupBy(log_bucket)
        .agg(F.max("count"), estimate_size_bytes(table))
        .collect()
    )
    for _, max_count, bucket_bytes in sorted(buckets, reverse=True):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return max_count + 1
    return 1


def _look_up_common_words(
    common: pa.Table, smoothing: float, texts: pa.Array
) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    indices = pc.index_in(common["word"], words.distinct).fill_null(-1).to_numpy()
    counts = np.zeros(len(words.distinct), np.int64)
    counts[indices[indices >= 0]] = common["count"].to_numpy()[indices >= 0]

    n_known = words.sums(np.sign(counts))
    unmatched_words = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(words.lengths - n_known)).astype(np.int32),
        words.distinct.take(words.codes[counts[words.codes] == 0]),
    )
    gain = words.sums(np.log10(1 + counts / smoothing))
    return pa.StructArray.from_arrays(
        [words.lengths.astype(np.int64), n_known, gain, unmatched_words],
        names=["n_words", "n_known", "gain", "others"],
    )
