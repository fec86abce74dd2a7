"""Text likelihood under a unigram subword model, marginalized over all segmentations.

A text is modeled as space-prefixed words, with A-Z lowercased, followed by end-of-text. Pieces
never cross word boundaries, so a text's lattice is the concatenation of its word lattices.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tocsin.llm.batches import (
    ArrowCache,
    WorkerSingleton,
    split_words,
    split_ranges_by_size,
    apply_text_udf,
)
from tocsin.llm.lattice import Lattice, PieceTrie
from tocsin.llm.word_counts import WordCounts

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_DEFAULT_END_PROBABILITY = 1e-3
_LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """A unigram model with natural log probabilities for the `pieces` and for end-of-text."""

    pieces: list[bytes]
    scores: np.ndarray
    end_score: float


def build_piece_model(weights: Mapping[bytes, float]) -> PieceModel:
    """Build a model by normalizing the piece `weights`.

    The minimum weight is added to every single-byte piece so that any text can be segmented.
    """
    smoothed = Counter(weights)
    min_weight = min(weights.values())
    smoothed.update({bytes([byte]): min_weight for byte in range(256)})
    probs = np.array(list(smoothed.values())) / smoothed.total()
    end_prob = _DEFAULT_END_PROBABILITY
    return PieceModel(
        list(smoothed), np.log(probs * (1 - end_prob)), math.log(end_prob)
    )


def read_piece_model(path: str) -> PieceModel:
    """Load pieces and scores from a SentencePiece model file.

    Unigram scores are log probabilities. BPE scores are only integer ranks, so BPE pieces are
    weighted by Zipf's law instead.
    """
    processor = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ids = [
        i
        for i in range(len(processor))
        if not any(check(i) for check in reserved_checks)
    ]
    scores = np.array([processor.get_score(i) for i in ids])
    is_ranked = np.array_equal(scores, scores.round())
    weights = 1 / np.arange(1, len(ids) + 1) if is_ranked else np.exp(scores)
    pieces = [processor.id_to_piece(i).replace(_WORD_START, " ").encode() for i in ids]
    return build_piece_model(dict(zip(pieces, weights.tolist(), strict=True)))


def adapt_piece_model(
    model: PieceModel, counts: WordCounts, prior_count: float = 10_000
) -> PieceModel:
    """Refit the piece scores to a corpus with one expectation-maximization (EM) step.

    All words in `counts` are used. The existing scores act as a prior worth `prior_count` piece
    occurrences, so no piece gets zero probability and an empty corpus leaves the model unchanged.
    """
    trie = WorkerSingleton(counts.table.sparkSession, partial(PieceTrie, model.pieces))
    partial_counts = counts.table.mapInArrow(
        partial(_compute_expected_counts, trie, model.scores),
        "piece BIGINT, uses DOUBLE",
    )
    piece_ids, expected_counts = (
        partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    piece_counts = prior_count * np.exp(model.scores)
    piece_counts[piece_ids.to_numpy()] += expected_counts.to_numpy()
    end_count = prior_count * math.exp(model.end_score) + counts.texts
    total = piece_counts.sum() + end_count
    return PieceModel(
        model.pieces, np.log(piece_counts / total), math.log(end_count / total)
    )


def with_log_likelihood(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `score`: the log10 probability of `text`, marginalized over all segmentations.

    The score is always finite; null or empty text gets the end-of-text probability. Rows are
    scored independently, without a shuffle, so ids may be null or duplicated.
    """
    scores = apply_text_udf(
        docs.sparkSession, partial(_LikelihoodScorer, model), "DOUBLE"
    )
    return docs.withColumn("score", scores)


class _LikelihoodScorer:
    def __init__(self, model: PieceModel) -> None:
        trie = PieceTrie(model.pieces)
        self._end_score = model.end_score
        self._of_words = ArrowCache(
            lambda words: Lattice(words, trie, model.scores).log_marginals(),
            pa.float64(),
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        log_probs = (
            words.sums(self._of_words(words.distinct).to_numpy()) + self._end_score
        )
        return pa.array(log_probs / math.log(10))


def _compute_expected_counts(
    trie: WorkerSingleton, scores: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(len(scores))
    for batch in batches:
        words = batch["word"]
        word_counts = batch["count"].to_numpy()
        for start, stop in split_ranges_by_size(
            pc.binary_length(words).to_numpy(), _LATTICE_BYTES
        ):
            piece_counts += Lattice(
                words[start:stop], trie.get(), scores
            ).expected_uses(word_counts[start:stop])
    piece_ids = np.flatnonzero(piece_counts)
    yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})
