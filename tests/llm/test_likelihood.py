from __future__ import annotations

import math
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tocsin.llm.lattice import Lattice, PieceTrie
from tocsin.llm.likelihood import (
    adapt_piece_model,
    build_piece_model,
    read_piece_model,
    with_log_likelihood,
)
from tocsin.llm.queries import PIECE_MODEL_FILE, document_likelihoods
from tocsin.llm.vocabularies import resolve_vocabulary_path
from tocsin.llm.word_counts import count_words, score_with_word_model

MODEL = build_piece_model(
    {b" a": 5, b"ab": 4, b" ab": 3, b"ba": 2, b"aba": 2, b"a": 6, b"b a": 1}
)
SCORES = dict(zip(MODEL.pieces, MODEL.scores))


def _enumerate_segmentations(data: bytes) -> Iterator[list[bytes]]:
    if not data:
        yield []
    for piece in filter(data.startswith, MODEL.pieces):
        yield from (
            [piece, *rest] for rest in _enumerate_segmentations(data[len(piece) :])
        )


def _segmentation_probability(pieces: list[bytes]) -> float:
    return math.exp(sum(SCORES[piece] for piece in pieces))


def _marginal_probability(word: str) -> float:
    return sum(
        map(_segmentation_probability, _enumerate_segmentations(f" {word}".encode()))
    )


def _score_with_word_model(
    train_texts: list[str | None], text: str | None
) -> tuple[int, int, float]:
    counts = Counter(
        token for doc in train_texts for token in [*words(lower(doc)), None]
    )
    return _score_from_counts(counts, text)


def _score_from_counts(counts: Counter, text: str | None) -> tuple[int, int, float]:
    tokens = [*words(lower(text)), None]
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def _serialize_unigram_model(probabilities: dict[str, float]) -> bytes:
    """Serialize a synthetic SentencePiece protobuf with each piece's text, score and type."""
    normal_type, unknown_type = 1, 2

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        encoded = text.encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(encoded),
            encoded,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    pieces = (
        serialize_piece(text, math.log(prob), normal_type)
        for text, prob in probabilities.items()
    )
    return serialize_piece("<unk>", 0.0, unknown_type) + b"".join(pieces)


def test_lattice_uses_scores_from_unigram_model_file(spark, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        _serialize_unigram_model({"▁ab": 0.4, "▁a": 0.3, "b": 0.2, "▁": 0.1, "z": 1e-9})
    )
    model = read_piece_model(str(path))
    (row,) = with_log_likelihood(documents(spark, [(1, "ab")]), model).collect()
    expected = math.log10((0.4 + 0.3 * 0.2) * math.exp(model.end_score))
    assert row.score == pytest.approx(expected, abs=1e-3)


def test_scores_sum_over_all_segmentations(spark):
    texts = ["abababa", "AB\tba  é", "b a", "", None]
    scored_rows = with_log_likelihood(
        documents(spark, enumerate(texts)), MODEL
    ).collect()
    for row in scored_rows:
        marginals = [_marginal_probability(word) for word in words(lower(row.text))]
        expected = math.log10(math.prod(marginals) * math.exp(MODEL.end_score))
        assert row.score == pytest.approx(expected)


def test_expected_piece_counts_match_brute_force():
    counts = {"abab": 3, "a": 2, "baé": 1}
    expected = Counter()
    for word, count in counts.items():
        for pieces in _enumerate_segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += (
                    count
                    * _segmentation_probability(pieces)
                    / _marginal_probability(word)
                )
    lattice = Lattice(pa.array(list(counts)), PieceTrie(MODEL.pieces), MODEL.scores)
    actual = lattice.expected_uses(np.array(list(counts.values())))
    assert actual.tolist() == pytest.approx([expected[piece] for piece in MODEL.pieces])


def test_adaptation_improves_held_out_score_and_keeps_edge_case_scores_finite(spark):
    pretrained = read_piece_model(resolve_vocabulary_path(PIECE_MODEL_FILE))
    adapted = adapt_piece_model(
        pretrained, count_words(documents(spark, [(0, generate_text(1, 20_000))]))
    )
    assert np.exp(adapted.scores).sum() + math.exp(adapted.end_score) == pytest.approx(
        1
    )

    held_out_df = documents(spark, [(0, generate_text(2, 300))])
    before, after = (
        with_log_likelihood(held_out_df, m).collect()[0].score
        for m in (pretrained, adapted)
    )
    assert after > 0.7 * before
    scored_rows = with_log_likelihood(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), adapted
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        -math.inf < row.score < 0 for row in scored_rows
    )


@pytest.mark.parametrize("common_words_bytes", [0, 3_000])
def test_word_model_matches_reference_for_each_lookup_strategy(
    spark, common_words_bytes
):
    rows = make_edge_case_rows()
    train_rows = [*make_edge_case_rows()[:8], (0, generate_text(5, 5_000))]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "text AS given"
    )
    counts_df = count_words(documents(spark, train_rows))
    scored_rows = score_with_word_model(
        docs, counts_df, common_words_bytes=common_words_bytes
    ).collect()
    assert Counter((row.doc_id, row.given) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        expected = _score_with_word_model([text for _, text in train_rows], row.given)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
        assert row.number == "my number"


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = documents(spark, [])
    counts_df = count_words(empty_df)
    assert adapt_piece_model(MODEL, counts_df).scores == pytest.approx(MODEL.scores)
    (row,) = score_with_word_model(documents(spark, [(1, "a b")]), counts_df).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == _score_with_word_model(
        [], "a b"
    )
    assert score_with_word_model(
        with_log_likelihood(empty_df, MODEL), counts_df
    ).isEmpty()


def test_report_trains_on_80_percent_split(spark, sample_dir, sample_documents):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    train_texts = (texts[doc_id] for doc_id in texts.keys() - held_out_ids)
    counts = Counter(
        token for text in train_texts for token in [*words(lower(text)), None]
    )
    report = document_likelihoods(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    assert {row.train_tokens for row in report} == {counts.total()}
    for row in report:
        assert row.held_out == (row.doc_id in held_out_ids)
        expected = _score_from_counts(counts, texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
