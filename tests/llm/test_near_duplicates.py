from __future__ import annotations

import math
import random
from itertools import combinations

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
from tests.support import assert_rows, collect_row_counts
from tocsin.llm.minhash import MinHash, min_required_matches
from tocsin.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def _make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def _apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def _build_corpus() -> list[str]:
    """Build near-threshold variants, duplicates, a chain, boilerplate and unrelated texts."""
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 60)
    variants = [_apply_random_edits(base, seed % 7, seed) for seed in range(90)]
    subvariants = [
        _apply_random_edits(text, 1, -seed) for seed, text in enumerate(variants[::3])
    ]
    chain = [_make_numbered_text(start, start + 100) for start in range(0, 200, 5)]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(seed, 1 + seed % 25)}"
        for seed in range(100, 180)
    ]
    at_threshold = [
        _make_numbered_text(1_000, 1_022),
        _make_numbered_text(1_000, 1_019),
    ]
    below_threshold = [
        _make_numbered_text(2_000, 2_021),
        _make_numbered_text(2_000, 2_018),
    ]
    others = [
        "A b",
        "a\nB",
        "a b c",
        "É",
        "é",
        "",
        "",
        None,
        *(generate_text(n, 40) for n in range(3, 20)),
    ]
    texts = [
        *variants,
        *subvariants,
        *chain,
        *boilerplate_texts,
        *at_threshold,
        *below_threshold,
        *others,
    ]
    random.Random(0).shuffle(texts)
    return texts


def _brute_force_groups(texts: list[str | None]) -> list[tuple]:
    word_lists = [words(lower(text)) for text in texts]
    shingles = [
        {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1)) if w}
        for w in word_lists
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 85 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def _compute_signatures(minhash: MinHash, texts: list[str]) -> np.ndarray:
    signatures = minhash.sign(pa.array(texts)).field("signature").to_pylist()
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(texts), -1)


def test_pruning_bound_matches_posterior_tail():
    def posterior_tail(matches: int) -> float:
        grid = (np.arange(100_000) + 0.5) / 100_000
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(64, 0.8, 1e-4)
    assert posterior_tail(min_matches - 1) < 1e-4 <= posterior_tail(min_matches)


def test_signature_matches_follow_binomial_distribution():
    minhash = MinHash(shingle_words=1)
    match_rates = []
    for start in range(0, 400_000, 1_000):
        texts = [
            _make_numbered_text(start, start + 90),
            _make_numbered_text(start + 10, start + 100),
        ]
        signature_a, signature_b = _compute_signatures(minhash, texts)
        match_rates.append((signature_a == signature_b).mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.005)
    assert np.std(match_rates) == pytest.approx(
        math.sqrt(0.8 * 0.2 / minhash.hashes), rel=0.15
    )


def test_prunes_dissimilar_candidates_and_keeps_those_at_threshold():
    minhash = MinHash(shingle_words=1)
    texts = [_make_numbered_text(0, stop) for stop in (100, 50, 80, 30, 95)]
    assert minhash.plausible(
        _compute_signatures(minhash, texts), 0, np.arange(1, 5)
    ).tolist() == [4, 2]


@pytest.mark.parametrize("block_bytes", [10_000_000, 25_000])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_bytes):
    texts = _build_corpus()
    docs = documents(spark, enumerate(texts))
    minhash = MinHash(shingle_words=3, threshold=0.85)
    groups_df = find_near_duplicate_groups(docs, minhash, block_bytes)
    assert_rows(groups_df.select(RESULT_COLUMNS), _brute_force_groups(texts))


def test_keeps_one_row_per_duplicate_group(spark):
    distinct_rows = list(dict.fromkeys(make_edge_case_rows()))
    long_near_duplicate = (
        99,
        _apply_random_edits(generate_text(0, 60_000), 100, seed=1),
    )
    duplicates = [
        (None, "ONE"),
        (98, "one"),
        long_near_duplicate,
        (None, None),
        (1, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *duplicates])
    )
    expected_df = with_conflicting_columns(documents(spark, distinct_rows))
    assert collect_row_counts(drop_near_duplicates(docs)) == collect_row_counts(
        expected_df
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
