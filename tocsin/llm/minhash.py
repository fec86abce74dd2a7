"""MinHash signatures and task-local verification of candidate pairs.

Verification follows BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012): signatures are compared
in batches, a pair is pruned as soon as its similarity is very unlikely to reach the threshold,
and the remaining pairs are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tocsin.llm.batches import split_words

_HASHES_PER_BATCH = 32
_SHINGLES_PER_BATCH = 512
# An odd constant with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinHash:
    """MinHash LSH with a false negative rate of at most `miss_probability` at Jaccard `threshold`.

    Half of the error budget sets the number of bands, and half sets the pruning cutoffs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-5,
        band_hashes: int = 7,
        seed: int = 0,
    ) -> None:
        if not (0 < threshold <= 1 and 0 < miss_probability < 1):
            raise ValueError("threshold and miss_probability lie between 0 and 1")
        if shingle_words < 1 or not 1 <= band_hashes <= 8:
            raise ValueError(
                "a shingle has at least one word, and a band 1 to 8 hashes"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.band_hashes = band_hashes
        self.bands = 1
        if threshold < 1:
            band_miss_prob = 1 - threshold**band_hashes
            self.bands = math.ceil(math.log(miss_probability / 2, band_miss_prob))
        self.hashes = self.bands * band_hashes
        self._multipliers = np.array(
            [xxhash.xxh32_intdigest(b"%d" % n, seed) | 1 for n in range(self.hashes)],
            np.uint32,
        )

        # At the threshold, a match count's probability is at most its posterior / (1 - threshold).
        batch_ends = [
            *range(_HASHES_PER_BATCH, self.hashes, _HASHES_PER_BATCH),
            self.hashes,
        ]
        min_posterior = miss_probability / 2 * (1 - threshold) / len(batch_ends)
        self._batches = [
            (start, end, min_required_matches(end, threshold, min_posterior))
            for start, end in pairwise([0, *batch_ends])
        ]

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's `n_shingles` and `signature` (one byte per hash)."""
        words = split_words(pc.ascii_lower(texts))
        word_bytes = words.distinct.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            words.codes
        ]
        results = [
            self._signed(word_hashes[a:b]) for a, b in pairwise(words.offsets.tolist())
        ]
        return pa.array(
            results, pa.struct({"n_shingles": pa.int64(), "signature": pa.binary()})
        )

    def _signed(self, word_hashes: np.ndarray) -> tuple[int, bytes | None]:
        if not len(word_hashes):
            return 0, None
        count = max(len(word_hashes) - self.shingle_words + 1, 1)
        shingles = np.zeros(count, np.uint64)
        for offset in range(min(self.shingle_words, len(word_hashes))):
            shingles = (
                shingles + word_hashes[offset : offset + count]
            ) * _HASH_MULTIPLIER
        shingles.sort()
        # Multiplying by an odd number permutes the odd 32-bit integers.
        keys = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(self.hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, count, _SHINGLES_PER_BATCH):
            permuted = (
                keys[start : start + _SHINGLES_PER_BATCH, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        signature = (min_hashes * _HASH_MULTIPLIER >> 56).astype(np.uint8)
        return 1 + np.count_nonzero(shingles[1:] != shingles[:-1]), signature.tobytes()

    def plausible(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate rows that may reach the threshold with row `query`, best first."""
        matches = np.zeros(len(candidates), np.int64)
        for start, end, min_matches in self._batches:
            if not len(candidates):
                break
            matches += (
                signatures[candidates, start:end] == signatures[query, start:end]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set of `text`, which must contain at least one word."""
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def merged_labels(
        self,
        texts: Sequence[bytes],
        signatures: Sequence[bytes],
        labels: Sequence[int],
        n_queries: int,
        compare_queries: bool,
    ) -> np.ndarray:
        """Link the first `n_queries` texts to near-duplicates among the remaining texts.

        If `compare_queries` is set, the query texts are also compared with each other. Texts that
        share a label are already connected and are never compared. Returns the minimum label in
        each text's connected component.
        """
        labels = np.array(labels)
        signature_matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(labels), self.hashes
        )
        padded = np.zeros((len(labels), self.bands, 8), np.uint8)
        padded[:, :, : self.band_hashes] = signature_matrix.reshape(
            len(labels), self.bands, -1
        )
        bands = padded.view(np.uint64)[:, :, 0]
        get_shingles = cache(lambda row: self.shingles(texts[row]))

        for query in range(n_queries):
            start = query + 1 if compare_queries else n_queries
            unconnected = start + np.flatnonzero(labels[start:] != labels[query])
            candidates = unconnected[(bands[unconnected] == bands[query]).any(axis=1)]
            for candidate in self.plausible(
                signature_matrix, query, candidates
            ).tolist():
                low, high = sorted((labels[query], labels[candidate]))
                if low != high and self.are_similar(
                    get_shingles(query), get_shingles(candidate)
                ):
                    labels[labels == high] = low
        return labels


def min_required_matches(n_hashes: int, threshold: float, min_posterior: float) -> int:
    """Return the fewest matches for which P(similarity >= `threshold`) reaches `min_posterior`.

    Under a uniform prior, m matches among n hashes give the posterior Beta(m + 1, n - m + 1). Its
    mass above t equals the CDF of Binomial(n + 1, t) at m.
    """
    if threshold == 1:
        return n_hashes
    trials, posterior = n_hashes + 1, 0.0
    for matches in range(n_hashes):
        failures = trials - matches
        log_binom_coeff = (
            math.lgamma(trials + 1)
            - math.lgamma(matches + 1)
            - math.lgamma(failures + 1)
        )
        log_prob = matches * math.log(threshold) + failures * math.log1p(-threshold)
        posterior += math.exp(log_binom_coeff + log_prob)
        if posterior >= min_posterior:
            return matches
    return n_hashes
