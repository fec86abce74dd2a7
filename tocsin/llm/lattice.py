"""Subword segmentation lattices, vectorized over batches of words."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa


class PieceTrie:
    """A trie that finds all occurrences of vocabulary pieces in a byte string."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        nodes = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        # The edge at index n, keyed by parent node and byte, leads to node n + 1.
        self._branches = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(self, data: np.ndarray, max_ends: np.ndarray) -> list[np.ndarray]:
        """Return the starts, ends and piece ids of all matches with `end <= max_ends[start]`."""
        starts = ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            nodes = self._branches.get_indexer(nodes << 8 | data[ends]) + 1
            ends = ends + 1
            piece_ids = self._piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append((starts[terminal], ends[terminal], piece_ids[terminal]))
            active = np.flatnonzero((nodes > 0) & (ends < max_ends[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        return [np.concatenate(column) for column in zip(*matches, strict=True)]


class Lattice:
    """A segmentation lattice of space-prefixed words. Nodes are byte boundaries; edges are pieces.

    `scores` are the pieces' natural log probabilities. Every single byte must be a piece.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, scores: np.ndarray) -> None:
        word_bytes = words.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b" " + b" ".join(word_bytes), np.uint8)
        lengths = np.array([len(word) + 1 for word in word_bytes])
        word_ids = np.arange(len(lengths))
        word_ends = np.cumsum(lengths)
        byte_to_word = np.repeat(word_ids, lengths)
        starts, ends, self._pieces = trie.occurrences(data, word_ends[byte_to_word])

        # A word of n bytes gets n + 1 nodes, so that no two words share a node.
        self._words = byte_to_word[starts]
        self._sources, self._targets = starts + self._words, ends + self._words
        self._first = word_ends - lengths + word_ids
        self._last = word_ends + word_ids
        self._weights = scores[self._pieces]
        self._vocabulary_size = len(scores)

    def log_marginals(self) -> np.ndarray:
        """Return each word's log probability, marginalized over all segmentations."""
        return self._sweep(self._first, self._sources, self._targets)[self._last]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count by forward-backward, weighted by `word_counts`."""
        forward = self._sweep(self._first, self._sources, self._targets)
        backward = self._sweep(self._last, self._targets, self._sources)
        edge_log_probs = (
            forward[self._sources] + self._weights + backward[self._targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self._last][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], self._vocabulary_size
        )

    def _sweep(
        self, start_nodes: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return, for each node, the log of the total path weight from its word's start node.

        All words advance together, one byte per step. A node's outgoing edges have distinct
        targets, so no node is written twice in the same step.
        """
        steps = np.abs(sources - start_nodes[self._words])
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = self._weights[order]
        log_totals = np.full(self._last[-1] + 1, -np.inf)
        log_totals[start_nodes] = 0.0
        for start, stop in pairwise([0, *np.cumsum(np.bincount(steps)).tolist()]):
            step_targets = targets[start:stop]
            incoming = log_totals[sources[start:stop]] + weights[start:stop]
            log_totals[step_targets] = np.logaddexp(log_totals[step_targets], incoming)
        return log_totals
