"""Count byte-pair encoding (BPE) tokens without materializing them."""

from __future__ import annotations

import json
import re
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tocsin.llm.batches import (
    ArrowCache,
    EncodedWords,
    decode_texts,
    slice_texts,
    split_words,
    apply_text_udf,
)
from tocsin.llm.vocabularies import load_tokenizer, encodes_words_independently

# Tokenizer options that make the token count differ from plain BPE merging.
_UNSUPPORTED_MODEL_OPTIONS = (
    "byte_fallback",
    "continuing_subword_prefix",
    "dropout",
    "ignore_merges",
    "unk_token",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("lstrip", "normalized", "rstrip", "single_word")
_SPLIT_BATCH_BYTES = 1 << 20


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of `text` under the given BPE tokenizer JSON file.

    BOS and EOS tokens are not added, and a special token inside a text counts as one. A null or
    empty text has 0 tokens. Rows are counted independently, without a shuffle, so document ids may
    be null or duplicated.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _check_supported(json.loads(tokenizer_json))
    counts = apply_text_udf(
        docs.sparkSession, partial(TokenCounter, tokenizer_json), "BIGINT"
    )
    return docs.withColumn("n_tokens", counts)


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or not config["pre_tokenizer"]:
        raise ValueError("counting needs a byte-pair model with a pre-tokenizer")
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"cannot count for a tokenizer that uses {', '.join(unsupported)}"
        )


class BpeMerges:
    """The ranked merge rules of a BPE model."""

    def __init__(self, model: dict) -> None:
        vocab = self._symbols = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        # Sentinel symbol that never merges. It marks the linked list's ends and removed nodes.
        self._nothing = max(vocab.values()) + 1
        self._ranks: list[dict[int, int]] = [{} for _ in range(self._nothing + 1)]
        self._products: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left]][vocab[right]] = rank
            self._products.append(vocab[left + right])

    def count(self, piece: str) -> int:
        """Count the tokens in `piece` as its initial symbols minus the merges applied.

        Symbols form a doubly linked list, and a heap orders adjacent pairs by rank and position.
        Pairs invalidated by a merge stay in the heap and are skipped when popped (lazy deletion),
        so a piece of n symbols takes O(n log n).
        """
        ranks, sentinel = self._ranks, self._nothing
        char_ids = map(self._symbols.get, [*piece[:-1], piece[-1:] + self._suffix])
        symbols = [
            sentinel,
            *(symbol for symbol in char_ids if symbol is not None),
            sentinel,
        ]
        num_symbols = len(symbols) - 2
        prev_pos = list(range(-1, num_symbols + 1))
        next_pos = list(range(1, num_symbols + 3))
        heap = [
            (rank, pos)
            for pos in range(1, num_symbols)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)

        num_merges = 0
        while heap:
            rank, pos = heappop(heap)
            successor = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[successor]) != rank:
                continue
            num_merges += 1
            merged_symbol = symbols[pos] = self._products[rank]
            symbols[successor] = sentinel
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(merged_symbol)) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[merged_symbol].get(symbols[right])) is not None:
                heappush(heap, (rank, pos))
        return num_symbols - num_merges


class TokenCounter:
    """Counts tokens in batches of texts, using the tokenizer only to normalize and pre-tokenize."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = load_tokenizer(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._normalized = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        merges = BpeMerges(config["model"])
        self._of_pieces = ArrowCache(
            lambda pieces: list(map(merges.count, decode_texts(pieces))), pa.int32()
        )
        self._of_words = (
            ArrowCache(self._counts, pa.int32())
            if encodes_words_independently(tokenizer)
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._of_words:
            words = split_words(texts)
            counts = words.sums(self._of_words(words.distinct).to_numpy())
        else:
            counts = np.concatenate(
                list(map(self._counts, slice_texts(texts, _SPLIT_BATCH_BYTES)))
            )
        return pa.array(counts, pa.int64())

    def _counts(self, texts: pa.Array) -> np.ndarray:
        segments_per_text = [self._special.split(text) for text in decode_texts(texts)]
        pieces_per_text = [
            [
                piece
                for segment in segments
                for piece, _ in self._split(self._normalized(segment))
            ]
            for segments in segments_per_text
        ]
        pieces = EncodedWords(pa.array(pieces_per_text, pa.list_(pa.string())))
        special_token_counts = np.array(
            [len(segments) - 1 for segments in segments_per_text], np.int32
        )
        return (
            pieces.sums(self._of_pieces(pieces.distinct).to_numpy())
            + special_token_counts
        )
