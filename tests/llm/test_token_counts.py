from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan
from tocsin.llm import batches
from tocsin.llm.queries import TOKENIZER_FILE, document_token_counts
from tocsin.llm.token_counts import BpeMerges, TokenCounter, with_token_counts
from tocsin.llm.vocabularies import resolve_vocabulary_path


def _count_tokens(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_bpe_merges_by_lowest_rank_then_leftmost_position():
    vocabulary = {
        symbol: token_id for token_id, symbol in enumerate("a b c bc ab aa abc".split())
    }
    merges = BpeMerges({"vocab": vocabulary, "merges": ["b c", "a b", "a a", "ab c"]})
    expected = {"": 0, "a": 1, "ab": 1, "abc": 2, "aaa": 2, "aaaa": 2}
    assert {piece: merges.count(piece) for piece in expected} == expected


@pytest.mark.parametrize("vocabulary", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_counter_matches_tokenizer_on_arbitrary_text(vocabulary):
    tokenizer_json = Path(resolve_vocabulary_path(vocabulary)).read_text(
        encoding="utf-8"
    )
    counter = TokenCounter(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = strategies.sampled_from(
        [" ", "\n", "'s", "The", "\u0301", "<|endoftext|>", "1"]
    )
    texts = strategies.lists(fragments | strategies.text(max_size=6)).map("".join)

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(strategies.lists(texts, min_size=1, max_size=4))
    def assert_counts_match(batch):
        assert counter(pa.array(batch)).to_pylist() == [
            _count_tokens(tokenizer, text) for text in batch
        ]

    assert_counts_match()


def test_with_token_counts_handles_edge_cases_and_preserves_columns(spark):
    path = resolve_vocabulary_path(TOKENIZER_FILE)
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    tokenizer = Tokenizer.from_file(path)
    result_df = with_token_counts(docs_df, path)
    assert result_df.columns == [*docs_df.columns, "n_tokens"]
    expected = [(doc_id, _count_tokens(tokenizer, text)) for doc_id, text in rows]
    assert_rows(result_df.select("doc_id", "n_tokens"), expected)
    assert with_token_counts(documents(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(
        Path(resolve_vocabulary_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        with_token_counts(documents(spark, []), str(tmp_path / "other.json"))


def test_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 200)
    cache_misses = []

    def parse_ints(keys: pa.Array) -> list[int]:
        cache_misses.extend(keys.to_pylist())
        return list(map(int, keys.to_pylist()))

    cache = batches.ArrowCache(parse_ints, pa.int32())
    for expected in (range(5), range(60), range(70, -1, -1), []):
        assert cache(pa.array(map(str, expected), pa.string())).to_pylist() == list(
            expected
        )
    assert (cache_misses.count("0"), cache_misses.count("59")) == (1, 2)


def test_document_token_counts_matches_tokenizer_without_shuffle(
    spark, sample_dir, sample_documents
):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    expected = []
    for doc in sample_documents:
        count = _count_tokens(tokenizer, doc["text"])
        expected.append(
            (doc["doc_id"], len((doc["text"] or "").encode()), count, count > 2048)
        )
    report_df = document_token_counts(spark, sample_dir)
    assert_rows(report_df, expected)
    assert "Exchange" not in get_physical_plan(report_df)
