from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows
from tocsin.llm.queries import TOKENIZER_FILE, token_shard_round_trip
from tocsin.llm.shard_format import ShardLayout, ShardReader, ShardWriter
from tocsin.llm.token_shards import read_token_shards, write_token_shards
from tocsin.llm.vocabularies import resolve_vocabulary_path


def _serialize_shard(token_ids: np.ndarray, layout: ShardLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, layout, level=3)
    for doc_id, doc_tokens in enumerate(np.array_split(token_ids, 7)):
        writer.add(pa.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [2, 4])
def test_shard_reader_supports_random_access(id_bytes, plane_bits):
    layout = ShardLayout(id_bytes, plane_bits, chunk_ids=64)
    token_ids = (
        np.random.default_rng(1).integers(0, 256**id_bytes, 1003).astype(layout.dtype)
    )
    for chunk_size in (64, 61, 1003, 5000):
        reader = ShardReader(
            pa.BufferReader(
                _serialize_shard(
                    token_ids, ShardLayout(id_bytes, plane_bits, chunk_size)
                )
            )
        )
        for start, stop in [
            (0, 1003),
            (0, 0),
            (63, 65),
            (64, 128),
            (1000, 1003),
            (500, 501),
        ]:
            assert reader.ids(start, stop).tolist() == token_ids[start:stop].tolist()


def test_bit_planes_compress_small_ids_better_than_plain_zstd():
    token_ids = np.random.default_rng(1).integers(0, 512, 100_000).astype("<u4")
    baseline_size = len(zstandard.ZstdCompressor(3).compress(token_ids.tobytes()))
    assert (
        len(_serialize_shard(token_ids, ShardLayout(4, 1, 1 << 16)))
        < 0.85 * baseline_size
    )


def test_detects_truncated_and_corrupt_shards():
    # The corruption in this test is synthetic.
    shard_bytes = _serialize_shard(np.arange(500, dtype="<u2"), ShardLayout(2, 8, 256))
    with pytest.raises(ValueError, match="cut off"):
        ShardReader(pa.BufferReader(shard_bytes[:-1]))
    corrupt_bytes = shard_bytes[:40] + bytes([shard_bytes[40] ^ 1]) + shard_bytes[41:]
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(corrupt_bytes)).ids(0, 10)


@pytest.mark.parametrize(
    ("vocabulary", "end_id", "plane_bits"),
    [(TOKENIZER_FILE, 2, 8), ("byte_bpe_50k.json", 70_000, 1)],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, end_id, plane_bits
):
    path = str(tmp_path / "my shärds")
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    manifest_df = write_token_shards(
        docs_df,
        path,
        resolve_vocabulary_path(vocabulary),
        end_id,
        plane_bits,
        chunk_ids=999,
        shards=4,
    )
    stored_rows = sorted(
        read_token_shards(spark, path).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == Counter(
        expected
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    assert manifest_df.count() == 4


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    docs_df = documents(spark, [(1, "again")] * 300)
    manifest_df = write_token_shards(
        docs_df, str(tmp_path), resolve_vocabulary_path(TOKENIZER_FILE), 2, shards=6
    )
    doc_counts = [shard.n_documents for shard in manifest_df.collect()]
    assert sum(doc_counts) == 300 and max(doc_counts) < 150


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_vocabulary_path(TOKENIZER_FILE),
        2,
    )
    write_token_shards(*args)
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(*args)


def test_token_shard_round_trip_matches_tokenizer(spark, sample_dir, sample_documents):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    expected = []
    offset = 0
    for doc in sorted(sample_documents, key=lambda doc: doc["doc_id"]):
        token_ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            2,
        ]
        expected.append(
            (
                doc["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        offset += len(token_ids)
    assert_rows(token_shard_round_trip(spark, sample_dir), expected)
