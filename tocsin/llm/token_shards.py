"""Write a corpus as one ordered stream of token ids in compressed shards, and read it back."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tocsin.llm.batches import (
    ArrowCache,
    WorkerSingleton,
    decode_texts,
    split_words,
    split_ranges_by_size,
    slice_text_batches,
)
from tocsin.llm.files import (
    create_output_folder,
    open_input_file,
    task_file_name,
    writing,
)
from tocsin.llm.shard_format import ShardLayout, ShardReader, ShardWriter
from tocsin.llm.text import null_to_empty
from tocsin.llm.vocabularies import encode, load_tokenizer, encodes_words_independently
from tocsin.storage import Folder

MANIFEST = "manifest"
_IDS_PER_READ_BATCH = 1 << 21


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 17,
    level: int = 3,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and write the ids to `path` in ascending `doc_id` order.

    `tokenizer_path` points to a JSON file in the `tokenizers` library format. `plane_bits` is 8
    for byte planes or 1 for bit planes, and `level` is the Zstandard compression level; see
    `shard_format`. Rows are range-partitioned, with one file per non-empty partition. Spark
    chooses the number of partitions unless `shards` is set.

    Returns the manifest, which lists each `file` with its `n_documents`, `n_tokens` and `start`
    offset in the global token stream. It is written last, so it marks the folder as complete.

    All rows are written, including duplicates. Null ids sort first, and ties on `doc_id` are
    broken by text hash. A null or empty text produces only `eos_id`.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *load_tokenizer(tokenizer_json).get_vocab().values())
    layout = ShardLayout(2 if max_token_id < 1 << 16 else 4, plane_bits, chunk_ids)
    encoder = WorkerSingleton(
        spark, partial(_Encoder, tokenizer_json, eos_id, layout.dtype)
    )
    folder = create_output_folder(spark, path)

    # The order of duplicate rows is irrelevant, so the input partition id can serve as a salt.
    keyed_df = docs.select(
        col("doc_id").cast("long"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
        spark_partition_id().alias("reader"),
        null_to_empty("text").alias("text"),
    )
    sort_keys = ["doc_id", "text_hash", "reader"]
    partitioned_df = (
        keyed_df.repartitionByRange(shards, *sort_keys)
        if shards
        else keyed_df.repartitionByRange(*sort_keys)
    )
    shard_stats_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        partial(_write_shard, folder.uri, encoder, layout, level),
        "file STRING, n_documents BIGINT, n_tokens BIGINT",
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("file"))
    folder.write_table(
        MANIFEST, shard_stats_df.withColumn("start", running_total - col("n_tokens"))
    )
    return spark.read.parquet(folder / MANIFEST)


def read_token_shards(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read a shard folder as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the offset in the global token stream. `ids` is an array or, with `as_bytes`, a
    binary value of little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, path)
    manifest = spark.read.parquet(folder / MANIFEST)
    ids_type = "BINARY" if as_bytes else "ARRAY<INT>"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, folder.uri, as_bytes),
        f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}",
    )


class _Encoder:
    """Encodes texts as token ids, caching the ids per word when the tokenizer allows it."""

    def __init__(self, tokenizer_json: str, eos_id: int, dtype: np.dtype) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._end_id = eos_id
        self._lists = pa.list_(pa.from_numpy_dtype(dtype))
        self._word_ids = (
            ArrowCache(self._ids, self._lists)
            if encodes_words_independently(self._tokenizer)
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids."""
        if self._word_ids:
            words = split_words(texts)
            id_lists = self._word_ids(words.distinct).take(words.codes)
            offsets = id_lists.offsets.to_numpy()[words.offsets]
        else:
            id_lists = pa.array(self._ids(texts), self._lists)
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], self._end_id)
        return np.diff(offsets).astype(np.int64) + 1, ids

    def _ids(self, texts: pa.Array) -> list[list[int]]:
        return encode(self._tokenizer, decode_texts(texts))


def _write_shard(
    folder: str,
    encoder: WorkerSingleton,
    layout: ShardLayout,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches)
    first_slice = next(slices, None)
    if first_slice is None:
        return
    file_name = task_file_name(".ids")
    with writing(f"{folder}/{file_name}") as stream:
        writer = ShardWriter(stream, layout, level)
        for batch in chain([first_slice], slices):
            writer.add(batch["doc_id"], *encoder.get()(batch["text"]))
        lengths = writer.finish()["n_tokens"].to_numpy()
    yield pa.record_batch(
        {
            "file": [file_name],
            "n_documents": [len(lengths)],
            "n_tokens": [lengths.sum()],
        }
    )


def _read_shards(
    folder: str, as_bytes: bool, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with open_input_file(f"{folder}/{entry['file']}") as file:
            reader = ShardReader(file)
            doc_ids = reader.documents["doc_id"].combine_chunks()
            lengths = reader.documents["n_tokens"].to_numpy()
            offsets = np.append(0, np.cumsum(lengths))
            if offsets[-1] != entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} is not the file that the manifest describes"
                )
            for start, stop in split_ranges_by_size(lengths, _IDS_PER_READ_BATCH):
                ids = reader.ids(offsets[start], offsets[stop])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": entry["start"] + offsets[start:stop],
                        "n_tokens": lengths[start:stop],
                        "ids": _split_ids_by_document(
                            ids, lengths[start:stop], as_bytes
                        ),
                    }
                )


def _split_ids_by_document(
    ids: np.ndarray, lengths: np.ndarray, as_bytes: bool
) -> pa.Array:
    values = ids.astype("<i4")
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets, values)
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
