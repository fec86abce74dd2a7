"""Helpers for processing Arrow batches of text in bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tocsin.llm.text import null_to_empty

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2 << 20
_SLICE_BYTES = 8 << 20
_MEMO_BYTES = 48 << 20
_COMPUTE_BATCH_BYTES = 1 << 18


def use_small_batches(spark: SparkSession) -> None:
    """Configure the session to send small Arrow batches to Python, unless a size is already set.

    Several copies of each batch are held off-heap, in the JVM and in the Python worker, and the
    default limit is 64 MB. Batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return index ranges that each total at most `limit`, not counting their first item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return list(pairwise([0, *boundaries.tolist(), len(sizes)])) if len(sizes) else []


def slice_texts(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield `texts` in slices of about `target_bytes`. Individual texts are never split."""
    for start, stop in split_ranges_by_size(
        pc.binary_length(texts).to_numpy(), target_bytes
    ):
        yield texts[start:stop]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices with about `target_bytes` in the `text` column."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[start:stop]
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Release Arrow's unused pooled memory so that reused workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]


class EncodedWords:
    """Dictionary-encoded word lists: `codes` index into `distinct`, and `offsets` delimit lists."""

    def __init__(self, word_lists: pa.Array) -> None:
        encoded = word_lists.flatten().dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.lengths: np.ndarray = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy()
        )
        self.offsets: np.ndarray = np.append(0, np.cumsum(self.lengths))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum for each list, given one value per distinct word."""
        list_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(list_indices, values[self.codes], len(self.lengths)).astype(
            values.dtype
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return EncodedWords(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


class ArrowCache:
    """A size-bounded, Arrow-backed cache of `compute` results, keyed by string.

    The cache contents never affect results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], Sequence], result: pa.DataType
    ) -> None:
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], result)

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the values for `keys`, computing any cache misses. Keys must be distinct."""
        while self._keys.nbytes + self._values.nbytes > _MEMO_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        request_indices = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(keys), -1)
        cache_indices[request_indices[hits]] = hits

        new_keys = keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(len(new_keys))
        new_values = [
            pa.array(self._compute(chunk), self._values.type)
            for chunk in slice_texts(new_keys, _COMPUTE_BATCH_BYTES)
        ]
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._values = pa.concat_arrays([self._values, *new_values])
        return self._values.take(cache_indices)


class WorkerSingleton:
    """An object built lazily, once per Python worker, and reused by all tasks of a query."""

    def __init__(self, spark: SparkSession, build: Callable[[], object]) -> None:
        self._shipped = spark.sparkContext.broadcast(
            {"build": cloudpickle.dumps(build)}
        )

    def get(self):
        state = self._shipped.value
        if "built" not in state:
            state["built"] = pickle.loads(state["build"])()
        return state["built"]


def apply_text_udf(
    spark: SparkSession,
    build: Callable[[], Callable[[pa.Array], pa.Array]],
    result: str,
) -> Column:
    """Apply an Arrow UDF to the `text` column. `build` creates the function once per worker."""
    worker_func = WorkerSingleton(spark, build)

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [worker_func.get()(chunk) for chunk in slice_texts(texts)]
        )
        _release_unused_memory()
        return results

    return arrow_udf(apply, result)(null_to_empty("text"))
