"""The token shard file format.

A shard stores one stream of token ids, split into fixed-size chunks. Each chunk is transposed into
byte or bit planes, and each plane is compressed as a zstandard frame. All numbers are
little-endian. File layout:

    planes       chunk by chunk, least significant plane first
    chunk index  uint64 start offset of each plane, then the end offset of the last
    documents    an Arrow stream of `doc_id` and `n_tokens`, in token stream order
    trailer      see `_TRAILER_FORMAT`
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"TOKPLN01"
# Bytes per id, bits per plane, ids per chunk, chunk index offset, documents offset, magic.
_TRAILER_FORMAT = "<BBIQQ8s"


@dataclass(frozen=True)
class ShardLayout:
    """Settings for chunking token ids and transposing them into planes."""

    id_bytes: int
    plane_bits: int
    chunk_ids: int

    def __post_init__(self) -> None:
        if (
            self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
            or self.chunk_ids < 1
        ):
            raise ValueError(
                f"{self} needs ids of 2 or 4 bytes and planes of 1 or 8 bits"
            )

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a chunk into planes, returning one row of bytes per plane."""
        planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, self.id_bytes).T)
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return planes

    def join(self, planes: np.ndarray) -> np.ndarray:
        """Invert `split`. With bit planes, the ids are padded with up to seven trailing zeros."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1), axis=0, bitorder="little"
            )
        return np.stack(list(planes), axis=1).view(self.dtype).ravel()


class ShardWriter:
    """Appends documents to a stream, buffering less than one chunk of token ids."""

    def __init__(self, stream: pa.NativeFile, layout: ShardLayout, level: int) -> None:
        self._stream = stream
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.empty(0, layout.dtype)
        self._offsets = [0]
        self._documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, n_tokens: np.ndarray, ids: np.ndarray) -> None:
        """Append a batch of documents. `ids` holds their concatenated token ids."""
        doc_ids_copy = pa.concat_arrays([doc_ids])
        self._documents.append(
            pa.record_batch({"doc_id": doc_ids_copy, "n_tokens": n_tokens})
        )
        buffered_ids = np.concatenate([self._waiting, ids], dtype=self._layout.dtype)
        chunk_size = self._layout.chunk_ids
        flush_count = len(buffered_ids) - len(buffered_ids) % chunk_size
        for start in range(0, flush_count, chunk_size):
            self._write_chunk(buffered_ids[start : start + chunk_size])
        self._waiting = buffered_ids[flush_count:]

    def finish(self) -> pa.Table:
        """Flush buffered ids, write the file metadata and return the document table."""
        if len(self._waiting):
            self._write_chunk(self._waiting)
        index = np.array(self._offsets, "<u8").tobytes()
        self._stream.write(index)
        documents = pa.Table.from_batches(self._documents)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as writer:
            writer.write_table(documents)
        self._stream.write(sink.getvalue())
        section_offsets = (self._offsets[-1], self._offsets[-1] + len(index))
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT, *astuple(self._layout), *section_offsets, _MAGIC
            )
        )
        return documents

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in self._layout.split(ids):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class ShardReader:
    """Random-access shard reader. A corrupt plane fails its checksum when it is read."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = self._bytes(max(trailer_offset, 0), file.size())
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("the file is not a token shard, or it is cut off")
        *layout_fields, index_offset, documents_offset, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self.layout = ShardLayout(*layout_fields)
        self.documents = pa.ipc.open_stream(
            self._bytes(documents_offset, trailer_offset)
        ).read_all()
        self._offsets = np.frombuffer(
            self._bytes(index_offset, documents_offset), "<u8"
        )
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`), reading only the chunks needed."""
        chunk_size = self.layout.chunk_ids
        chunks = [
            self._chunk(i) for i in range(start // chunk_size, -(-stop // chunk_size))
        ]
        ids = np.concatenate(chunks) if chunks else np.empty(0, self.layout.dtype)
        return ids[start % chunk_size :][: stop - start]

    def _chunk(self, index: int) -> np.ndarray:
        num_planes = self.layout.planes
        offsets = self._offsets[
            index * num_planes : (index + 1) * num_planes + 1
        ].tolist()
        compressed = self._bytes(offsets[0], offsets[-1])
        frames = (
            compressed[start - offsets[0] : stop - offsets[0]]
            for start, stop in pairwise(offsets)
        )
        planes = b"".join(self._decompressor.decompress(frame) for frame in frames)
        ids = self.layout.join(np.frombuffer(planes, np.uint8).reshape(num_planes, -1))
        return ids[: self.layout.chunk_ids]

    def _bytes(self, start: int, stop: int) -> bytes:
        return self._file.read_at(stop - start, start)
