"""Write web pages to Zstandard WARC archives, and read the archives as a DataFrame."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.llm.files import (
    create_output_folder,
    open_input_file,
    task_file_name,
    writing,
)
from tocsin.llm.warc_format import (
    CorruptArchiveError,
    Record,
    build_dictionary_frame,
    read_records,
    serialize_record,
    sha1_label,
)
from tocsin.operators.joins import join_lookup
from tocsin.storage import materialize

SUFFIX = ".warc.zst"
MANIFEST = "manifest"
# WARC extension fields that link records to their source rows.
PAGE_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_FIELD = "WARC-Refers-To-Page-ID"
# Standard WARC profile for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_COLUMNS = """
    file STRING, offset BIGINT, record_type STRING, record_id STRING, target_uri STRING,
    refers_to STRING, headers MAP<STRING, STRING>, http_headers MAP<STRING, STRING>,
    payload_bytes BIGINT, payload BINARY, error STRING"""
_DICTIONARY_BYTES = 32 << 10
_SAMPLE_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 2_000


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to the folder `path`.

    Each non-empty input partition produces one archive, with a compression dictionary trained on
    its first megabyte. Payloads of at least `min_revisit_bytes` are deduplicated: the page with
    the lowest id becomes the response record and the others become revisit records that refer to
    it. Records are timestamped with `date`, which defaults to the current time.

    Returns the manifest, which is written last and lists each `file` with its `n_records`.

    A null `html` becomes an empty payload and a null `url` becomes about:blank. Duplicate rows
    produce identical records. A row with a null id becomes a revisit only if a row with a non-null
    id has the same payload.
    """
    folder = create_output_folder(pages.sparkSession, path)
    hashed_df = pages.select(
        "page_id",
        "url",
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    page_key = when(col("page_id").isNotNull(), struct("page_id", "url"))
    originals_df = (
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(page_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined_df = join_lookup(
        hashed_df, materialize(originals_df, "original-pages"), ["content"]
    )

    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest_df = joined_df.drop("content").mapInArrow(
        partial(_write_archive, folder.uri, timestamp, level),
        "file STRING, n_records BIGINT",
    )
    folder.write_table(MANIFEST, manifest_df)
    return pages.sparkSession.read.parquet(folder / MANIFEST)


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, with_payloads: bool = True
) -> DataFrame:
    """Read the `.warc.zst` files under `path` as one row per record. Tasks stream each file.

    The columns are `file`, the frame's `offset`, `record_type`, `record_id`, `target_uri`,
    `refers_to`, `headers` and `http_headers` (keyed by lowercase name), `payload_bytes` (size of
    the stored payload), `payload` (null unless `with_payloads`) and `error`.

    A record with an invalid header, length, digest or checksum fails the read. If `strict` is
    False, it produces a row with only `file`, `offset` and `error` set, and reading continues.
    """
    archives_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    schema = StructType.fromDDL(_RECORD_COLUMNS)
    read_partition = partial(
        _read_archives, to_arrow_schema(schema), strict, with_payloads
    )
    return archives_df.select("_metadata.file_path").mapInArrow(read_partition, schema)


def _write_archive(
    folder: str, date: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_page_record(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    sample, sample_bytes = [], 0
    while sample_bytes < _SAMPLE_BYTES and (record := next(records, None)):
        sample.append(record)
        sample_bytes += len(record)
    if not sample:
        return

    dictionary = _train_dictionary(sample, level)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    file_name, n_records = task_file_name(SUFFIX), 0
    with writing(f"{folder}/{file_name}") as stream:
        if dictionary:
            stream.write(build_dictionary_frame(dictionary))
        for record in chain(sample, records):
            stream.write(compressor.compress(record))
            n_records += 1
    yield pa.record_batch({"file": [file_name], "n_records": [n_records]})


def _train_dictionary(
    sample: list[bytes], level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if the sample has too few records."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, sample, k=512, d=8, f=16, level=level
        )
    except zstandard.ZstdError:
        return None


def _serialize_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = sha1_label(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        PAGE_FIELD: page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    raw_http_header = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, {"page_id": page_id, "url": url}):
        return serialize_record(fields, raw_http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_FIELD: original["page_id"],
    }
    return serialize_record(fields, raw_http_header)


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Build a deterministic id, so a revisit can refer to a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page_id, url, digest))).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode the URL so that a line break in it cannot inject a header field."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _read_archives(
    schema: pa.Schema,
    strict: bool,
    with_payloads: bool,
    paths: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["file_path"].to_pylist() for batch in paths):
        with io.BufferedReader(open_input_file(path), 1 << 20) as stream:
            for offset, result in read_records(stream):
                if strict and isinstance(result, CorruptArchiveError):
                    raise CorruptArchiveError(f"{path}, at byte {offset}: {result}")
                rows.append(
                    {"file": path, "offset": offset, **_columns(result, with_payloads)}
                )
                buffered_bytes += rows[-1].get("payload_bytes", 0)
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _columns(result: Record | CorruptArchiveError, with_payload: bool) -> dict:
    if isinstance(result, CorruptArchiveError):
        return {"error": str(result)}
    return {
        "record_type": result.headers["warc-type"],
        "record_id": result.headers["warc-record-id"],
        "target_uri": result.headers.get("warc-target-uri"),
        "refers_to": result.headers.get("warc-refers-to"),
        "headers": result.headers,
        "http_headers": result.http_headers,
        "payload_bytes": len(result.payload),
        "payload": result.payload if with_payload else None,
    }
