from __future__ import annotations

import io
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import generate_text, table, with_conflicting_columns
from tocsin.llm.warc import read_warc, write_warc
from tocsin.llm.warc_format import (
    Record,
    build_dictionary_frame,
    read_records,
    serialize_record,
)

PAGE_COLUMNS = "page_id BIGINT, url STRING, html STRING"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
VALID_RECORD = serialize_record(FIELDS, b"body")
DICTIONARY = zstandard.train_dictionary(
    2_000,
    [serialize_record(FIELDS, generate_text(seed, 30).encode()) for seed in range(100)],
)


def _compress_records(*records: bytes, **options) -> bytes:
    compressor = zstandard.ZstdCompressor(write_checksum=True, **options)
    return b"".join(map(compressor.compress, records))


def _make_skippable_frame(magic_variant: int, content: bytes) -> bytes:
    magic = 0x184D2A50 + magic_variant
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def _read_payloads_or_errors(archive: bytes) -> list[bytes | str]:
    results = (result for _, result in read_records(io.BytesIO(archive)))
    return [
        result.payload if isinstance(result, Record) else str(result)
        for result in results
    ]


@pytest.mark.parametrize(
    "lead",
    [
        build_dictionary_frame(DICTIONARY),
        _make_skippable_frame(13, DICTIONARY.as_bytes()),
    ],
    ids=len,
)
def test_reads_compressed_and_uncompressed_dictionaries(lead):
    large_record = serialize_record(FIELDS, bytes(400_000))
    frames = _compress_records(
        VALID_RECORD, large_record, dict_data=DICTIONARY, write_content_size=False
    )
    assert (
        _read_payloads_or_errors(
            lead + frames + _make_skippable_frame(0, b"note") + frames
        )
        == [b"body", bytes(400_000)] * 2
    )
    assert all("ictionary" in error for error in _read_payloads_or_errors(frames))


# The corruption in the next three tests is synthetic.
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Kind:"), "lacks warc-type"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC Type"), "malformed"),
        (VALID_RECORD.replace(b"2024-01-01T", b"yesterday "), "warc-date"),
        (VALID_RECORD.replace(b"Length: 4", b"Length: -4"), "not a number"),
        (VALID_RECORD.replace(b"Length: 4", b"Length: 5"), "does not end"),
        (VALID_RECORD + VALID_RECORD, "does not end"),
        (VALID_RECORD.replace(b"body", b"BODY"), "warc-block-digest"),
        (
            serialize_record({**FIELDS, "WARC-Payload-Digest": "sha1:AAAA"}, b""),
            "warc-payload-digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(record, complaint):
    error, payload = _read_payloads_or_errors(_compress_records(record, VALID_RECORD))
    assert complaint in error and payload == b"body"


def test_reports_corrupt_and_truncated_frames():
    frame = _compress_records(VALID_RECORD)
    assert _read_payloads_or_errors(b"") == []
    assert (
        "checksum"
        in _read_payloads_or_errors(frame[:-1] + bytes([frame[-1] ^ 1]) + frame)[0]
    )
    assert "no Zstandard frame" in _read_payloads_or_errors(frame + b"junk" + frame)[1]
    for end in range(1, len(frame)):
        assert "unreadable" in _read_payloads_or_errors(frame + frame[:end])[1]


def test_corrupt_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "a 100% é.warc.zst").write_bytes(
        _compress_records(VALID_RECORD, b"junk", VALID_RECORD)
    )
    with pytest.raises(PythonException, match="WARC version"):
        read_warc(spark, str(tmp_path)).collect()
    rows = read_warc(spark, str(tmp_path), strict=False).collect()
    assert [(row.payload, bool(row.error)) for row in rows] == [
        (b"body", False),
        (None, True),
        (b"body", False),
    ]
    assert rows[1].offset == len(_compress_records(VALID_RECORD))


def test_pages_round_trip_and_revisits_reference_original_response(spark, tmp_path):
    pages = [
        (n, f"http://a.example/{n}", generate_text(n % 70, 80)) for n in range(100)
    ]
    pages += [
        (100, None, None),
        (101, "http://a.example/\r\nWARC-Type: x", ""),
        (102, "http://a.example/long", "é\r\n\r\nWARC/1.1\r\n" * 200_000),
        (None, "http://a.example/no-id", generate_text(1, 80)),
        pages[2],
    ]
    pages_df = with_conflicting_columns(table(spark, PAGE_COLUMNS, pages))
    manifest = write_warc(pages_df, str(tmp_path), min_revisit_bytes=1).collect()
    assert sum(archive.n_records for archive in manifest) == len(pages)
    assert any(
        (tmp_path / archive.file).read_bytes()[:4] == b"]*M\x18" for archive in manifest
    )

    records = read_warc(spark, str(tmp_path)).collect()
    payloads_by_id = {
        row.record_id: row.payload for row in records if row.record_type == "response"
    }
    actual = [
        (
            row.headers.get("warc-page-id"),
            payloads_by_id[row.refers_to or row.record_id],
        )
        for row in records
    ]
    assert Counter(
        (page_id and int(page_id), payload.decode()) for page_id, payload in actual
    ) == Counter((page_id, html or "") for page_id, _, html in pages)
    assert Counter(row.record_type for row in records) == {
        "response": 74,
        "revisit": 31,
    }


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_warc(table(spark, PAGE_COLUMNS, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
