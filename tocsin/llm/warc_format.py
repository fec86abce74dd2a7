"""Serialize and parse WARC records in Zstandard archives (`.warc.zst`).

An archive may begin with a skippable frame containing a dictionary, which may itself be
compressed. Each record is then stored as one frame, compressed with that dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers for the dictionary frame and for skippable frames (the latter omits the low 4 bits).
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC = 0x184D2A5
_RUN_LENGTH_BLOCK = 1
_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
# Header fields that the WARC standard requires in every record.
_REQUIRED_FIELDS = ("content-length", "warc-date", "warc-record-id", "warc-type")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
# Spark cannot hold much larger values. A frame that declares a larger size is reported as corrupt.
_MAX_RECORD_BYTES = 1 << 30


class CorruptArchiveError(ValueError):
    """A frame or record does not conform to the archive format."""


@dataclass(frozen=True)
class Record:
    """A validated record. Header names are lowercased; repeated headers are joined with commas."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None `fields` and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return (
        _DICTIONARY_MAGIC.to_bytes(4, "little")
        + len(compressed).to_bytes(4, "little")
        + compressed
    )


def read_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, Record | CorruptArchiveError]]:
    """Yield each frame's offset with its record or error, holding one frame in memory at a time.

    Frame boundaries are found before decoding, so a corrupt record does not affect the next one.
    Only corrupt framing or a corrupt dictionary stops the read early, after yielding a final error.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            if _number(magic) >> 4 == _SKIPPABLE_MAGIC:
                content = _read_exactly(stream, _number(_read_exactly(stream, 4)))
                if _number(magic) == _DICTIONARY_MAGIC:
                    decompressor = _make_dictionary_decompressor(content)
            else:
                yield offset, _decode_frame(_read_frame(stream, magic), decompressor)
            offset = stream.tell()
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield offset, CorruptArchiveError(
            f"{error}; the rest of the archive is unreadable"
        )


def parse_record(data: bytes) -> Record:
    """Parse one record and validate its header, content length and digests."""
    raw_header, _, rest = data.partition(_BLANK_LINE)
    version, headers, malformed = _parse_header(raw_header)
    if version not in _VERSIONS:
        raise CorruptArchiveError("the record does not begin with a known WARC version")
    if malformed:
        raise CorruptArchiveError(f"the header line {malformed[0]!r} is malformed")
    if missing := [name for name in _REQUIRED_FIELDS if not headers.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("warc-date is not a UTC time")
    if not re.fullmatch("[0-9]{1,19}", headers["content-length"]):
        raise CorruptArchiveError("content-length is not a number")
    length = int(headers["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise CorruptArchiveError(
            "the frame does not end where content-length ends the record"
        )

    block = payload = rest[:length]
    http_headers = {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_header, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_headers = _parse_header(raw_http_header)[1]
        payload = b"".join(body)
    _check_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so skip the payload digest.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


def _number(data: bytes) -> int:
    return int.from_bytes(data, "little")


def _read_exactly(stream: BinaryIO, n_bytes: int) -> bytes:
    data = stream.read(min(n_bytes, _MAX_RECORD_BYTES))
    if len(data) < n_bytes:
        raise CorruptArchiveError("a frame is cut off")
    return data


def _read_frame(stream: BinaryIO, magic: bytes) -> bytes:
    """Read the rest of a frame, using the sizes in its block headers to find the end."""
    if magic != zstandard.FRAME_HEADER:
        raise CorruptArchiveError("no Zstandard frame begins here")
    frame = bytearray(magic + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read_exactly(stream, 3)
        block_header = _number(frame[-3:])
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        frame += _read_exactly(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
    return bytes(frame + _read_exactly(stream, 4 * has_checksum))


def _decompress_frame(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> bytes:
    if zstandard.frame_content_size(frame) > _MAX_RECORD_BYTES:
        raise CorruptArchiveError(
            f"the frame claims more than {_MAX_RECORD_BYTES} bytes"
        )
    return decompressor.decompress(frame, max_output_size=_MAX_RECORD_BYTES)


def _make_dictionary_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress_frame(content, zstandard.ZstdDecompressor())
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decode_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor
) -> Record | CorruptArchiveError:
    try:
        return parse_record(_decompress_frame(frame, decompressor))
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        return CorruptArchiveError(str(error))


def _parse_header(raw_header: bytes) -> tuple[str, dict[str, str], list[str]]:
    """Parse a header into its start line, its fields and any malformed lines."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_header.decode(errors="replace"))
    start_line, *lines = re.split(r"\r?\n", unfolded)
    fields, malformed = {}, []
    for line in lines:
        if match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].lower()
            value = match[2].strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        else:
            malformed.append(line)
    return start_line, fields, malformed


def _check_digest(headers: Mapping[str, str], field: str, data: bytes) -> None:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are accepted."""
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        base32 = base64.b32encode(digest).decode().lower()
        if expected.rstrip("=") not in (base32.rstrip("="), digest.hex()):
            raise CorruptArchiveError(f"{field} does not match")
