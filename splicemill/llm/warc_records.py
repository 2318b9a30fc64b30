"""Serialize, validate and recover records in the WARC web archive format (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from splicemill.storage.ranges import MAX_MATCH_BYTES, BufferedRangeReader

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_HEADER_END = re.compile(BLANK_LINE + rb"|\nWARC/1\.")
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
# Header fields that every record must have, and those that may appear more than once.
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_REPEATABLE_FIELDS = {"warc-concurrent-to", "warc-protocol"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

NO_RECORD = "no_record"


class WarcRecord(NamedTuple):
    """A validated record. ``fields`` maps lowercase header field names to their values."""

    fields: dict[str, str]
    http_header: bytes | None
    payload: bytes


class Segment(NamedTuple):
    """A byte range with either its parsed record or the check it failed. Padding has neither."""

    start: int
    stop: int
    record: WarcRecord | None = None
    failed: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message is the name of the failed check."""


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC ``sha1:<base32>`` value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def serialize_record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting None-valued fields."""
    fields = fields | {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def scan_segments(
    reader: BufferedRangeReader, start: int, stop: int, inflate: bool = True
) -> Iterator[Segment]:
    """Yield segments covering every byte in ``[start, stop)``; the last may extend past ``stop``.

    Records are read sequentially, either uncompressed or from gzip members. After a failed check,
    scanning resumes at the next gzip magic number or WARC version line.
    """
    while start < stop:
        try:
            if inflate and reader.read(start, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                segments = _read_gzip_member(reader, start)
            else:
                segments = [_read_record(reader, start)]
        except _CorruptRecordError as error:
            segments = [
                Segment(
                    start,
                    reader.find(_RECORD_START, start + 1, stop),
                    failed=str(error),
                )
            ]
        yield from segments
        start = segments[0].stop


def _read_gzip_member(reader: BufferedRangeReader, start: int) -> list[Segment]:
    """Parse a gzip member, assigning its full compressed byte range to every segment in it."""
    try:
        chunks, offsets = zip(*reader.inflate(start))
    except zlib.error as error:
        raise _CorruptRecordError("gzip") from error
    decompressed = BufferedRangeReader(pa.BufferReader(b"".join(chunks)))
    segments = scan_segments(decompressed, 0, decompressed.size, inflate=False)
    member = Segment(start, offsets[-1])
    return [
        member._replace(record=segment.record, failed=segment.failed)
        for segment in segments
    ] or [member]


def _read_record(reader: BufferedRangeReader, start: int) -> Segment:
    if not _VERSION_LINE.match(reader.read(start, MAX_MATCH_BYTES)):
        raise _CorruptRecordError(NO_RECORD)
    header_stop = reader.find(_HEADER_END, start, reader.size)
    if reader.read(header_stop, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("header")
    fields = _fields(reader.read(start, header_stop - start).decode(errors="replace"))

    # Check the record terminator first, so that a corrupt length cannot trigger an oversized read.
    block_start = header_stop + len(BLANK_LINE)
    length = int(fields["content-length"])
    if reader.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("length")
    block = reader.read(block_start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block_digest")

    http_header, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    # For revisits and truncated, segmented or chunked payloads, the payload digest does not
    # describe the stored bytes.
    has_full_payload = fields["warc-type"] in ("response", "resource") and not (
        {"warc-truncated", "warc-segment-number"} & fields.keys()
        or b"chunked" in (http_header or b"").lower()
    )
    if has_full_payload and not _digest_matches(
        fields.get("warc-payload-digest", ""), payload
    ):
        raise _CorruptRecordError("payload_digest")
    stop = block_start + length + len(BLANK_LINE)
    return Segment(start, stop, WarcRecord(fields, http_header, payload))


def _fields(header: str) -> dict[str, str]:
    """Parse and validate the fields of a WARC header.

    An unexpected duplicate field indicates a truncated header that runs into the next one.
    """
    fields = {}
    for line in _LINE_CONTINUATION.sub(" ", header).split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or (name in fields and name not in _REPEATABLE_FIELDS):
            raise _CorruptRecordError("header")
        fields[name] = value.strip(" \t")
    if _REQUIRED_FIELDS - fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("header")
    return fields


def _digest_matches(digest_field: str, content: bytes) -> bool:
    """Verify a base32 or hex digest. Return True if it is missing or its algorithm is unknown."""
    algorithm, _, expected = digest_field.lower().rstrip("=").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
