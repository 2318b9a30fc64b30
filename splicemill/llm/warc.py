"""Write web pages to WARC archives, and read archives with recovery from corruption.

The reader resynchronizes at the next valid record after corrupt data, so it can also start at any
offset. Files are therefore read in byte-range splits, and no task needs to load a whole file.
"""

import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splicemill.llm.rows import to_utf8_bytes, to_valid_text
from splicemill.llm.warc_records import (
    BLANK_LINE,
    NO_RECORD,
    scan_segments,
    format_sha1_digest,
    serialize_record,
)
from splicemill.plans.salting import join_lookup
from splicemill.plans.sizing import materialize_lookup
from splicemill.plans.tasks import map_batches, iter_tuples
from splicemill.plans.windows import position_block_expr, with_running_aggregates
from splicemill.sources.text import FILE_PATH_EXPR, list_files, require_path
from splicemill.storage import binary, ranges
from splicemill.storage.parquet import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BYTES_PER_BATCH = 4 * 2**20

# Maps record columns to the WARC header fields they are read from.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": PAGE_ID_FIELD.lower(),
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = (
    f"{', '.join(f'{name} string' for name in _HEADER_FIELDS)}, http_header string, payload_bytes long,"
    " payload_digest string, payload binary"
)
_SEGMENT_SCHEMA = (
    "file_path string, split_start long, start long, stop long, failed string,"
    f" record struct<{_RECORD_SCHEMA}>"
)
_ROW_OVERHEAD_BYTES = 512


class WarcReadResult(NamedTuple):
    """The output of ``read_warc``, located by ``file_path`` and byte range ``[start, stop)``.

    ``records`` contains each record's main header fields, its ``http_header`` if present, and its
    payload's size, hex SHA-1 and bytes. ``gaps`` contains the maximal byte ranges with no valid
    record, each with the first check that ``failed``: 'no_record', 'gzip', 'header', 'length',
    'block_digest' or 'payload_digest'.
    """

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    path: str,
    capture_time: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id is written as a response and the others as revisits that refer to it. Ties are broken by url,
    and null ids rank lowest. Each task writes one file, with one gzip member per record if
    ``compress`` is set. All records are dated ``capture_time``, which defaults to now.

    A null html is treated as empty, and a null id or url is omitted from the header. Whitespace and
    control characters in urls are percent-encoded. Duplicate rows produce identical records. Pages
    are never truncated, so each must fit in a task's memory. Other columns are ignored, and an
    empty input produces an empty file.
    """
    date = (
        (capture_time or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_struct = F.struct(
        F.col("page_id").cast("long").alias("id"), to_valid_text("url").alias("url")
    )
    page_payloads = pages.select(
        page_struct.alias("page"), to_utf8_bytes("html").alias("payload")
    )
    page_payloads = page_payloads.withColumn("hash", F.xxhash64("payload"))
    originals = _find_original_responses(
        page_payloads.filter(F.length("payload") >= min_revisit_bytes)
    )

    def serialize_partition(batches):
        records = (_serialize_page(*row, date) for row in iter_tuples(batches))
        chunks = map(_compress_record, records) if compress else records
        return _batch_by_size((len(chunk), (chunk,)) for chunk in chunks)

    joined = join_lookup(page_payloads, originals, ["hash"], ["page"], "left")
    serialized = map_batches(
        joined.select("page", "payload", "originals"),
        serialize_partition,
        "piece binary",
    )
    binary.write_binary_parts(
        serialized, path, binary.GZIP_MEMBER_SUFFIX if compress else BLANK_LINE.decode()
    )
    binary.rename_part_files(
        pages.sparkSession, path, ".warc.gz" if compress else ".warc"
    )


def read_warc(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> WarcReadResult:
    """Read every valid record from a WARC file, directory or glob, and quarantine the rest.

    Files may be uncompressed, gzipped with one or a few records per member, or a mix of both.
    Corruption affects only the records it overlaps, and is logged and reported in ``gaps``. An
    archive nested in a payload is not parsed unless the enclosing record is corrupt. Each gzip
    member must fit in a task's memory.
    """
    require_path(spark, path, "WARC file")
    segments = materialize(_read_segments(spark, path, with_payloads))
    # A split may start mid-record. Discard anything it parses from the remainder of that record.
    split_key = ["file_path", "split_start"]
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    previous_max_stop = F.max("stop").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    consumed_offsets = materialize_lookup(
        segments.groupBy(*split_key)
        .agg(F.expr("max(IF(failed IS NULL, stop, 0)) AS stop"))
        .select(*split_key, F.zeroifnull(previous_max_stop).alias("reached"))
    )
    segments_with_offsets = segments.join(consumed_offsets, split_key)
    records = (
        segments_with_offsets.filter("record IS NOT NULL AND start >= reached")
        .select("file_path", "start", "stop", "record.*")
        .withColumn("page_id", F.col("page_id").try_cast("long"))
    )
    failures = segments_with_offsets.filter(
        "failed IS NOT NULL AND stop > reached"
    ).selectExpr(
        "file_path",
        "greatest(start, reached) AS start",
        "stop",
        f"IF(start < reached, '{NO_RECORD}', failed) AS failed",
    )
    return WarcReadResult(records, _merge_failed_segments(failures, path))


def resolve_archived_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, resolving each revisit to its original payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the original response's page id), ``url`` and ``html``. If the original response
    is missing, the columns derived from it are null.
    """
    payload_columns = ["payload_bytes", "payload_digest", "payload"]
    page_columns = ["page_id", "record_type", "url"]
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").select(
        *page_columns, "start", "refers_to_record"
    )
    referenced_ids = materialize(
        revisits.selectExpr("refers_to_record AS record_id").distinct()
    )
    originals = materialize(
        join_lookup(responses, referenced_ids, ["record_id"], ["start"], "left_semi")
        .selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", *payload_columns
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = join_lookup(
        revisits, originals, ["refers_to_record"], ["page_id", "start"], "left"
    )
    return (
        responses.selectExpr(
            *page_columns, *payload_columns, "bigint(NULL) AS refers_to"
        )
        .union(resolved.select(*page_columns, *payload_columns, "refers_to"))
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
            F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
        )
    )


def _find_original_responses(page_payloads: DataFrame) -> DataFrame:
    """Return the original page for each duplicated payload, keyed by ``hash`` for fast lookup.

    Collisions can be crafted for both that hash and SHA-1, so payloads are compared by SHA-256.
    """

    def hash_payloads(batches):
        for pages, payloads, hashes in (batch.columns for batch in batches):
            yield pages, hashes, [
                hashlib.sha256(payload.as_buffer()).digest() for payload in payloads
            ]

    digests = map_batches(
        page_payloads,
        hash_payloads,
        "page struct<id: long, url: string>, hash long, content binary",
    )
    return materialize(
        digests.groupBy("hash", "content")
        .agg(F.max("page").alias("page"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .groupBy("hash")
        .agg(F.collect_list(F.struct("content", "page")).alias("originals"))
    )


def _serialize_page(
    page: dict, payload: bytes, originals: list[dict] | None, date: str
) -> bytes:
    content_hash = originals and hashlib.sha256(payload).digest()
    original = next(
        (
            entry["page"]
            for entry in originals or ()
            if entry["content"] == content_hash
        ),
        page,
    )
    digest = format_sha1_digest(hashlib.sha1(payload).digest())

    def make_record_id(target_page: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, digest, *target_page.values()))).urn}>"

    def encode_uri(target_page: dict) -> str | None:
        return (
            re.sub(
                r"[\x00-\x20\x7f]", lambda match: quote(match[0]), target_page["url"]
            )
            or None
        )

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        PAGE_ID_FIELD: page["id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_template % len(payload) + BLANK_LINE
    if original == page:
        return serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": encode_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return serialize_record(fields | revisit_fields, http_header)


def _compress_record(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    The member for a record of 16 MiB or more does not end in one, so an empty member is appended.
    """
    member = zlib.compress(record, wbits=ranges.GZIP_WBITS)
    return (
        member + zlib.compress(b"", wbits=ranges.GZIP_WBITS) if member[-1] else member
    )


def _read_segments(spark: SparkSession, path: str, with_payloads: bool) -> DataFrame:
    def iter_sized_rows(
        reader: ranges.BufferedRangeReader, file_path: str, start: int, stop: int
    ):
        for *bounds, record, failed_check in scan_segments(reader, start, stop):
            size, record_values = _ROW_OVERHEAD_BYTES, None
            if record:
                fields, http_header, payload = record
                size += len(payload) * with_payloads
                record_values = (
                    *map(fields.get, _HEADER_FIELDS.values()),
                    http_header.decode(errors="replace") if http_header else None,
                    len(payload),
                    hashlib.sha1(payload).hexdigest(),
                    payload if with_payloads else None,
                )
            yield size, (file_path, start, *bounds, failed_check, record_values)

    def read_splits(batches):
        for file_path, start, stop in iter_tuples(batches):
            with ranges.open_file(file_path) as reader:
                yield from _batch_by_size(
                    iter_sized_rows(reader, file_path, start, stop)
                )

    def read_whole_files(batches):
        for file_path, content in iter_tuples(batches):
            reader = ranges.BufferedRangeReader(pa.BufferReader(content))
            yield from _batch_by_size(
                iter_sized_rows(reader, file_path, 0, reader.size)
            )

    if ranges.can_open(spark, path):
        return map_batches(
            ranges.plan_file_splits(list_files(spark, path)),
            read_splits,
            _SEGMENT_SCHEMA,
        )
    files = (
        spark.read.format("binaryFile").load(path).selectExpr(FILE_PATH_EXPR, "content")
    )
    return map_batches(files, read_whole_files, _SEGMENT_SCHEMA)


def _merge_failed_segments(failures: DataFrame, path: str) -> DataFrame:
    """Merge adjacent or overlapping failed segments within and across splits, and log the count."""
    failures, metrics = materialize_with_metrics(failures, n="count(*)")
    if not metrics["n"]:
        return failures

    def with_preceding_aggregates(df: DataFrame, **aggregates: str) -> DataFrame:
        return with_running_aggregates(
            df,
            ["file_path"],
            ["start"],
            position_block_expr("start"),
            before=aggregates,
        )

    deduplicated = failures.groupBy("file_path", "start", "stop").agg(
        F.min("failed").alias("failed")
    )
    gap_start_expr = "IF(start <= reached, NULL, struct(start, failed))"
    with_gap_starts = with_preceding_aggregates(
        with_preceding_aggregates(deduplicated, reached="max(stop)"),
        opened=f"max({gap_start_expr})",
    )
    gaps, metrics = materialize_with_metrics(
        with_gap_starts.groupBy(
            "file_path", F.expr(f"ifnull({gap_start_expr}, opened) AS first")
        )
        .agg(F.max("stop").alias("stop"))
        .select("file_path", "first.start", "stop", "first.failed"),
        n="count(*)",
        size="sum(stop - start)",
    )
    log.warning(
        "Quarantined %d bytes in %d gaps of %s", metrics["size"], metrics["n"], path
    )
    return gaps


def _batch_by_size(
    sized_rows: Iterator[tuple[int, tuple]],
) -> Iterator[Iterator[tuple]]:
    """Group rows into columnar batches by byte size, since a row count would not bound memory."""
    rows, batch_bytes = [], 0
    for size, row in sized_rows:
        rows.append(row)
        batch_bytes += size
        if batch_bytes >= BYTES_PER_BATCH:
            yield zip(*rows)
            rows, batch_bytes = [], 0
    if rows:
        yield zip(*rows)
