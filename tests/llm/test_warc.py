"""Test WARC round trips and the recovery of intact records from corrupt archives.

All pages and URLs are synthetic, and the corruption is deliberate.
"""

import gzip
import random
import re
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1, sha256
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from splicemill.llm import queries
from splicemill.llm.warc import resolve_archived_pages, read_warc, write_warc
from splicemill.llm.warc_records import scan_segments
from splicemill.storage import ranges
from tests.comparing import collect_tuples
from tests.llm.corpora import generate_text
from tests.made_up import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
RESULT_COLUMNS = "page_id", "record_type", "refers_to", "url", "html"


def make_third_party_record(
    page_id: int, body: bytes | None = None, extra: str = ""
) -> bytes:
    """Build a record as another tool might: WARC/1.0, a folded header and a hex SHA-256 digest."""
    body = generate_text(page_id, 150).encode() if body is None else body
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{page_id}>\r\n"
        "WARC-Date: 2025-03-01T00:00:00Z\r\n"
        f"WARC-Block-Digest: sha256:{sha256(body).hexdigest()}\r\n"
        f"{extra}Page-ID: {page_id}\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    return session


@pytest.mark.parametrize(
    ("session", "compress"), [("spark", True), ("cluster_spark", False)]
)
def test_pages_round_trip_with_large_duplicates_as_revisits(
    request, tmp_path, session, compress
):
    spark = request.getfixturevalue(session)
    large_html, small_html = "é" * 500, "x" * 999
    nested_record = f"\r\n\r\n{make_third_party_record(99).decode()}\0"
    cases = {
        (1, "http://a.example/1", large_html): ("revisit", 3),
        (3, "http://a.example/3", large_html): ("response", None),
        (3, "http://a.example/2", large_html): ("revisit", 3),
        (None, None, large_html): ("revisit", 3),
        (4, "http://a.example/é", small_html): ("response", None),
        (5, "http://a.example/5", small_html): ("response", None),
        (-6, "http://a.example/WARC/1.1", nested_record): ("response", None),
        (7, "http://a.example/7", ""): ("response", None),
    }
    input_rows = [*cases, *list(cases)[:2]]
    injection_row = 8, "http://a.example/ \r\nPage-ID: 9", None
    write_warc(
        make_df(spark, [*input_rows, injection_row], PAGES_SCHEMA),
        f"{tmp_path}/out",
        compress=compress,
    )
    records, gaps = read_warc(spark, f"{tmp_path}/out")
    expected = [(row[0], *cases[row], *row[1:]) for row in input_rows]
    expected.append((8, "response", None, "http://a.example/%20%0D%0APage-ID:%209", ""))
    assert sorted(
        collect_tuples(resolve_archived_pages(records), *RESULT_COLUMNS), key=str
    ) == sorted(expected, key=str)
    assert gaps.isEmpty()


def test_writer_follows_warc_format_and_supports_very_large_pages(spark, tmp_path):
    html = generate_text(1, 1000) * 2700
    pages = make_df(
        spark,
        [(1, "http://a.example/", html), (2, "http://b.example/", html)],
        PAGES_SCHEMA,
    )
    write_warc(pages, f"{tmp_path}/out", datetime(2025, 3, 1, tzinfo=UTC))
    unparsed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    )
    by_type = {}
    while unparsed:
        header, _, rest = unparsed.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block, unparsed = (
            rest[: (size := int(fields["Content-Length"]))],
            rest[size + 4 :],
        )
        assert (version, rest[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
        assert fields["WARC-Date"] == "2025-03-01T00:00:00Z"
        for name, content in {"Block": block, "Payload": html.encode()}.items():
            digest = b32encode(sha1(content).digest()).decode()
            assert fields[f"WARC-{name}-Digest"] == f"sha1:{digest}"
        by_type[fields["WARC-Type"]] = fields | {
            "body": len(block.partition(b"\r\n\r\n")[2])
        }
    assert (
        by_type["response"]["body"] == len(html.encode()) > 2**24
        and not by_type["revisit"]["body"]
    )
    assert by_type["revisit"]["WARC-Refers-To"] == by_type["response"]["WARC-Record-ID"]
    assert re.fullmatch(
        "<urn:uuid:[0-9a-f-]{36}>", by_type["revisit"]["WARC-Record-ID"]
    )

    session = session_with_split_size(spark, 30_000)
    records, gaps = read_warc(session, f"{tmp_path}/out", with_payloads=False)
    payload_metadata = collect_tuples(
        resolve_archived_pages(records), "payload_bytes", "payload_digest"
    )
    assert (
        payload_metadata == [(len(html.encode()), sha1(html.encode()).hexdigest())] * 2
        and gaps.isEmpty()
    )


@pytest.mark.parametrize("split_bytes", [700, 10**6, None])
def test_reader_recovers_after_corruption_and_reports_exact_gaps(
    spark, tmp_path, split_bytes, monkeypatch, caplog
):
    wrong_digest = f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
    spurious_magic_bytes = bytes(2000) + b"WARC/1.1\r\n\x1f\x8b\x08"
    nested_archive = (
        bytes(800)
        + make_third_party_record(60)
        + gzip.compress(make_third_party_record(61))
    )
    segments = [
        (b"leading junk", "no_record"),
        (gzip.compress(make_third_party_record(1)), [1]),
        (flip_bit(gzip.compress(make_third_party_record(2)), 200), "gzip"),
        (
            gzip.compress(make_third_party_record(3) + make_third_party_record(4)),
            [3, 4],
        ),
        (
            gzip.compress(make_third_party_record(5))[:300] + spurious_magic_bytes,
            "gzip",
        ),
        (make_third_party_record(6, nested_archive), [6]),
        (flip_bit(make_third_party_record(7), 600), "block_digest"),
        (gzip.compress(b""), []),
        (make_third_party_record(8)[:40], "header"),
        (make_third_party_record(9), [9]),
        (
            make_third_party_record(10).replace(b"Length: ", b"Length: 9999999"),
            "length",
        ),
        (make_third_party_record(11, b""), [11]),
        (make_third_party_record(12, extra=wrong_digest), "payload_digest"),
        (make_third_party_record(13), [13]),
        (make_third_party_record(14)[:-9], "length"),
    ]
    (tmp_path / "a b.warc.gz").write_bytes(b"".join(content for content, _ in segments))
    end_offsets = list(accumulate(len(content) for content, _ in segments))
    spans = [
        (stop - len(content), stop, outcome)
        for (content, outcome), stop in zip(segments, end_offsets)
    ]
    if split_bytes is None:
        monkeypatch.setattr(ranges, "can_open", lambda *_: False)

    records, gaps = read_warc(
        session_with_split_size(spark, split_bytes or 700), str(tmp_path)
    )
    assert collect_tuples(records, "start", "stop", "page_id") == [
        (start, stop, page_id)
        for start, stop, outcome in spans
        if isinstance(outcome, list)
        for page_id in outcome
    ]
    assert collect_tuples(gaps, "start", "stop", "failed") == [
        span for span in spans if isinstance(span[2], str)
    ]
    assert "in 8 gaps" in caplog.text


@pytest.mark.parametrize("compress", [gzip.compress, bytes])
def test_intact_records_are_recovered_after_random_corruption(compress):
    rng = random.Random(1)
    records = [compress(make_third_party_record(n)) for n in range(12)]
    archive = b"".join(records)
    end_offsets = list(accumulate(map(len, records)))
    for _ in range(300):
        start = rng.randrange(len(archive))
        stop = start + rng.choice([0, 1, 30, 2000])
        corrupted = (
            archive[:start] + rng.randbytes(rng.choice([0, 1, 50])) + archive[stop:]
        )
        segments = list(
            scan_segments(
                ranges.BufferedRangeReader(pa.BufferReader(corrupted)),
                0,
                len(corrupted),
            )
        )
        assert [0, *(segment.stop for segment in segments)] == [
            *(segment.start for segment in segments),
            len(corrupted),
        ]
        payloads = {segment.record.payload for segment in segments if segment.record}
        intact_ids = [
            n
            for n, end in enumerate(end_offsets)
            if end <= start or end - len(records[n]) >= stop
        ]
        assert {generate_text(n, 150).encode() for n in intact_ids} <= payloads
        assert payloads <= {generate_text(n, 150).encode() for n in range(12)}


def test_revisit_of_corrupt_response_has_no_payload(spark, tmp_path):
    html = generate_text(1, 300)
    duplicate_pages = make_df(spark, [(1, "a:", html), (2, "b:", html)], PAGES_SCHEMA)
    write_warc(duplicate_pages, f"{tmp_path}/out", compress=False)
    content = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc"))
    (tmp_path / "damaged.warc").write_bytes(
        flip_bit(content, content.index(html.encode()))
    )
    pages = resolve_archived_pages(read_warc(spark, f"{tmp_path}/damaged.warc").records)
    assert collect_tuples(pages) == [(1, None, None, "revisit", None, "a:", None)]


def test_archived_pages_query_returns_digest_for_every_page(spark, medium_study):
    rows = pq.read_table(f"{medium_study}/pages.parquet").sort_by("page_id").to_pylist()
    max_id_by_html = {row["html"]: row["page_id"] for row in rows}
    expected = []
    for row in rows:
        payload = row["html"].encode()
        original_id = max_id_by_html[row["html"]]
        is_revisit = len(payload) >= 1000 and original_id != row["page_id"]
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        expected.append(
            (
                row["page_id"],
                len(payload),
                sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert collect_tuples(queries.archived_pages(spark, medium_study)) == expected
