"""Tests for parallel reads and writes of one large file. All data and corruption are synthetic."""

import csv
import gzip
import io
import random
import struct

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from splicemill.errors import MalformedLinesError, SpliceMillError
from splicemill.jobs.ingest import ingest_sample_folders
from splicemill.plans import sizing
from splicemill.sources import splits, text, tsv
from splicemill.storage import bgzf, exports, ranges
from tests import worked_example as example
from tests.comparing import collect_tuples
from tests.made_up import make_df
from tests.worked_example import read_exported_files


def compress_bgzf_blocks(content: bytes, block_size: int) -> bytes:
    blocks = (
        bgzf.block(content[start : start + block_size])
        for start in range(0, len(content), block_size)
    )
    return b"".join(blocks) + bgzf.EOF_BLOCK


def read_lines_by_split(
    path, split_size: int, only_line_feeds: bool = False
) -> list[bytes]:
    file_size = path.stat().st_size
    bounds = [
        (start, min(start + split_size, file_size))
        for start in range(0, file_size, split_size)
    ]
    batches = (
        splits.iter_split_lines(f"file:{path}", *split, only_line_feeds)
        for split in bounds
    )
    return [line for batch in batches for lines in batch for line in lines]


def count_nonempty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("kind", ["plain", "blocks", "gzip", "mixed"])
def test_each_line_is_read_exactly_once_for_any_split_size(tmp_path, monkeypatch, kind):
    monkeypatch.setattr(splits, "TEXT_BYTES_PER_BATCH", 10)
    rng = random.Random(1)
    path = tmp_path / ("lines" if kind == "plain" else "lines.gz")
    for _ in range(150):
        tokens = [b"a", b"\xff", b"\n", b"\r", b"\r\n", b"long" * 20]
        content = b"".join(rng.choices(tokens, k=rng.randrange(60)))
        payload = rng.choice([b"", b"\xef\xbb\xbf"]) + content
        chunks = payload[:20], payload[20:90], payload[90:]
        bytes_by_kind = {
            "plain": payload,
            "blocks": compress_bgzf_blocks(payload, rng.choice([1, 7, 50])),
            "gzip": gzip.compress(payload),
            "mixed": compress_bgzf_blocks(chunks[0], 6)
            + gzip.compress(chunks[1])
            + compress_bgzf_blocks(chunks[2], 9),
        }
        path.write_bytes(bytes_by_kind[kind])
        split_size = rng.choice([5, 29, 31, 400])
        assert read_lines_by_split(path, split_size) == content.splitlines()
        lf_delimited_lines = [line.removesuffix(b"\n") for line in io.BytesIO(content)]
        assert (
            read_lines_by_split(path, split_size, only_line_feeds=True)
            == lf_delimited_lines
        )


def test_false_bgzf_headers_are_skipped(tmp_path):
    # Random bytes are incompressible, so the false header appears verbatim in the compressed file.
    random_bytes = random.Random(1).randbytes(3000)
    content = (random_bytes[:900] + bgzf.EOF_BLOCK[:18] + random_bytes[900:]) * 3
    (tmp_path / "a.gz").write_bytes(compress_bgzf_blocks(content, 3018))
    assert (tmp_path / "a.gz").read_bytes().count(bgzf.EOF_BLOCK[:18]) > 1
    assert read_lines_by_split(tmp_path / "a.gz", 500) == content.splitlines()


@pytest.mark.parametrize("size", [40, 10**6])
def test_corrupt_or_truncated_blocks_raise(tmp_path, size):
    valid_bgzf = compress_bgzf_blocks(
        b"".join(b"line %d\n" % n for n in range(300)), 200
    )
    for content in (valid_bgzf[:500] + b"??" + valid_bgzf[502:], valid_bgzf[:-40]):
        (tmp_path / "a.gz").write_bytes(content)
        with pytest.raises(MalformedLinesError, match="a.gz is damaged"):
            read_lines_by_split(tmp_path / "a.gz", size)


@pytest.mark.parametrize("name", ["b c%41.tsv.gz", "b.bgz"])
def test_bgzf_is_split_across_tasks_with_stable_line_ids(
    splitting_spark, tmp_path, name
):
    lines = [
        f"chr1\t{n}\t{n * n}\t1\t{n % 7}\tœs" if n % 50 else "" for n in range(3000)
    ]
    first, second, third = (
        "\n".join(lines[n : n + 1000]).encode() for n in (0, 1000, 2000)
    )
    (tmp_path / "a.txt").write_bytes(first)
    (tmp_path / name).write_bytes(compress_bgzf_blocks(second, 999))
    (tmp_path / "c.gz").write_bytes(gzip.compress(third))
    assert (
        count_nonempty_partitions(text.read_lines(splitting_spark, f"{tmp_path}/b*"))
        > 3
    )
    numbered_lines = collect_tuples(
        text.read_numbered_lines(splitting_spark, str(tmp_path))
    )
    assert [(row[0], row[2]) for row in numbered_lines] == list(enumerate(lines, 1))
    assert numbered_lines[1500][1] == f"file:{tmp_path}/{name}"


def test_falls_back_to_spark_io_when_tasks_cannot_open_filesystem(
    splitting_spark, tmp_path
):
    hadoop_conf = splitting_spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.elsewhere.link./in", tmp_path.as_uri())
    df = splitting_spark.range(5000)
    path = "viewfs://elsewhere/in/out"
    exports.write_tsv(df, path, ["id"], single_file=True)
    assert not ranges.can_open(splitting_spark, path)
    assert read_exported_files(f"{tmp_path}/out") == [["id", *map(str, range(5000))]]
    assert collect_tuples(
        tsv.read_tsv(splitting_spark, path, "id bigint")
    ) == collect_tuples(df)


def test_single_file_export_is_sorted_bgzf_written_in_parallel(
    splitting_spark, tmp_path
):
    df = (
        splitting_spark.range(9000).selectExpr("id", 'id / 7e4 AS `a"b`').repartition(4)
    )
    exports.write_tsv(df, f"{tmp_path}/one", [F.desc("id")], single_file=True)
    exports.write_tsv(df, f"{tmp_path}/many", [F.desc("id")])
    parts = read_exported_files(f"{tmp_path}/many")
    records = [line for lines in parts for line in lines[1:]]
    assert read_exported_files(f"{tmp_path}/one") == [[parts[0][0], *records]]

    (file,) = (tmp_path / "one").iterdir()
    content, blocks = file.read_bytes(), []
    while content:
        block_size = struct.unpack_from("<H", content, 16)[0] + 1
        blocks, content = [*blocks, gzip.decompress(content[:block_size])], content[
            block_size:
        ]
    # Expect one trailing partial block per task, plus the header block and the EOF block.
    assert sum(len(block) < bgzf.BLOCK_BYTES for block in blocks) == len(parts) + 2 > 3
    assert file.read_bytes().endswith(bgzf.EOF_BLOCK)
    with pytest.raises(SpliceMillError, match="exists"):
        exports.write_tsv(df, f"{tmp_path}/one", ["id"], single_file=True)


def test_part_files_are_merged_with_native_concat_when_supported(spark, tmp_path):
    # RawLocalFileSystem (no checksums) supports concat, so it stands in for HDFS.
    hadoop_conf = spark._jsc.hadoopConfiguration()
    session = spark.newSession()
    df = session.range(50).selectExpr("id", "string(id) AS line_text")
    overrides = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem"}
    overrides["fs.file.impl.disable.cache"] = "true"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranges, "can_open", lambda *_: False)
        patch.delattr(exports.binary, "_stream")
        try:
            for key, value in overrides.items():
                hadoop_conf.set(key, value)
            exports.write_gff3(df, f"{tmp_path}/out", ["id"], single_file=True)
        finally:
            for key in overrides:
                hadoop_conf.unset(key)
    assert read_exported_files(f"{tmp_path}/out") == [
        [exports.GFF3_HEADER, *map(str, range(50))]
    ]


def test_empty_single_file_export_has_header(spark, tmp_path):
    exports.write_tsv(spark.range(0), f"{tmp_path}/out", ["id"], single_file=True)
    assert read_exported_files(f"{tmp_path}/out") == [["id"]]
    assert tsv.read_tsv(spark, f"{tmp_path}/out", "id bigint").isEmpty()


@pytest.mark.parametrize(("name", "hot_rows"), [("a.tsv", 10**6), ("a.tsv.gz", 5)])
def test_quoted_line_breaks_are_read_across_splits(spark, tmp_path, name, hot_rows):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(sizing.MAX_GROUP_SETTING, str(hot_rows))
    session.conf.set(sizing.SMALL_INPUT_SETTING, str(hot_rows))

    def make_random_field() -> str | None:
        return "".join(rng.choices('ab "\t\n\ré', k=rng.randrange(6))) or None

    # The long field spans whole splits, and its lines look like records.
    rows = [(make_random_field(), n, make_random_field()) for n in range(600)] + [
        ("x\t1\ty\n" * 900, 600, None)
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter="\t")
    writer.writerow(["name", "place", "note"])
    for row in rng.sample(rows, len(rows)):
        writer.writerow(row)
        if row[1] % 10 == 0:
            buffer.write('5" tall\t-1\t\n')
    content = buffer.getvalue().encode()
    (tmp_path / name).write_bytes(
        compress_bgzf_blocks(content, 700) if name.endswith("gz") else content
    )

    assert count_nonempty_partitions(text.read_lines(session, str(tmp_path))) > 3
    actual_df = tsv.read_tsv(
        session, str(tmp_path), "name string, place int, note string"
    )
    assert (
        sorted(collect_tuples(actual_df), key=lambda row: row[1])
        == [('5" tall', -1, None)] * 61 + rows
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ('a\tb\n1\t"x\ny"\n2\t"open\nend\n', "a.tsv:4 is never closed"),
        ("a\tc\n", "has the header"),
        ("a\tb\n1\tx\ty\n", "Invalid record in .*1\tx\ty"),
        ("a\tb\none\tx\n", "Invalid record"),
    ],
)
def test_malformed_tsv_is_rejected_despite_column_pruning(
    spark, tmp_path, content, message
):
    (tmp_path / "a.tsv").write_text(content)
    with pytest.raises((MalformedLinesError, PySparkException), match=message):
        tsv.read_tsv(spark, str(tmp_path), "a int, b string").select("b").collect()


@pytest.mark.parametrize("tasks_can_open", [True, False])
def test_unchanged_sample_files_are_never_opened(
    spark, tmp_path, monkeypatch, tasks_can_open
):
    samples_dir = example.write_sample_folders(tmp_path / "in", example.JUNCTIONS[:4])
    source_names = example.SOURCE_NAMES | {"R[4]": "skin"}
    ingest_args = (
        spark,
        samples_dir,
        example.write_sheet(tmp_path / "sheet", source_names),
        f"{tmp_path}/archive",
    )
    ingest_sample_folders(*ingest_args)
    row_with_glob_chars = example.JUNCTIONS[0] | {"sample_id": "R[4].1"}
    example.write_sample_folders(
        tmp_path / "in", [*example.JUNCTIONS[4:], row_with_glob_chars]
    )
    original_read_listed = text.read_listed

    def delete_ingested_file_then_read(files, path):
        (tmp_path / "in" / "RUN1.1" / "SJ.out.tab").unlink()
        return original_read_listed(files, path)

    monkeypatch.setattr(sizing, "MAX_FILTER_VALUES", 1)
    monkeypatch.setattr(ranges, "can_open", lambda *_: tasks_can_open)
    monkeypatch.setattr(text, "read_listed", delete_ingested_file_then_read)
    monkeypatch.delattr(text, "read_splits")
    counts = collect_tuples(
        ingest_sample_folders(*ingest_args).junctions().groupBy("sample_id").count()
    )
    assert counts == [("RUN1.1", 4), ("RUN2.1", 3), ("RUN3.1", 5), ("R[4].1", 1)]


def test_reads_thousands_of_files_listed_in_a_dataframe(spark, tmp_path):
    for n in range(6000):
        (tmp_path / str(n)).write_text(f"{n:04}\n")
    files = [(f"file:{tmp_path}/{n}", 5) for n in range(500, 6000)]
    lines_df = splits.read_files_distributed(
        make_df(spark, files, "file_path string, length bigint")
    )
    assert collect_tuples(lines_df, "line_text") == [
        (f"{n:04}",) for n in range(500, 6000)
    ]
