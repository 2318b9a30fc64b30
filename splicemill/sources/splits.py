"""Byte-range line reader for plain, gzip and block-gzip files listed in a DataFrame."""

import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from splicemill.errors import MalformedLinesError
from splicemill.plans.tasks import map_batches, iter_tuples
from splicemill.storage import bgzf
from splicemill.storage.ranges import BufferedRangeReader, open_file, plan_file_splits

GZIP_SUFFIXES = (".gz", ".bgz")
TEXT_BYTES_PER_BATCH = 2**20


def read_files_distributed(
    files: DataFrame, only_line_feeds: bool = False
) -> DataFrame:
    """Read ``file_path``, ``line_text`` and ``split_start`` from files listed with a ``length``.

    Only the listed files are opened, and the list is never collected to the driver. Plain and
    block-gzip files are split across tasks; a regular gzip file is read by one task. As in Spark's
    text reader, a carriage return also ends a line, unless ``only_line_feeds`` is set.
    """

    def read_batches(batches):
        for path, start, stop in iter_tuples(batches):
            for lines in iter_split_lines(path, start, stop, only_line_feeds):
                yield pa.repeat(path, len(lines)), lines, pa.repeat(start, len(lines))

    lines = map_batches(
        plan_file_splits(files),
        read_batches,
        "file_path string, line binary, split_start long",
    )
    return lines.selectExpr("file_path", "string(line) AS line_text", "split_start")


def iter_split_lines(
    path: str, start: int, stop: int, only_line_feeds: bool
) -> Iterator[list[bytes]]:
    """Yield a split's lines in batches: those following its line feeds, plus line 1 at offset 0."""
    read_chunks = (
        bgzf.inflate_from if path.endswith(GZIP_SUFFIXES) else _iter_uncompressed_chunks
    )
    with open_file(path) as file:
        try:
            chunks = _align_to_split_boundaries(
                read_chunks(file, start, stop), opens_file=start == 0
            )
            for batch_index, text in enumerate(
                _iter_complete_lines(chunks, only_line_feeds)
            ):
                if start == batch_index == 0:
                    text = text.removeprefix(BOM_UTF8)
                if text and only_line_feeds:
                    yield text.removesuffix(b"\n").split(b"\n")
                elif text:
                    yield text.splitlines()
        except zlib.error as error:
            raise MalformedLinesError(
                f"{path} is damaged after byte {start}: {error}"
            ) from error


def _iter_uncompressed_chunks(
    file: BufferedRangeReader, start: int, stop: int
) -> Iterator[tuple[bytes, bool]]:
    for range_start, range_stop, in_split in [
        (start, stop, True),
        (stop, file.size, False),
    ]:
        for offset in range(range_start, range_stop, bgzf.BLOCK_BYTES):
            yield file.read(
                offset, min(bgzf.BLOCK_BYTES, range_stop - offset)
            ), in_split


def _align_to_split_boundaries(
    chunks: Iterator[tuple[bytes, bool]], opens_file: bool
) -> Iterator[bytes]:
    """Skip the line owned by the previous split, and read past the end to finish the last line."""
    started = opens_file
    for chunk, in_split in chunks:
        head, line_feed, tail = chunk.partition(b"\n")
        if in_split:
            yield chunk if started else tail
            started = started or bool(line_feed)
        elif started:
            yield head + line_feed
        if not in_split and (line_feed or not started):
            return


def _iter_complete_lines(
    chunks: Iterator[bytes], only_line_feeds: bool
) -> Iterator[bytes]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffered_bytes += len(chunk)
        line_end = chunk.rfind(b"\n") + 1
        if not (line_end or only_line_feeds):
            # Ignore a trailing carriage return, since its line feed may be in the next chunk.
            line_end = chunk.rfind(b"\r", 0, -1) + 1
        if line_end and buffered_bytes >= TEXT_BYTES_PER_BATCH:
            yield b"".join([*buffer, chunk[:line_end]])
            buffer = []
            buffered_bytes = 0
            chunk = chunk[line_end:]
        buffer.append(chunk)
    yield b"".join(buffer)
