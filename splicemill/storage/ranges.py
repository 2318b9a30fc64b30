"""Byte-range file reads inside tasks.

Spark's built-in readers take their paths from the driver and never split a gzip file. Here a
DataFrame lists the files and byte ranges, and each task reads its ranges through Arrow's file
systems: local mounts, HDFS and the common object stores. Callers should check ``can_open`` first
and fall back to Spark's readers.
"""

import math
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from splicemill.storage.filesystem import qualify_path
from splicemill.storage.parquet import materialize_with_metrics

MIN_SPLIT_BYTES = 2**18
READ_AHEAD_BYTES = 2**20
INFLATE_STEP_BYTES = 2**14
# Maximum match length for patterns passed to ``BufferedRangeReader.find``.
MAX_MATCH_BYTES = 32
# The ``wbits`` value that makes zlib read and write the gzip header and checksum.
GZIP_WBITS = 31

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_URI_PATTERN = re.compile(r"([^:]+):(?://([^/]*))?(/.*)", re.DOTALL)


class BufferedRangeReader:
    """Random-access file reader that serves nearby forward reads from a read-ahead buffer."""

    def __init__(self, file: pa.NativeFile, read_ahead: int = READ_AHEAD_BYTES):
        self.size = file.size()
        self._file, self._read_ahead = file, read_ahead
        self._held, self._held_from = b"", 0

    def read(self, offset: int, size: int) -> bytes:
        """Read ``size`` bytes at ``offset``, or fewer at the end of the file."""
        size = min(size, self.size - offset)
        buffer_pos = offset - self._held_from
        if size <= 0:
            return b""
        if buffer_pos < 0 or buffer_pos + size > len(self._held):
            fetch_size = min(max(size, self._read_ahead), self.size - offset)
            self._held, self._held_from, buffer_pos = (
                self._file.read_at(fetch_size, offset),
                offset,
                0,
            )
        return self._held[buffer_pos : buffer_pos + size]

    def find(self, pattern: re.Pattern[bytes], start: int, stop: int) -> int:
        """Return the offset of the first match in ``[start, stop)``, or ``stop`` if none."""
        for offset in range(start, stop, INFLATE_STEP_BYTES):
            if match := pattern.search(
                self.read(offset, INFLATE_STEP_BYTES + MAX_MATCH_BYTES)
            ):
                return min(offset + match.start(), stop)
        return stop

    def inflate(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Decompress the gzip member at ``offset``, yielding each chunk with the next file offset.

        Raises ``zlib.error`` if the member is corrupt, truncated or fails its checksum.
        """
        decompressor = zlib.decompressobj(GZIP_WBITS)
        while not decompressor.eof:
            if not (compressed := self.read(offset, INFLATE_STEP_BYTES)):
                raise zlib.error("the file ends within a gzip member")
            chunk = decompressor.decompress(compressed)
            offset += len(compressed) - len(decompressor.unused_data)
            yield chunk, offset


@contextmanager
def open_file(
    path: str, read_ahead: int = READ_AHEAD_BYTES
) -> Iterator[BufferedRangeReader]:
    """Open a file by its fully qualified path, including the scheme, as listed by Spark."""
    fs, arrow_path = _resolve_path(path)
    with fs.open_input_file(arrow_path) as file:
        yield BufferedRangeReader(file, read_ahead)


def can_open(spark: SparkSession, pattern: str) -> bool:
    """Return whether ``open_file`` can access an existing path, or a glob's base directory."""
    base_path = re.sub(
        r"[^/]*[*?\[{\\].*", "", qualify_path(spark, pattern), flags=re.DOTALL
    )
    try:
        fs, arrow_path = _resolve_path(base_path)
        return fs.get_file_info(arrow_path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the split size: bytes per core, capped at the session's maximum partition size."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    bytes_per_core = math.ceil(total_bytes / spark.sparkContext.defaultParallelism)
    return min(max_partition_bytes, max(bytes_per_core, MIN_SPLIT_BYTES))


def plan_file_splits(files_df: DataFrame) -> DataFrame:
    """Split each ``file_path`` into byte ranges by ``length``, and distribute them across tasks.

    Returns ``file_path``, ``split_start`` and ``split_stop``. Small files share a task.
    """
    nonempty_df, metrics = materialize_with_metrics(
        files_df.select("file_path", "length").filter("length > 0"),
        total="ifnull(sum(length), 0)",
    )
    size = split_bytes(files_df.sparkSession, metrics["total"])
    return (
        nonempty_df.selectExpr(
            "*", f"explode(sequence(0L, length - 1, {size}L)) AS split_start"
        )
        .selectExpr(
            "file_path",
            "split_start",
            f"least(split_start + {size}L, length) AS split_stop",
        )
        .repartition(max(math.ceil(metrics["total"] / size), 1))
    )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    scheme, authority, uri_path = _URI_PATTERN.fullmatch(path).groups("")
    fs, root = _get_filesystem(f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/")
    return fs, root.rstrip("/") + uri_path


@cache
def _get_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri)
