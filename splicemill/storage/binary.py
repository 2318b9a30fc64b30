"""Write task-compressed binary data as part files, or concatenate the parts into one file."""

import os
import re
from collections.abc import Sequence
from contextlib import closing
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from splicemill.plans.tasks import map_rows
from splicemill.storage import filesystem, ranges

# A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
GZIP_MEMBER_SUFFIX = "\0"
COPY_BUFFER_BYTES = 8 * 2**20

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def write_binary_parts(
    df: DataFrame, folder: str, terminator: str = GZIP_MEMBER_SUFFIX
) -> None:
    """Write each partition's concatenated binary values as one file in a new directory.

    All values must end with ``terminator``, which is stripped and then restored as the line
    separator. This lets arbitrary bytes use Spark's text writer, with its file system support and
    safe task retries.
    """
    (column,) = df.columns
    text_df = df.selectExpr(
        f"string(substr({column}, 1, length({column}) - {len(terminator)}))"
    )
    text_df.write.option("maxRecordsPerFile", 0).text(
        folder, compression="none", lineSep=terminator
    )


def rename_part_files(spark: SparkSession, folder: str, suffix: str) -> None:
    """Rename the files written by ``write_binary_parts`` to ``part-<partition><suffix>``."""
    for path in filesystem.glob(spark, f"{filesystem.escape_glob(folder)}/part-*.txt"):
        stem = re.match(r"part-\d+", path.rpartition("/")[2])[0]
        filesystem.rename(spark, path, f"{folder}/{stem}{suffix}")


def concat_files(spark: SparkSession, folder: str, target: str) -> None:
    """Concatenate the files in a scratch directory, in natural sort order, into a new file.

    The target is created atomically. On a mounted file system, tasks copy the parts in parallel.
    HDFS only relinks the blocks. Other file systems have no native concat, so the parts are
    streamed sequentially through the driver.
    """
    parent, _, name = target.rpartition("/")
    fs, hadoop_path = filesystem.locate(spark, parent)
    fs.mkdirs(hadoop_path)
    temp_path = filesystem.qualify_path(spark, f"{parent}/.{name}.joining")
    parts, sizes = zip(*_list_sorted_parts(spark, folder))
    is_same_fs = fs.getUri().equals(filesystem.locate(spark, folder)[0].getUri())
    if temp_path.startswith("file:") and ranges.can_open(spark, folder):
        _copy_parts_distributed(spark, parts, sizes, temp_path)
    elif is_same_fs and fs.hasPathCapability(hadoop_path, _CONCAT_CAPABILITY):
        _concat_on_hdfs(spark, parts, temp_path)
    else:
        _stream(spark, parts, temp_path)
    if fs.getFileStatus(filesystem.locate(spark, temp_path)[1]).getLen() != sum(sizes):
        raise OSError(f"{target} did not get all of its parts")
    filesystem.rename(spark, temp_path, target)


def _list_sorted_parts(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """List the path and size of each visible, non-empty file; part 100000 follows part 99999."""
    fs, pattern = filesystem.locate(spark, f"{filesystem.escape_glob(folder)}/[!_.]*")
    files = [
        (status.getPath().toString(), status.getLen())
        for status in fs.globStatus(pattern)
    ]
    nonempty = (file for file in files if file[1])
    return sorted(
        nonempty, key=lambda file: re.sub(r"\d+", lambda m: m[0].zfill(12), file[0])
    )


def _copy_parts_distributed(
    spark: SparkSession, parts: Sequence[str], sizes: Sequence[int], target: str
) -> None:
    """Copy the parts to their offsets in the target file in parallel.

    Task retries are idempotent: the parts are already stored and their offsets are fixed.
    """
    local_path = re.sub("^file:/*", "/", target)

    def copy_parts(rows):
        for path, offset in rows:
            descriptor = os.open(local_path, os.O_WRONLY | os.O_CREAT, 0o666)
            with open(descriptor, "wb") as output, ranges.open_file(path) as part:
                output.seek(offset)
                for start in range(0, part.size, COPY_BUFFER_BYTES):
                    output.write(part.read(start, COPY_BUFFER_BYTES))
            yield (path,)

    offsets_df = spark.createDataFrame(
        pa.table({"path": parts, "at": [0, *accumulate(sizes[:-1])]})
    )
    partitioned_df = offsets_df.repartition(
        min(len(parts), spark.sparkContext.defaultParallelism)
    )
    map_rows(partitioned_df, copy_parts, "copied string").write.format("noop").mode(
        "append"
    ).save()


def _concat_on_hdfs(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Move the parts to the target's directory, as HDFS requires, and concatenate them."""
    fs, hadoop_path = filesystem.locate(spark, target)
    sources = spark.sparkContext._gateway.new_array(
        filesystem.get_hadoop_path_class(spark), len(parts)
    )
    for index, path in enumerate(parts):
        filesystem.rename(spark, path, f"{target}.{index}")
        sources[index] = filesystem.locate(spark, f"{target}.{index}")[1]
    filesystem.write_bytes(spark, target, b"")
    fs.concat(hadoop_path, sources)


def _stream(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    fs, hadoop_path = filesystem.locate(spark, target)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for source_fs, part in (filesystem.locate(spark, path) for path in parts):
            with closing(source_fs.open(part)) as input_stream:
                input_stream.transferTo(output_stream)
