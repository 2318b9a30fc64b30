"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


def get_hadoop_path_class(spark: SparkSession):
    """Return the Hadoop ``Path`` JVM class."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves identically in any process."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches anything."""
    fs, hadoop_path = locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def move_files(
    spark: SparkSession, pattern: str, folder: str, prefix: str = ""
) -> None:
    """Move the files that match a pattern into a directory, with one rename per file."""
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)
    for path in glob(spark, pattern):
        rename(spark, path, f"{folder}/{prefix}{path.rpartition('/')[2]}")


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file within its file system."""
    fs, hadoop_path = locate(spark, path)
    if not fs.rename(hadoop_path, locate(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file; fail if it exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new UTF-8 file; fail if it exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def encode_folder_name(label: str) -> str:
    """Encode a label as a single non-hidden path segment, preventing path traversal."""
    escaped = quote(label, safe="")
    for reserved in "~._":
        escaped = escaped.replace(reserved, f"%{ord(reserved):X}")
    return escaped.replace("%", "~") or "~"


def decode_folder_name(name: str) -> str:
    """Decode a name produced by ``encode_folder_name``."""
    return "" if name == "~" else unquote(name.replace("~", "%"))


def decode_folder_name_sql(name: str) -> str:
    """Return the SQL equivalent of ``decode_folder_name`` for a column."""
    return f"IF({name} = '~', '', url_decode(replace({name}, '~', '%')))"
