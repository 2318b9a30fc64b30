"""Read plain, gzip or block-gzip text files into DataFrames with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.errors import MissingInputError
from splicemill.functions.text import percent_decode
from splicemill.plans.sizing import estimate_input_bytes, materialize_lookup
from splicemill.sources.splits import read_files_distributed
from splicemill.storage import filesystem, ranges
from splicemill.storage.parquet import materialize

# Directly after a scan, generated IDs are consecutive within each file split.
SCAN_ORDER_EXPR = "monotonically_increasing_id()"

FILE_PATH_EXPR = f"{percent_decode('_metadata.file_path')} AS file_path"
_LINE_EXPRS = [
    FILE_PATH_EXPR,
    "value AS line_text",
    "_metadata.file_block_start AS split_start",
]


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if nothing matches ``path``."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No {what} found at {path}")


def is_landing_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, path: str, only_line_feeds: bool = False
) -> DataFrame:
    """Read ``file_path`` and ``line_text`` from a file, directory or glob pattern.

    A carriage return also ends a line, unless ``only_line_feeds`` is set. Path filters prune files.
    """
    return read_splits(spark, path, only_line_feeds).drop("split_start")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, with a 1-based ``line_id`` that runs across all files in name order.

    The lines are materialized once, which keeps their IDs stable across task retries and makes
    gzip input splittable for downstream stages.
    """
    lines = materialize_with_scan_order(read_splits(spark, path))
    numbered = add_file_order_ordinal(lines, ["file_path", "split_start"], "scan_order")
    return numbered.selectExpr("ordinal AS line_id", "file_path", "line_text")


def read_splits(
    spark: SparkSession, path: str, only_line_feeds: bool = False
) -> DataFrame:
    """Like ``read_lines``, with the byte offset of each line's file split as ``split_start``.

    Spark reads a large ``.gz`` file in a single task and does not recognize ``.bgz``. These files
    are read by byte range instead, which parallelizes the read if they are block gzip.
    """
    scan = spark.read.text(path, lineSep="\n" if only_line_feeds else None)
    extensions = {name.rpartition(".")[2] for name in scan.inputFiles()}
    total_bytes = estimate_input_bytes(scan)
    size_threshold = 2 * ranges.split_bytes(spark, total_bytes)
    may_need_range_reads = "bgz" in extensions or (
        "gz" in extensions and total_bytes > size_threshold
    )
    if not (may_need_range_reads and ranges.can_open(spark, path)):
        return scan.selectExpr(*_LINE_EXPRS)

    def needs_range_read(name_col: str, size_col: str) -> str:
        return f"(endswith({name_col}, '.bgz') OR endswith({name_col}, '.gz') AND {size_col} > {size_threshold})"

    native_scan = scan.filter(
        f"NOT {needs_range_read('_metadata.file_name', '_metadata.file_size')}"
    )
    range_files = list_files(spark, path).filter(
        needs_range_read("file_path", "length")
    )
    return native_scan.selectExpr(*_LINE_EXPRS).union(
        read_files_distributed(range_files, only_line_feeds)
    )


def read_listed(files: DataFrame, path: str) -> DataFrame:
    """Like ``read_splits``, but open only ``files``, a subset of the rows from ``list_files``."""
    if ranges.can_open(files.sparkSession, path):
        return read_files_distributed(files)
    # Spark's reader needs the paths on the driver, which already held them all during listing.
    paths = [
        filesystem.escape_glob(name)
        for (name,) in files.select("file_path").toLocalIterator()
    ]
    return files.sparkSession.read.text(paths).selectExpr(*_LINE_EXPRS)


def materialize_with_scan_order(lines: DataFrame) -> DataFrame:
    """Add ``scan_order`` and materialize. ``lines`` must be unshuffled ``read_splits`` output."""
    return materialize(lines.selectExpr("*", f"{SCAN_ORDER_EXPR} AS scan_order"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty files that ``read_lines`` would read, without opening them.

    Returns ``file_path``, ``length`` and a ``stamp`` that changes when the file is modified.
    """
    stamp_expr = "concat(length, ' ', unix_micros(modificationTime)) AS stamp"
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(FILE_PATH_EXPR, "length", stamp_expr)
    )


def add_file_order_ordinal(
    rows: DataFrame, split: list[str], order_col: str, per_file: bool = False
) -> DataFrame:
    """Add a 1-based ``ordinal`` from ``order_col``, which must be consecutive within each split.

    Numbering spans all files unless ``per_file`` is set. The window sums only one row per split.
    """
    window_spec = (
        f"{'PARTITION BY file_path' if per_file else ''} ORDER BY {', '.join(split)}"
    )
    split_sizes = rows.groupBy(*split).agg(
        F.expr("count(*) AS size"), F.expr(f"max({order_col}) AS last")
    )
    offsets = materialize_lookup(
        split_sizes.selectExpr(
            *split, f"sum(size) OVER ({window_spec}) - last AS shift"
        )
    )
    return rows.join(offsets, split).selectExpr(
        *rows.columns, f"{order_col} + shift AS ordinal"
    )
