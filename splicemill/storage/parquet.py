"""Read, write and materialize write-once Parquet tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from splicemill.storage.filesystem import locate
from splicemill.storage.scratch import (
    prompt_shuffle_cleanup,
    new_scratch_path,
    scratch_scope,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to fewer partitions than this keeps a file open for each and skips the sort.
MAX_FILE_WRITERS = 8

_file_writers_lock = Lock()


def load(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema; return an empty DataFrame if no paths are given."""
    if not paths:
        return spark.range(0).selectExpr(
            f"inline(CAST(array() AS array<struct<{schema}>>))"
        )
    return spark.read.schema(schema).parquet(*paths)


def save(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, path: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``save``, but also compute the named SQL aggregates in the same pass."""
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    return save(rows.observe(observation, *aggregates), path), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a join broadcasts the table only if it is small, and can split skewed keys
    otherwise. A DataFrame that is already a plain scan is returned unchanged.
    """
    if rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        return rows
    return save(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_text(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Like ``materialize``, but with zstd compression, which is worth the cost for long text lines.

    With ``split_by``, the table is partitioned by that column as in ``materialize_partitioned``.
    """
    if split_by is None:
        return save(
            rows, new_scratch_path(rows.sparkSession, "table"), compression="zstd"
        )
    return materialize_partitioned(rows, split_by, compression="zstd")


def materialize_partitioned(
    rows: DataFrame, partition_column: str, **options: str
) -> DataFrame:
    """Like ``materialize``, but partitioned by a low-cardinality column of fixed labels.

    Filters on that column benefit from partition pruning. The column comes last in the result.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "table")
    with _concurrent_file_writers(spark):
        rows.write.options(**options).parquet(path, partitionBy=partition_column)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute the named SQL aggregates in the same pass."""
    return save_with_metrics(
        rows, new_scratch_path(rows.sparkSession, "table"), **metrics
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count the rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows="count(*)")
    return materialized_df, metrics["n_rows"]


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, and clean up intermediate tables and shuffle files."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark), prompt_shuffle_cleanup(spark):
        return save(build(), path)


class IterationState:
    """State table of an iterative algorithm. Only the latest version is kept in scratch storage."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def advance(
        self, rows: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the next version like ``materialize_with_metrics``, then delete the old one."""
        spark = rows.sparkSession
        previous_path = self._latest
        self._latest = new_scratch_path(spark, "pass")
        result = save_with_metrics(rows, self._latest, **metrics)
        if previous_path:
            fs, hadoop_path = locate(spark, previous_path)
            fs.delete(hadoop_path, True)
        return result


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers so that a partitioned write can skip its sort.

    The setting is session-wide, so it is restored on exit.
    """
    with _file_writers_lock:
        previous_value = spark.conf.get(MAX_FILE_WRITERS_KEY)
        spark.conf.set(MAX_FILE_WRITERS_KEY, str(MAX_FILE_WRITERS))
        try:
            yield
        finally:
            spark.conf.set(MAX_FILE_WRITERS_KEY, previous_value)
