"""Size estimates and skew checks used to choose partitioning and join strategies."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splicemill.storage.parquet import materialize, materialize_with_count

SMALL_INPUT_SETTING = "spark.splicemill.smallInputBytes"
MAX_GROUP_SETTING = "spark.splicemill.maxGroupRows"
TASK_INPUT_SETTING = "spark.splicemill.taskInputBytes"
DEFAULTS = {
    SMALL_INPUT_SETTING: 10 * 2**20,
    MAX_GROUP_SETTING: 1_000_000,
    TASK_INPUT_SETTING: 6 * 2**20,
}
UNKNOWN_BYTES = 2**63 - 1
MAX_FILTER_VALUES = 5000
ROW_GROUP_BYTES = 128 * 2**20
# Adjacent lines share their keys and much of their text, so keep them in the same partition.
LINE_BLOCK = "shiftright(line_id, 8)"


def setting(rows: DataFrame, name: str) -> int:
    """Read a size limit from the session config, falling back to ``DEFAULTS``."""
    return int(rows.sparkSession.conf.get(name, str(DEFAULTS[name])))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the plan's input sizes without running a job. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the plan's inputs are small enough to fit comfortably in one task."""
    return estimate_input_bytes(rows) < setting(rows, SMALL_INPUT_SETTING)


def estimate_task_count(rows: DataFrame) -> int:
    """Return the task count that meets the per-task input size, with at least one task per core."""
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    if input_bytes >= UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = math.ceil(input_bytes / setting(rows, TASK_INPUT_SETTING))
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def partition_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Shuffle once into ``estimate_task_count`` partitions for all later groupings that include ``keys``.

    When few rows are combined, map-side aggregation would only hold a whole file split in memory.
    Small inputs are returned unchanged.
    """
    return (
        rows if is_small(rows) else rows.repartition(estimate_task_count(rows), *keys)
    )


def range_sort(rows: DataFrame, sort_cols: list[str | Column]) -> DataFrame:
    """Sort into ``estimate_task_count`` range partitions so that task size does not grow with the input."""
    if is_small(rows) or estimate_input_bytes(rows) >= UNKNOWN_BYTES:
        return rows.orderBy(*sort_cols)
    return rows.repartitionByRange(
        estimate_task_count(rows), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def detect_hot_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Check whether any group is hot, that is, too large for one task.

    The result is stored in the last key column's metadata, so downstream steps that group by
    these keys or a superset can call ``has_hot_group`` instead of counting again.
    """
    if has_hot_group(rows, keys) is not None:
        return rows
    is_oversized = f"count > {setting(rows, MAX_GROUP_SETTING)}"
    is_skewed = (
        not is_small(rows)
        and rows.groupBy(*keys).count().filter(is_oversized).count() > 0
    )
    return rows.withMetadata(keys[-1], {"grouped_by": keys, "has_hot_group": is_skewed})


def has_hot_group(rows: DataFrame, keys: list[str]) -> bool | None:
    """Return the result ``detect_hot_groups`` recorded for these keys, or None if there is none."""
    for metadata in (rows.schema[key].metadata for key in keys):
        if "grouped_by" in metadata and set(metadata["grouped_by"]) <= set(keys):
            return metadata["has_hot_group"]
    return None


def colocate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by ``keys`` if known to have no hot group, so windows within them share a shuffle."""
    return rows.repartition(*keys) if has_hot_group(rows, keys) is False else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's files are small; otherwise return it unchanged.

    Broadcasting avoids shuffling hot keys when joining on a sample, tissue or sequence.
    """
    return F.broadcast(rows) if is_small(rows) else rows


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table for joining back, and broadcast it if small."""
    return broadcast_if_small(materialize(rows))


def semi_join_on_column(
    rows: DataFrame, filter_df: DataFrame, column: str
) -> DataFrame:
    """Keep the rows whose ``column`` value occurs in ``filter_df``.

    With few distinct values, use an IN filter so the scan can skip files and pages. Otherwise,
    use a left semi join.
    """
    if (values := collect_distinct_if_few(filter_df, column)) is not None:
        return rows.filter(F.col(column).isin(values))
    return rows.join(filter_df.select(column).distinct(), column, "left_semi").select(
        *rows.columns
    )


def collect_distinct_if_few(rows: DataFrame, column: str) -> list | None:
    """Collect a column's distinct values, or return None if there are over ``MAX_FILTER_VALUES``."""
    distinct_rows = (
        rows.select(column).distinct().limit(MAX_FILTER_VALUES + 1).collect()
    )
    return (
        [value for (value,) in distinct_rows]
        if len(distinct_rows) <= MAX_FILTER_VALUES
        else None
    )


def spread(lines: DataFrame) -> DataFrame:
    """Repartition lines before expensive parsing if there may be fewer row groups than cores."""
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    has_enough_row_groups = estimate_input_bytes(lines) >= n_cores * ROW_GROUP_BYTES
    return (
        lines
        if has_enough_row_groups
        else lines.repartition(n_cores, F.expr(LINE_BLOCK))
    )


def index_distinct_values(
    rows: DataFrame, column: str, **totals: str
) -> tuple[DataFrame, int]:
    """Materialize and count a column's distinct values, such as samples or tissues.

    Each value gets a zero-based ``place`` in code point order, plus the SQL aggregates in ``totals``.
    """
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in totals.items()]
    distinct_df = (
        rows.groupBy(column).agg(*aggregates)
        if totals
        else rows.select(column).distinct()
    )
    return materialize_with_count(
        distinct_df.selectExpr(
            "*", f"row_number() OVER (ORDER BY {column}) - 1 AS place"
        )
    )
