"""Limit the input split size of scans that feed a shuffle with many partitions."""

import threading

from pyspark.sql import DataFrame

from splicemill.plans.sizing import (
    TASK_INPUT_SETTING,
    estimate_input_bytes,
    setting,
    estimate_task_count,
)
from splicemill.storage.parquet import materialize
from splicemill.storage.ranges import split_bytes

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
# Up to this many partitions, Spark writes shuffle rows directly without buffering them.
BYPASS_MERGE_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
# Shuffle writes need less memory than aggregation, and fewer map tasks produce larger shuffle blocks.
TASK_INPUTS_PER_SPLIT = 3

_split_lock = threading.Lock()


def materialize_with_small_splits(df: DataFrame) -> DataFrame:
    """Materialize a plan that starts with ``partition_by`` if its input splits would be too large.

    A map task that writes hundreds of shuffle partitions buffers its whole file split uncompressed.
    The split size is a session-wide setting, so it is lowered only while the plan runs. Use this
    where the result is small or would be materialized anyway. Parquet row groups cannot be split.
    """
    spark = df.sparkSession
    if estimate_task_count(df) <= int(spark.conf.get(BYPASS_MERGE_SETTING, "200")):
        return df
    max_split_bytes = TASK_INPUTS_PER_SPLIT * setting(df, TASK_INPUT_SETTING)
    with _split_lock:
        if split_bytes(spark, estimate_input_bytes(df)) <= max_split_bytes:
            return df
        original_split_size = spark.conf.get(SPLIT_SIZE_SETTING, None)
        spark.conf.set(SPLIT_SIZE_SETTING, str(max_split_bytes))
        try:
            return materialize(df)
        finally:
            if original_split_size is None:
                spark.conf.unset(SPLIT_SIZE_SETTING)
            else:
                spark.conf.set(SPLIT_SIZE_SETTING, original_split_size)
