"""Bucket a table once so that downstream joins and aggregations avoid a shuffle."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from splicemill.plans.sizing import estimate_input_bytes
from splicemill.storage.scratch import new_scratch_path

BYTES_PER_BUCKET = 16 * 2**20


def materialize_bucketed(
    df: DataFrame,
    keys: list[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write ``df`` to scratch space bucketed by ``keys``, avoiding later shuffles on those keys.

    ``transform`` runs after repartitioning, so it can group by the same keys without a shuffle.
    Bucketing requires a catalog entry, so the table is registered until its read plan is built.
    """
    spark = df.sparkSession
    table_name = f"splicemill_{uuid.uuid4().hex}"
    # Spark cannot coalesce small buckets later, so limit the bucket count by the data size.
    target_buckets = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) / BYTES_PER_BUCKET,
    )
    n_buckets = min(
        math.ceil(target_buckets), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    writer = transform(df.repartition(n_buckets, *keys)).write.bucketBy(
        n_buckets, *keys
    )
    try:
        writer.sortBy(*keys).saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark, "buckets")
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
