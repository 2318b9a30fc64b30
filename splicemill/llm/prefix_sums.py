"""Compute global prefix sums without shuffling the whole table into a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splicemill.plans.sizing import materialize_lookup
from splicemill.storage.parquet import materialize


def with_prefix_sums(df: DataFrame, order_by: list[str], **sum_exprs: str) -> DataFrame:
    """Add an exclusive prefix sum column for each named SQL expression, ordered by ``order_by``.

    Rows are range-partitioned and materialized, which keeps the sampled bounds stable across later
    reads and retries. Each range is then summed independently and offset by the totals of the
    preceding ranges. Only those totals, one row per partition, go through a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    range_totals = partitioned.groupBy("_range").agg(
        *(F.sum(F.expr(sql)).alias(name) for name, sql in sum_exprs.items())
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = range_totals.select(
        "_range",
        *(
            F.zeroifnull(F.sum(name).over(preceding_ranges)).alias(name)
            for name in sum_exprs
        )
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.col(name) + F.zeroifnull(F.sum(F.expr(sql)).over(preceding_rows))
        for name, sql in sum_exprs.items()
    }
    # Hash partitioning on the range id would put several ranges in one task and leave others empty.
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        partitioned.join(materialize_lookup(range_offsets), "_range")
        .repartitionById(n_ranges, "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )
