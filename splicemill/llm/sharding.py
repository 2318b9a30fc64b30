"""Split a corpus into contiguous shards of nearly equal size using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splicemill.llm.prefix_sums import with_prefix_sums
from splicemill.llm.rows import wrap_in_struct, to_utf8_bytes, unboxed
from splicemill.plans.sizing import materialize_lookup

ID_BYTES = 8


def record_size() -> Column:
    """Return the size in bytes of a document's id and UTF-8 text; null text counts as 0."""
    return F.length(to_utf8_bytes()).cast("long") + ID_BYTES


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: list[str | Column]
) -> DataFrame:
    """Split rows sorted by ``order_by`` into ``n_shards`` ranges of nearly equal total size.

    Adds ``shard``, ``slot`` (the row's zero-based index in its shard) and ``byte_offset`` (the total
    size of all preceding rows), replacing any existing columns with those names. Each row goes to
    the shard containing its midpoint, so a shard deviates from the target size by less than the
    largest row; a row larger than the target can leave a shard empty. Nulls sort first, and ties
    are broken by size. Duplicate rows each get their own slot. A null or negative size counts as 0.
    Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sort_keys = {
        f"key_{i}": F.col(key) if isinstance(key, str) else key
        for i, key in enumerate(order_by)
    }
    with_sizes = wrap_in_struct(
        df, size=F.greatest(size.cast("long"), F.lit(0)), **sort_keys
    )
    with_offsets = with_prefix_sums(
        with_sizes, [*sort_keys, "size"], byte_offset="size", rank="1"
    )
    total_size = with_offsets.agg(F.sum("size")).first()[0] or 1

    doubled_midpoint = "CAST(2 * byte_offset + size AS decimal(20, 0))"
    shard_expr = f"int(least({doubled_midpoint} * {n_shards} div {2 * total_size}, {n_shards - 1}))"
    sharded = with_offsets.withColumn("shard", F.expr(shard_expr))
    first_ranks = materialize_lookup(
        sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    with_slots = sharded.join(first_ranks, "shard").withColumn(
        "slot", F.expr("rank - first_rank")
    )
    return unboxed(with_slots, "shard", "slot", "byte_offset")


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write the documents in ``doc_id`` order to a new Parquet dataset partitioned by ``shard``.

    Each task writes the rows it already holds, so no shard has to pass through a single task.
    """
    sharded = assign_shards(
        docs, n_shards, record_size(), ["doc_id", F.crc32(to_utf8_bytes())]
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
