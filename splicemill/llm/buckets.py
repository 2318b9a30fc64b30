"""Shared deduplication helpers for bounding bucket sizes and avoiding all-pairs edge lists."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.plans.salting import join_lookup
from splicemill.storage.parquet import materialize_with_count


def drop_singleton_buckets(df: DataFrame, salt_by: list[str]) -> DataFrame:
    """Keep the rows of a materialized ``df`` whose ``bucket`` has total ``copies`` above one.

    The join key is salted 64 ways to spread out hot buckets. Each bucket's salts are tracked in a
    bitmask: most buckets have a single row, and collecting a set for each would cost more than the
    rest of the join.
    """
    salted = df.selectExpr("*", f"int(xxhash64({', '.join(salt_by)}) & 63) AS salt")
    duplicate_buckets = (
        salted.groupBy("bucket")
        .agg(F.expr("sum(copies) AS copies"), F.expr("bit_or(1L << salt) AS salts"))
        .filter("copies > 1")
        .selectExpr("*", "explode(sequence(0, 63)) AS salt")
        .filter("getbit(salts, salt) = 1")
    )
    return salted.join(
        duplicate_buckets.hint("shuffle_hash"), ["bucket", "salt"], "left_semi"
    ).drop("salt")


def split_hot_buckets(
    df: DataFrame, max_rows: int, salt_by: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows whose ``bucket`` has at most ``max_rows``, and the rest (None if empty)."""
    bucket_sizes = df.groupBy("bucket").count()
    hot_buckets, n_hot = materialize_with_count(
        bucket_sizes.filter(f"count > {max_rows}").select("bucket")
    )
    if not n_hot:
        return df, None
    return (
        join_lookup(df, hot_buckets, ["bucket"], salt_by, "left_anti"),
        join_lookup(df, hot_buckets, ["bucket"], salt_by, "left_semi"),
    )


def spanning_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the root (lowest index) of its connected component.

    ``adjacency`` must be symmetric. The result has the same components, but fewer edges than nodes.
    """
    roots = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    non_roots = np.flatnonzero((roots >= 0) & (roots != np.arange(len(adjacency))))
    return non_roots, roots[non_roots]
