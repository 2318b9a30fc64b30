"""Tests that shards are contiguous ranges matching a sequential pass over the sorted rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from splicemill.llm import sharding
from tests.comparing import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.made_up import make_df


def reference_shard_assignments(
    record_sizes: list[tuple], n_shards: int
) -> list[tuple]:
    total_size = sum(size for _, size in record_sizes)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for key, size in sorted(record_sizes, key=lambda row: (row[0] is not None, *row)):
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        assignments.append((offset, key, shard, shard_counts[shard]))
        shard_counts[shard] += 1
        offset += size
    return assignments


@pytest.mark.parametrize("session", ["spark", "cluster_spark"])
def test_shard_assignments_match_reference_on_edge_case_rows(request, session):
    docs = documents(request.getfixturevalue(session), EDGE_CASE_ROWS)
    sharded_df = sharding.assign_shards(docs, 24, sharding.record_size(), ["doc_id"])
    record_sizes = [
        (doc_id, len((text or "").encode()) + 8) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_tuples(
        sharded_df, "byte_offset", "doc_id", "shard", "slot"
    ) == reference_shard_assignments(record_sizes, 24)


def test_shards_are_balanced_when_total_size_nears_long_overflow(cluster_spark):
    df = cluster_spark.range(3000).selectExpr("id", f"(1 + id % 17) * {10**14} AS size")
    sharded_df = sharding.assign_shards(df, 24, F.col("size"), ["id"])
    sizes = [
        size for _, size in collect_tuples(sharded_df.groupBy("shard").sum("size"))
    ]
    assert len(sizes) == 24
    assert max(abs(size - sum(sizes) / 24) for size in sizes) < 17 * 10**14


def test_null_and_negative_sizes_are_treated_as_zero(spark):
    df = make_df(spark, [(1, None), (2, -5), (3, 0)], "id int, size bigint")
    sharded_df = sharding.assign_shards(df, 4, F.col("size"), ["id"])
    assert collect_tuples(sharded_df, "id", "shard", "slot") == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 0, 2),
    ]


def test_written_shards_contain_all_documents(spark, odd_docs, tmp_path):
    sharding.write_shards(odd_docs, 3, f"{tmp_path}/shards")
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), *odd_docs.columns
    ) == collect_tuples(odd_docs)
