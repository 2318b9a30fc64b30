"""Tests that source mixing hits target proportions using deterministic Poisson sampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from splicemill.llm.mixing import mix_sources
from tests.comparing import collect_tuples
from tests.llm.corpora import documents


def make_corpus(spark, n_rows: int):
    source_expr = "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN 'rare' END"
    return spark.range(n_rows).selectExpr(
        "id AS doc_id", "'some text' AS text", f"{source_expr} AS source"
    )


def get_source_proportions(mixed_df) -> dict:
    counts = dict(mixed_df.groupBy("source").count().collect())
    return {source: count / sum(counts.values()) for source, count in counts.items()}


def test_copy_count_is_poisson_quantile_of_document_hash(spark):
    def expected_copy_count(doc_id: int, rate: float) -> int:
        # Spark's xxhash64 starts with seed 42 and uses each value's hash to seed the next.
        doc_hash = 42
        for value, n_bytes in [
            (7, 4),
            (doc_id, 8),
            (xxh64_intdigest(b"some text", 42), 8),
        ]:
            doc_hash = xxh64_intdigest(value.to_bytes(n_bytes, "little"), doc_hash)
        pmf = [math.exp(-rate) * rate**n / math.factorial(n) for n in range(60)]
        return int((np.cumsum(pmf) <= doc_hash / 2**64).sum())

    rates = [0.25] * 8 + [2, 6]
    mixed_df = mix_sources(
        make_corpus(spark, 1000), {"hot": 1, "rare": 1, None: 3}, seed=7
    )
    expected = [
        (n, copy)
        for n in range(1000)
        for copy in range(expected_copy_count(n, rates[n % 10]))
    ]
    assert collect_tuples(mixed_df, "doc_id", "copy") == expected


def test_matches_explicit_weights_and_drops_unlisted_sources(spark):
    mixed_df = mix_sources(
        make_corpus(spark, 20_000), {"hot": 1, None: 3, "absent": 5}, epochs=2
    )
    assert get_source_proportions(mixed_df) == pytest.approx(
        {"hot": 0.25, None: 0.75}, abs=0.01
    )
    assert mixed_df.count() == pytest.approx(40_000, rel=0.02)


def test_temperature_flattens_source_distribution(spark):
    total = math.sqrt(8) + 2
    expected = {"hot": math.sqrt(8) / total, "rare": 1 / total, None: 1 / total}
    assert get_source_proportions(
        mix_sources(make_corpus(spark, 20_000), temperature=2)
    ) == pytest.approx(expected, abs=0.01)


def test_copy_counts_follow_poisson_distribution(spark):
    copy_counts_df = (
        mix_sources(make_corpus(spark, 30_000), epochs=1.7).groupBy("doc_id").count()
    )
    histogram = Counter(count for _, count in copy_counts_df.collect())
    for n in range(1, 7):
        probability = math.exp(-1.7) * 1.7**n / math.factorial(n)
        assert histogram[n] / 30_000 == pytest.approx(probability, abs=0.008)


def test_high_sampling_rates_preserve_mean_and_variance(spark):
    copy_counts_df = (
        mix_sources(make_corpus(spark, 200), epochs=1500).groupBy("doc_id").count()
    )
    counts = np.array([count for _, count in copy_counts_df.collect()])
    assert counts.mean() == pytest.approx(1500, abs=10)
    assert counts.var() == pytest.approx(1500, rel=0.3)


def test_order_is_randomized_by_seed_and_independent_of_partitioning(
    spark, cluster_spark
):
    def collect_order(docs, seed):
        return [
            (row.doc_id, row.copy) for row in mix_sources(docs, seed=seed).collect()
        ]

    baseline = collect_order(make_corpus(spark, 2000), 0)
    assert baseline == collect_order(make_corpus(cluster_spark, 2000).repartition(7), 0)
    assert baseline != collect_order(make_corpus(spark, 2000), 1)
    assert len(set(baseline)) == len(baseline)
    assert (
        abs(np.corrcoef([doc_id for doc_id, _ in baseline], range(len(baseline)))[0, 1])
        < 0.1
    )


def test_edge_case_rows_are_copied_unchanged(odd_docs):
    output_counts = Counter(
        collect_tuples(mix_sources(odd_docs, epochs=30, size=F.lit(1), annotate=False))
    )
    input_counts = Counter(collect_tuples(odd_docs))
    assert set(output_counts) == set(input_counts)
    assert all(output_counts[row] % count == 0 for row, count in input_counts.items())


def test_source_without_text_is_not_sampled(spark):
    docs = documents(
        spark, [(1, None, "en", "void"), (2, "", "en", "void"), (3, "text")]
    )
    assert get_source_proportions(
        mix_sources(docs, {"void": 9, "web": 1}, epochs=20)
    ) == {"web": 1}
