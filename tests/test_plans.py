"""Test distributed primitives against brute-force results and check core query plans."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from splicemill.errors import NotConvergedError
from splicemill.plans import matrices, salting, sizing, windows
from splicemill.plans.axes import leading_axes
from splicemill.plans.components import label_connected_components
from splicemill.plans.intervals import join_contained, min_over_containing_intervals
from splicemill.queries.study import Study
from splicemill.schemas import JUNCTION_KEY_FIELDS
from splicemill.storage.parquet import materialize
from tests.comparing import collect_tuples
from tests.made_up import make_df


def get_plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("large_groups", [False, True])
def test_running_aggregates_carry_across_blocks(spark, large_groups):
    rng = random.Random(1)
    rows = [
        (key, 2 * n, rng.choice([None, *range(9)])) for key in "ab" for n in range(45)
    ]
    result_df = windows.with_running_aggregates(
        make_df(spark, rows, "key string, place int, value bigint"),
        ["key"],
        ["place"],
        "place div 7",
        large_groups=large_groups,
        before={"total": "sum(value)", "highest": "max(value)"},
        after={"lowest": "min(value)"},
        overall={"size": "sum(1)"},
    )
    expected = []
    for key, position, value in rows:
        group_rows = [(p, v) for k, p, v in rows if k == key and v is not None]
        preceding = [v for p, v in group_rows if p < position]
        following = [v for p, v in group_rows if p > position]
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append((key, position, value, sum(preceding), *extremes, 45))
    assert collect_tuples(result_df) == expected


def test_skewed_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(sizing.SMALL_INPUT_SETTING, "0")
    session.conf.set(sizing.MAX_GROUP_SETTING, "1000")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    skewed_df = session.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    totals_df = windows.with_group_totals(skewed_df, ["key"], ["id"], size="sum(1)")
    partitions_pdf = (
        totals_df.selectExpr("size", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert set(partitions_pdf["size"]) == {1, 10_000}
    assert partitions_pdf["task"].value_counts().max() < 3_500


def test_scoring_plan_checks_gene_skew_only_once(spark, small_study, monkeypatch):
    session = spark.newSession()
    session.conf.set(sizing.SMALL_INPUT_SETTING, "0")
    monkeypatch.setattr(
        windows, "materialize", lambda df: pytest.fail("measured again")
    )
    scores_df = Study(session, small_study).transcript_scores
    assert (
        sizing.has_hot_group(scores_df, ["seqname", "gene_id", "transcript_id"])
        is False
    )
    assert sizing.has_hot_group(scores_df, ["gene_id"]) is None


def test_connected_components_handle_long_chains_hub_and_isolated_nodes(cluster_spark):
    nodes = random.Random(2).sample(range(1000), 150)
    components = [nodes[:70], nodes[70:100], nodes[100:145]]
    links = [list(pair) for chain in components[:2] for pair in zip(chain, chain[1:])]
    links += [components[2], *([node] for node in nodes[145:])]
    rows = [(node, link) for link, members in enumerate(links) for node in members]
    labels_df = label_connected_components(
        make_df(cluster_spark, rows, "node int, link int"), ["link"]
    )
    assert collect_tuples(labels_df) == sorted(
        (n, min(c)) for c in components for n in c if n != min(c)
    )


def test_containment_join_finds_intervals_of_any_length(spark):
    rng = random.Random(3)

    def make_random_intervals() -> list[tuple]:
        starts = [rng.randrange(1, 2 ** rng.choice([4, 15, 30, 60])) for _ in range(60)]
        return [
            ("k", s, s + rng.randrange(2 ** rng.choice([1, 14, 25, 45, 61])))
            for s in starts
        ]

    inner, outer = make_random_intervals(), make_random_intervals()
    outer += inner[:5]
    joined_df = join_contained(
        make_df(spark, inner, "key string, a bigint, b bigint"),
        ("a", "b"),
        make_df(spark, outer, "key string, low bigint, high bigint"),
        ("low", "high"),
        ["key"],
    )
    expected = [
        (a, b, lo, hi)
        for _, a, b in inner
        for _, lo, hi in outer
        if lo <= a and b <= hi
    ]
    assert collect_tuples(joined_df, "a", "b", "low", "high") == sorted(expected)


@pytest.mark.parametrize("span_bits", [0, 7, 13, 40])
def test_min_over_containing_intervals_matches_brute_force(cluster_spark, span_bits):
    rng = random.Random(span_bits)

    def make_random_interval() -> tuple:
        start = rng.randrange(1, 2 ** rng.choice([3, 7, span_bits + 2]))
        return "1", start, start + rng.randrange(2 ** rng.randint(0, span_bits))

    outer = [(*make_random_interval(), rng.randrange(1000)) for _ in range(80)]
    inner = sorted(
        {make_random_interval() for _ in range(300)} | {row[:3] for row in outer}
    )
    result_df = min_over_containing_intervals(
        make_df(cluster_spark, inner, JUNCTION_KEY_FIELDS),
        make_df(cluster_spark, outer, f"{JUNCTION_KEY_FIELDS}, value int"),
        "value",
    )
    containing_values = {
        i: [v for _, lo, hi, v in outer if lo <= i[1] and i[2] <= hi] for i in inner
    }
    assert collect_tuples(result_df) == [
        (*key, min(values)) for key, values in containing_values.items() if values
    ]


def test_tiled_dot_products_match_dense_gram_matrix(spark, monkeypatch):
    monkeypatch.setattr(matrices, "FEATURES_PER_SLAB", 16)
    rng = np.random.default_rng(4)
    dense = rng.normal(size=(14, 60)) * (rng.random((14, 60)) < 0.4) * 0.5 ** np.c_[:14]
    dense[-1] = 0
    entries = [
        (f"s{s:02d}", f"f{f}", dense[s, f]) for s, f in [*np.argwhere(dense), (13, 0)]
    ]
    products_df = matrices.compute_sample_dot_products(
        make_df(spark, entries, "sample_id string, feature string, product double"),
        ["product"],
        samples_per_tile=4,
    )
    assert np.allclose(
        [row[2] for row in collect_tuples(products_df)], (dense @ dense.T).ravel()
    )


def test_leading_axes_converge_or_raise_with_close_singular_values(spark):
    rng = np.random.default_rng(5)
    left_basis, right_basis = (
        np.linalg.qr(rng.normal(size=(n, 150)))[0] for n in (260, 150)
    )
    dense = left_basis * 0.99 ** np.arange(150) @ right_basis.T + 3
    sample_indices, feature_indices = np.indices(dense.shape).reshape(2, -1)
    table = pa.table(
        {
            "sample_id": sample_indices + 1000,
            "feature": feature_indices,
            "value": dense.ravel(),
        }
    )
    entries_df = materialize(
        spark.createDataFrame(table, "sample_id string, feature string, value double")
    )
    with pytest.raises(NotConvergedError):
        leading_axes(entries_df, 3, centred=True, max_steps=1)

    left_vectors, singular_values, _ = np.linalg.svd(
        dense - dense.mean(axis=0), full_matrices=False
    )
    actual = np.array(
        [row[2:] for row in collect_tuples(leading_axes(entries_df, 3, centred=True))]
    )
    assert np.allclose(
        np.abs(actual[:, 0]),
        np.abs(left_vectors[:, :3]).ravel(),
        atol=0.01 / np.sqrt(260),
    )
    assert np.allclose(
        actual[:3, 2], singular_values[:3] ** 2 / np.sum(singular_values**2)
    )


def test_distinct_value_index_uses_code_point_order_and_handles_high_cardinality(spark):
    names_df = make_df(spark, [("b",), ("é",), ("B",), ("b",)], "name string")
    assert collect_tuples(sizing.index_distinct_values(names_df, "name")[0]) == [
        ("B", 0),
        ("b", 1),
        ("é", 2),
    ]
    assert sizing.index_distinct_values(spark.range(150_000), "id")[1] == 150_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(cluster_spark, how):
    skewed_df = cluster_spark.range(900).selectExpr(
        "id", "IF(id < 600, 1, nullif(id % 5, 0)) AS key"
    )
    lookup_df = cluster_spark.range(1, 3).selectExpr("id AS key", "-id AS value")
    joined_df = salting.salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .toArrow()["count"]
            .to_pylist()
        )
        < 400
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_semi_join_keeps_matching_rows_with_filter_or_join_strategy(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(sizing, "MAX_FILTER_VALUES", limit)
    df = make_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (3, "c")], "value int, name string"
    )
    keys_df = make_df(spark, [("a",), ("c",), ("c",)], "name string")
    assert collect_tuples(sizing.semi_join_on_column(df, keys_df, "name")) == [
        (1, "a"),
        (3, "c"),
        (3, "c"),
    ]


def test_input_of_unknown_size_is_treated_as_large(spark, small_study):
    assert sizing.is_small(Study(spark, small_study).intron_reads)
    assert not sizing.is_small(spark.createDataFrame([(1,)], "id int"))
    assert not sizing.is_small(spark.range(10**9))


def test_scoring_scans_cohort_once_with_column_pruning_and_predicate_pushdown(
    spark, small_study, capsys
):
    plan = get_plan_text(Study(spark, small_study).transcript_scores, capsys)
    (scan,) = [node for node in plan.split("\n\n") if "star_junctions.parquet" in node]
    assert "EqualTo(annotated,1)" in scan
    assert not re.search("overhang|arrived_at|multimapping", scan)
    assert "partial_max(unique_reads" in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_gff3_lines_are_split_only_once(spark, small_study, capsys):
    exons_df = Study(spark, small_study).gff_records.where(
        "feature_type = 'exon' AND end_pos > 9"
    )
    assert get_plan_text(exons_df, capsys).count("split(") == 1
