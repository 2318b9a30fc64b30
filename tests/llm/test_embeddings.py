"""Test NN-descent links and connected components against a brute-force all-pairs search."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from splicemill.errors import NotConvergedError
from splicemill.llm.balls import build_cone_tiles, build_ball_cover, find_nodes_in_cones
from splicemill.llm.embeddings import (
    ROLE_PAIRINGS,
    NNDescentConfig,
    embedding_groups,
    assign_ball_roles,
)
from splicemill.llm.neighbour_graph import run_nn_descent
from splicemill.llm.tiles import TILE_KEY, build_tiles
from splicemill.storage.parquet import materialize
from tests.comparing import collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(list(rows), VECTORS_SCHEMA)


def brute_force_components(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    min_ids = np.arange(len(vectors))
    while (
        min_ids != (next_ids := np.where(adjacency, min_ids, len(min_ids)).min(axis=1))
    ).any():
        min_ids = next_ids
    return [
        (i, adjacency[i].sum() - 1, min_ids[i], min_ids[i] == i)
        for i in range(len(vectors))
    ]


def make_clustered_vectors(
    seed: int, sizes_and_noise: list[tuple[int, float]]
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=24) + rng.normal(size=(n, 24)) * noise
        for n, noise in sizes_and_noise
    ]
    return rng.permutation(np.concatenate(clusters))


def make_arc_vectors(angles: np.ndarray) -> np.ndarray:
    return np.pad(np.c_[np.cos(angles), np.sin(angles)], [(0, 0), (0, 22)])


def materialize_nodes(spark, vectors: np.ndarray):
    df = table(spark, vectors, np.zeros(len(vectors), int))
    return materialize(
        df.selectExpr(
            "vec_id AS node", "0L AS space", "0L AS component", "embedding AS vector"
        )
    )


def count_comparisons(tiles_df) -> int:
    pair_count = F.expr("count_if(block = low) * count_if(block = high) AS pairs")
    return sum(
        row.pairs for row in tiles_df.groupBy(*TILE_KEY).agg(pair_count).collect()
    )


def assign_ball_tiles(spark, cluster_vectors: np.ndarray, other_vectors: np.ndarray):
    nodes_df = materialize_nodes(
        spark, np.concatenate([cluster_vectors, other_vectors])
    )
    members_df, cones_df = build_ball_cover(
        nodes_df.filter(f"node < {len(cluster_vectors)}"), 0.98, 256
    )
    candidates_df = find_nodes_in_cones(
        build_cone_tiles(nodes_df, cones_df, 256, seed=0)
    )
    return materialize(assign_ball_roles(members_df, candidates_df, 0.98))


def test_matches_brute_force_on_pairs_chains_duplicates_and_dense_clusters(
    cluster_spark,
):
    cluster_specs = (
        [(1, 0)] * 300
        + [(2, 0.12)] * 60
        + [(20, 0.05), (5, 0), (150, 0.02), (260, 0.11)]
    )
    chain = make_arc_vectors(np.arange(12) * 0.15)
    vectors = make_clustered_vectors(1, cluster_specs)
    vectors = np.concatenate([vectors, vectors[:40], chain, chain])
    labels = (np.arange(len(vectors)) >= len(vectors) - 6).astype(int)
    result_df = embedding_groups(table(cluster_spark, vectors, labels), tile_size=50)
    assert collect_tuples(result_df, *RESULT_COLUMNS) == brute_force_components(
        vectors, labels
    )


def test_finds_all_links_at_dense_cluster_boundaries(spark):
    rng = np.random.default_rng(3)
    tangents = rng.normal(size=(600, 63))
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)

    def make_ring(angle: float, count: int) -> np.ndarray:
        return np.c_[np.full(count, np.cos(angle)), np.sin(angle) * tangents[:count]]

    # Each boundary vector links to a single cluster member; the first also has its own dense cluster.
    boundary = make_ring(0.295, 60)
    vectors = np.concatenate(
        [make_ring(0.1, 600), boundary, boundary[0] + rng.normal(size=(50, 64)) * 0.002]
    )
    vectors = np.concatenate([vectors, boundary[1:5]])
    labels = (np.arange(len(vectors)) >= len(vectors) - 2).astype(int)
    result_df = embedding_groups(
        table(spark, vectors, labels), NNDescentConfig(trees=2, leaf_size=64), 200
    )
    assert collect_tuples(result_df, *RESULT_COLUMNS) == brute_force_components(
        vectors, labels
    )


def test_finds_all_links_across_balls_for_dense_ring_and_boundary(spark):
    rng = np.random.default_rng(6)
    ring = (
        make_arc_vectors(rng.uniform(0, 2 * np.pi, 900))
        + rng.normal(size=(900, 24)) * 0.004
    )
    boundary = np.repeat(ring[:20] + rng.normal(size=(20, 24)) * 0.04, 2, axis=0)
    vectors = np.concatenate(
        [ring, ring[:30], boundary + rng.normal(size=(40, 24)) * 0.005]
    )
    labels = np.zeros(len(vectors), int)
    # Five centres cannot cover the ring, so the ball cover takes several passes.
    result_df = embedding_groups(table(spark, vectors, labels), tile_size=5)
    assert collect_tuples(result_df, *RESULT_COLUMNS) == brute_force_components(
        vectors, labels
    )


def test_wide_cluster_candidates_exclude_unrelated_vectors(spark):
    rng = np.random.default_rng(7)
    near_duplicates = make_arc_vectors(np.zeros(40)) + rng.normal(size=(40, 24)) * 0.002
    cluster_vectors = np.concatenate(
        [near_duplicates, make_arc_vectors(np.arange(1, 13) * 0.15)]
    )
    roles_df = assign_ball_tiles(spark, cluster_vectors, rng.normal(size=(6000, 24)))
    assert {row.node for row in roles_df.collect()} == set(range(52))
    assert count_comparisons(build_tiles(roles_df, ROLE_PAIRINGS, 256)) < 10 * 52


def test_adjacent_tight_clusters_need_no_comparisons(spark):
    rng = np.random.default_rng(8)
    cluster_vectors = (
        make_arc_vectors(np.repeat([0, 0.27], 1500))
        + rng.normal(size=(3000, 24)) * 0.002
    )
    roles_df = assign_ball_tiles(spark, cluster_vectors, rng.normal(size=(500, 24)))
    assert [
        row["count"] for row in roles_df.groupBy("cell", "role").count().collect()
    ] == [1500] * 2
    assert count_comparisons(build_tiles(roles_df, ROLE_PAIRINGS, 256)) == 0


def test_comparisons_per_vector_scale_sublinearly_with_cluster_count(spark):
    def measure_comparisons_per_vector(n_clusters: int) -> float:
        rng = np.random.default_rng(n_clusters)
        centres = rng.normal(size=(n_clusters, 24))
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        vectors = centres + rng.normal(size=centres.shape) * 0.04
        cosines = centres @ vectors.T / np.linalg.norm(vectors, axis=1)
        cones_df = materialize_nodes(spark, centres).selectExpr(
            "node AS ball", "0.975D AS reach", "space", "vector"
        )
        tiles_df = build_cone_tiles(
            materialize_nodes(spark, vectors), cones_df, 16, seed=0
        )
        actual = set(collect_tuples(find_nodes_in_cones(tiles_df), "ball", "node"))
        assert actual == set(map(tuple, np.argwhere(cosines >= 0.975).tolist()))
        return count_comparisons(tiles_df) / n_clusters

    small_cost = measure_comparisons_per_vector(512)
    large_cost = measure_comparisons_per_vector(4096)
    assert large_cost < 3 * small_cost
    assert large_cost < 4096 / 10


@pytest.mark.parametrize("degree", ["IF(node < 200, 199, 0)", "IF(node < 200, 32, 1)"])
def test_recall_audit_detects_missing_links_outside_and_inside_dense_cluster(
    spark, degree
):
    vectors = np.concatenate(
        [
            make_clustered_vectors(4, [(200, 0.01)]),
            make_clustered_vectors(5, [(2, 0.01)]),
        ]
    )
    df = table(spark, vectors, np.zeros(len(vectors), int))
    nodes_df = materialize(
        df.selectExpr("vec_id AS node", "0L AS space", "embedding AS vector")
    )
    undercounted_degrees_df = nodes_df.selectExpr("node", f"{degree} AS degree")
    with pytest.raises(NotConvergedError, match="Recall"):
        run_nn_descent(
            nodes_df,
            NNDescentConfig(max_steps=0),
            lambda graph: undercounted_degrees_df,
        )


def test_weak_initial_trees_pass_recall_audit_only_after_descent(spark):
    vectors = make_clustered_vectors(2, [(12, 0.08)] * 40)
    labels = np.zeros(len(vectors), int)
    weak_config = NNDescentConfig(trees=2, leaf_size=5, min_recall=0.95)
    with pytest.raises(NotConvergedError, match="Recall"):
        embedding_groups(
            table(spark, vectors, labels), replace(weak_config, max_steps=0)
        )

    actual = collect_tuples(
        embedding_groups(table(spark, vectors, labels), weak_config),
        *RESULT_COLUMNS,
        "audited_recall",
    )
    expected = brute_force_components(vectors, labels)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.95 * sum(row[1] for row in expected)
    assert actual[0][4] >= 0.95


def test_edge_case_rows_are_isolated_or_linked_as_documented(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (30, [1.0, 1.0], 1), (30, [1.0, 1.0], 1)]
    rows += [
        (31, [1e300, 1.01e300], 1),
        (None, [1e-300, 1e-300], 1),
        (31, [-1.0, 1.0], 1),
    ]
    singletons = [(n, 0, n, True) for n in [*range(12), 20, 21, 22, 23]]
    assert collect_tuples(
        embedding_groups(spark.createDataFrame(rows, VECTORS_SCHEMA)), *RESULT_COLUMNS
    ) == [
        *singletons,
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 0, 31, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
