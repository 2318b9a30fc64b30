"""Cover dense vector clusters with small-radius balls, and find the vectors near each ball.

A connected component can span the whole space, so its radius is a poor bound on which vectors may
link to it. A small ball gives a tight bound: any vector linked to one of its members lies in a
narrow cone around its centre.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.llm.neighbour_graph import iter_key_groups, to_unit_vectors
from splicemill.llm.tiles import build_tiles, iter_tile_blocks
from splicemill.plans.salting import join_lookup
from splicemill.plans.tasks import map_batches, map_rows
from splicemill.plans.windows import top_per_group
from splicemill.storage.parquet import materialize, materialize_with_metrics

# Maximum ball radius, as a multiple of the threshold angle.
MAX_RADIUS = 1.5
# Nodes sampled per cluster to select its centres. Affects the cost of a search, not its results.
NUM_CANDIDATES = 64
# Maximum probability that a vector in a cone shares no leaf with the cone's centre.
MAX_MISS_PROBABILITY = 1e-4
# Tolerance so that rounding error does not exclude a vector on the boundary of a ball or cone.
MARGIN = 1e-6

_ROLE_PAIRINGS = {"centre": ["vector"], "vector": ["centre"]}


def build_ball_cover(
    nodes: DataFrame, threshold: float, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each of the materialized ``nodes`` to one small ball within its ``component``.

    Each node is assigned to the nearest of a few centres. Nodes outside the maximum radius are
    grouped by that centre and reclustered in the next iteration. A tight cluster of any size needs
    only one iteration.

    Returns each ``node`` with its ``ball`` and its ``cosine`` similarity to the centre, and each
    ball's cone: any vector linked to a member has a cosine similarity of at least ``reach`` to the
    cone's ``vector``.
    """
    # Unit vectors within 60 degrees of a common vector cannot cancel out, so their mean is nonzero.
    min_cosine = max(threshold, 0.5) - MARGIN
    is_outside_radius = f"cosine < {math.cos(MAX_RADIUS * math.acos(min_cosine))}D"

    def compute_centres(rows):
        for cell, space, node_ids, vectors in rows:
            for seed_index, centre in _select_centres(
                to_unit_vectors(pa.array(vectors)), min_cosine
            ):
                yield cell, space, node_ids[seed_index], centre.tolist()

    def assign_nearest_centre(batches):
        for centres, block in iter_tile_blocks(batches):
            cosines = (
                to_unit_vectors(block["vector"]) @ to_unit_vectors(centres["vector"]).T
            )
            yield block["node"], centres["node"].take(
                cosines.argmax(axis=1)
            ), cosines.max(axis=1)

    unassigned = nodes.selectExpr("component AS cell", "space", "node", "vector")
    members = []
    centre_dfs = []
    while True:
        candidates = (
            top_per_group(
                unassigned,
                ["cell"],
                "xxhash64(vector), node",
                min(NUM_CANDIDATES, tile_size),
            )
            .groupBy("cell", "space")
            .agg(
                F.expr("sort_array(collect_list(struct(place, node, vector))) AS drawn")
            )
            .select("cell", "space", "drawn.node", "drawn.vector")
        )
        centres = map_rows(
            candidates,
            compute_centres,
            "cell long, space long, node long, vector array<float>",
        )
        centre_dfs.append(materialize(centres))
        tiles = build_tiles(
            _union_with_roles(centre_dfs[-1], unassigned), _ROLE_PAIRINGS, tile_size
        )
        assignments, metrics = materialize_with_metrics(
            map_batches(
                tiles, assign_nearest_centre, "node long, ball long, cosine double"
            ),
            n_far=f"count_if({is_outside_radius})",
        )
        members.append(assignments.filter(f"NOT {is_outside_radius}"))
        if not metrics["n_far"]:
            break
        outliers = assignments.filter(is_outside_radius).selectExpr(
            "node", "ball AS cell"
        )
        unassigned = materialize(
            outliers.join(nodes, "node").select(*unassigned.columns)
        )

    members = reduce(DataFrame.union, members)
    cone_angle = f"acos(least(min(cosine), 1)) + acos({threshold}D)"
    reach_col = F.expr(f"cos(least({cone_angle}, pi())) - {MARGIN}D AS reach")
    centres = reduce(DataFrame.union, centre_dfs).selectExpr(
        "node AS ball", "space", "vector"
    )
    return members, materialize(
        members.groupBy("ball").agg(reach_col).join(centres, "ball")
    )


def build_cone_tiles(
    nodes: DataFrame, cones: DataFrame, tile_size: int, seed: int
) -> DataFrame:
    """Build tiles that co-locate each node with the cones in its ``space`` that may contain it.

    Nodes and cones are partitioned by random projection trees, deep enough for each leaf to hold
    about one block of cones. A random hyperplane separates two vectors with probability angle / pi,
    so the widest cone determines how many trees are needed to meet ``MAX_MISS_PROBABILITY``. If
    there are no more blocks than that number of trees, a single leaf is used instead.
    """

    def compute_tree_paths(batches):
        for rows in iter_key_groups(batches, ["space"], tile_size, sort=True):
            vectors = to_unit_vectors(rows["vector"])
            n_trees = rows["trees"][0].as_py()
            depth = rows["depth"][0].as_py()
            hyperplanes = np.random.default_rng(seed).normal(
                size=(vectors.shape[1], n_trees * depth)
            )
            sign_bits = (vectors @ hyperplanes > 0).reshape(len(rows) * n_trees, depth)
            offsets = np.arange(len(rows) + 1) * n_trees
            paths = pa.ListArray.from_arrays(
                offsets, sign_bits @ (1 << np.arange(depth))
            )
            yield *rows.select(column_names).columns, paths

    collision_probability = "pow(1 - acos(greatest(reach, -1)) / pi(), depth)"
    forest_params = materialize(
        cones.groupBy("space")
        .agg(
            F.expr(f"ceil(count(*) / {tile_size}) AS blocks"),
            F.min("reach").alias("reach"),
        )
        .withColumn("depth", F.expr("ceil(log2(blocks))"))
        .withColumn(
            "trees",
            F.expr(
                f"try_divide(ln({MAX_MISS_PROBABILITY}D), log1p(-{collision_probability}))"
            ),
        )
        .selectExpr(
            "space",
            "IF(trees < blocks, depth, 0) AS depth",
            "IF(trees < blocks, ceil(trees), 1) AS trees",
        )
    )
    combined = _union_with_roles(
        cones.withColumnRenamed("ball", "node"), nodes.select("node", "space", "vector")
    )
    column_names = combined.columns
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*combined.dtypes, ("paths", "array<long>")]
    )
    hashed = materialize(
        map_batches(
            join_lookup(combined, forest_params, ["space"], ["node"]),
            compute_tree_paths,
            schema,
        )
    )
    leaves = hashed.selectExpr("*", "posexplode(paths) AS (tree, path)").selectExpr(
        "xxhash64(space, tree, path) AS cell", "role", "node", "reach", "vector"
    )
    return build_tiles(leaves, _ROLE_PAIRINGS, tile_size)


def find_nodes_in_cones(tiles: DataFrame) -> DataFrame:
    """Pair each ``ball`` from ``build_cone_tiles`` with every ``node`` in its cone, once per tree."""

    def find_matches(batches):
        for cones, block in iter_tile_blocks(batches):
            cosines = (
                to_unit_vectors(block["vector"]) @ to_unit_vectors(cones["vector"]).T
            )
            node_indices, ball_indices = np.nonzero(
                cosines >= cones["reach"].to_numpy()
            )
            yield cones["node"].take(ball_indices), block["node"].take(node_indices)

    return map_batches(tiles, find_matches, "ball long, node long")


def _select_centres(
    vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Greedily yield the index and neighbourhood centroid of the densest uncovered vector.

    Ordering by neighbour count places a centre in the middle of a large, tight cluster rather than
    at its edge.
    """
    is_neighbour = vectors @ vectors.T >= min_cosine
    is_uncovered = np.ones(len(vectors), bool)
    for seed_index in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
        if is_uncovered[seed_index]:
            centre = vectors[is_neighbour[seed_index]].sum(axis=0)
            centre /= np.linalg.norm(centre)
            is_uncovered &= ~is_neighbour[seed_index] & (vectors @ centre < min_cosine)
            yield seed_index, centre


def _union_with_roles(centres: DataFrame, nodes: DataFrame) -> DataFrame:
    return centres.withColumn("role", F.lit("centre")).unionByName(
        nodes.withColumn("role", F.lit("vector")), allowMissingColumns=True
    )
