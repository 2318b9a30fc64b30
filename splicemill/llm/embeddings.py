"""Cluster near-duplicate embeddings by cosine similarity."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.llm.balls import build_cone_tiles, build_ball_cover, find_nodes_in_cones
from splicemill.llm.neighbour_graph import (
    NNDescentConfig,
    NeighbourGraph,
    run_nn_descent,
    generate_tree_candidates,
    to_unit_vectors,
)
from splicemill.llm.tiles import build_tiles, iter_tile_blocks
from splicemill.plans.components import find_connected_components
from splicemill.plans.salting import join_lookup, join_totals, salted_join
from splicemill.plans.tasks import map_batches
from splicemill.storage.parquet import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_result,
)

# Prevents rounding errors from classifying a vector on the core's boundary as a core member.
CORE_MARGIN = 1e-9

# Role pairs to compare for each ball. "core" members lie within half the threshold angle of the
# centre, so they are all linked and need no pairwise comparison. "rim" is every other member, and
# "guest" is a non-member inside the ball's cone.
ROLE_PAIRINGS = {
    "rim": ["rim", "core", "guest"],
    "core": ["rim", "guest"],
    "guest": ["rim", "core"],
}

LINK_STATS_SCHEMA = "node long, n long, degree long, component long, reached long"


def embedding_groups(
    vectors: DataFrame,
    search: NNDescentConfig = NNDescentConfig(),
    tile_size: int = 1024,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Returns, for every row, its ``vec_id``, ``n_links`` (number of directly linked rows),
    ``component_id`` (minimum id in its connected component), ``kept`` (whether it has that id) and
    the search's ``audited_recall``. Pairs below the threshold are never linked.

    Identical vectors are deduplicated before the search. Saturated nodes, whose links fill a
    maximum-size neighbour list, are covered with small-radius balls. Each ball is compared with all
    vectors close enough to link to a member, in tiles of ``tile_size`` and with no neighbour limit.
    Components connected by the resulting links are merged.

    A row has no links if its label is null or its vector is null, empty or zero, or has a null or
    non-finite element. Vectors of different dimensions are not compared. Duplicate rows link to
    each other and each produce an output row. Rows with null ids can connect components but are
    never kept. Other columns are ignored, and empty input produces empty output.
    """
    is_valid = (
        "label IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    # Two independent hashes identify each distinct (label, vector) pair.
    digest = "struct(xxhash64(label, embedding) AS a, xxhash64(size(embedding), embedding, label) AS b)"
    hashed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"IF({is_valid}, {digest}, NULL) AS digest",
        "xxhash64(label, size(embedding)) AS space",
        "embedding AS vector",
    )

    def build_groups() -> DataFrame:
        deduplicated_df = (
            hashed_df.dropna(subset="digest")
            .groupBy("digest", "space")
            .agg(
                F.first("vector").alias("vector"),
                F.count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
            )
        )
        nodes = materialize(
            deduplicated_df.withColumn("node", F.monotonically_increasing_id())
        )
        results, recall = run_nn_descent(
            nodes,
            search,
            lambda graph: _build_node_results(nodes, graph, search, tile_size),
        )
        row_digests = materialize(hashed_df.select("vec_id", "digest"))
        return salted_join(
            row_digests, results, ["digest"], ["vec_id"], "left"
        ).selectExpr(
            "vec_id",
            "ifnull(n_links, 0) AS n_links",
            "ifnull(least_id, vec_id) AS component_id",
            "ifnull(vec_id = ifnull(least_id, vec_id), false) AS kept",
            f"{recall}D AS audited_recall",
        )

    return materialize_result(vectors.sparkSession, build_groups)


def assign_ball_roles(
    members: DataFrame, nearby_nodes: DataFrame, threshold: float
) -> DataFrame:
    """Assign a ``ROLE_PAIRINGS`` role to each ``node`` in or near a ball, keyed by ``cell``."""
    core_threshold = math.sqrt((1 + threshold) / 2) + CORE_MARGIN
    role_expr = f"IF(count(cosine) = 0, 'guest', IF(max(cosine) > {core_threshold}D, 'core', 'rim'))"
    return (
        members.unionByName(nearby_nodes, allowMissingColumns=True)
        .groupBy(F.col("ball").alias("cell"), "node")
        .agg(F.expr(role_expr).alias("role"))
    )


def _build_node_results(
    nodes: DataFrame, graph: NeighbourGraph, search: NNDescentConfig, tile_size: int
) -> DataFrame:
    """Return each node's ``digest``, ``n_links``, ``degree`` and its component's ``least_id``."""
    node_components, metrics = materialize_with_metrics(
        nodes.select("node", "digest", "copies", "first_id")
        .join(_find_components(graph.bridges), "node", "left")
        .join(graph.links.groupBy("node").count(), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("saturated", F.zeroifnull("count") >= search.max_neighbours),
        n_saturated="count_if(saturated)",
    )
    if metrics["n_saturated"]:
        node_vectors = node_components.select(
            "node", "copies", "component", "saturated"
        ).join(nodes.select("node", "space", "vector"), "node")
        counts, bridges = _complete_neighbour_lists(
            materialize(node_vectors), graph.links, search, tile_size
        )
        node_components = _merge_components(node_components, bridges)
    else:
        counts = _count_links(graph.links, node_components)
    totals = counts.groupBy("node").agg(
        F.sum("n").alias("n"), F.sum("degree").alias("degree")
    )
    node_stats = materialize(node_components.join(totals, "node", "left"))
    return join_totals(
        node_stats, ["component"], ["node"], least_id="min(first_id)"
    ).selectExpr(
        "node",
        "digest",
        "ifnull(n, 0) + copies - 1 AS n_links",
        "ifnull(degree, 0) AS degree",
        "least_id",
    )


def _find_components(bridges: DataFrame) -> DataFrame:
    return find_connected_components(
        bridges.selectExpr(
            "greatest(node, neighbour) AS high", "least(node, neighbour) AS low"
        )
    )


def _merge_components(node_components: DataFrame, bridges: DataFrame) -> DataFrame:
    """Merge the components connected by the (``component``, ``reached``) edges in ``bridges``."""
    bridges, n_bridges = materialize_with_count(
        bridges.filter("component <> reached").distinct()
    )
    if not n_bridges:
        return node_components
    roots = _find_components(
        bridges.selectExpr("component AS node", "reached AS neighbour")
    )
    roots = materialize(roots.selectExpr("node AS component", "component AS root"))
    merged = join_lookup(node_components, roots, ["component"], ["node"], "left")
    return merged.withColumn("component", F.coalesce("root", "component"))


def _count_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count each link once per endpoint: ``n`` counts linked rows and ``degree`` linked nodes."""
    symmetric_links = links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, other)"
    )
    copy_counts = nodes.selectExpr("node AS other", "copies AS n")
    counts = salted_join(symmetric_links.distinct(), copy_counts, ["other"], ["node"])
    return counts.selectExpr("node", "n", "1L AS degree")


def _complete_neighbour_lists(
    nodes: DataFrame, links: DataFrame, search: NNDescentConfig, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return link counts and component edges, using a ball cover for links to saturated nodes."""
    unsaturated = nodes.filter("NOT saturated")
    members, cones = build_ball_cover(
        nodes.filter("saturated"), search.threshold, tile_size
    )
    known_links = materialize(links.join(unsaturated, "node", "left_semi"))
    ball_lookup = members.selectExpr("node AS neighbour", "ball")
    known_links = materialize(
        join_lookup(known_links, ball_lookup, ["neighbour"], ["node"], "left")
    )
    nearby_nodes = find_nodes_in_cones(
        build_cone_tiles(nodes, cones, tile_size, search.seed)
    ).union(known_links.select("ball", "node").dropna())
    ball_roles = materialize(assign_ball_roles(members, nearby_nodes, search.threshold))
    link_stats = materialize(
        _search_balls(ball_roles, nodes, search.threshold, tile_size)
    )
    links = known_links.filter("ball IS NULL").select("node", "neighbour")
    bridges = link_stats.select("component", "reached")

    # A dense cluster dominates the tree leaves and neighbour lists of nearby unsaturated nodes, so
    # search those nodes again with trees that exclude the cluster.
    border_nodes, n_border_nodes = materialize_with_count(
        unsaturated.join(ball_roles, "node", "left_semi")
    )
    if n_border_nodes > 1:
        edges = generate_tree_candidates(border_nodes, search, search.max_steps + 1)
        edges = materialize(
            edges.filter(f"isnan(cosine) OR cosine >= {search.threshold}D")
        )
        neighbour_components = border_nodes.selectExpr(
            "node AS neighbour", "component AS reached"
        )
        component_edges = edges.join(border_nodes, "node").join(
            neighbour_components, "neighbour"
        )
        links = links.union(edges.dropna().select("node", "neighbour"))
        bridges = bridges.union(component_edges.select("component", "reached"))
    return (
        _count_links(links, nodes).union(link_stats.select("node", "n", "degree")),
        bridges,
    )


def _search_balls(
    ball_roles: DataFrame, nodes: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return partial per-node counts (``LINK_STATS_SCHEMA``) of links with a saturated endpoint."""
    ball_nodes = materialize(ball_roles.join(nodes.drop("space"), "node"))
    core_nodes = join_totals(
        ball_nodes.filter("role = 'core'"),
        ["cell"],
        ["node"],
        n="sum(copies)",
        degree="count(*)",
    )
    tiles = build_tiles(ball_nodes, ROLE_PAIRINGS, tile_size)
    return map_batches(
        tiles, partial(_compare_tiles, threshold=threshold), LINK_STATS_SCHEMA
    ).union(
        core_nodes.selectExpr(
            "node", "n - copies", "degree - 1", "component", "component AS reached"
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[tuple]:
    def compute_link_stats(
        source: pa.RecordBatch, target: pa.RecordBatch, adjacency: np.ndarray
    ) -> tuple:
        indices = np.flatnonzero(adjacency.any(axis=1))
        is_guest = source["role"][0].as_py() == "guest"
        source = source.take(indices)
        adjacency = adjacency[indices]
        if is_guest:
            # Avoid double counting: a saturated "guest" node counts these links in its own ball.
            adjacency[source["saturated"].to_numpy(zero_copy_only=False)] = False
        n_links = adjacency @ target["copies"].to_numpy()
        return (
            source["node"],
            n_links,
            adjacency.sum(axis=1),
            source["component"],
            np.full(len(indices), ball_component),
        )

    for members, candidates in iter_tile_blocks(batches):
        ball_component = members["component"][0].as_py()
        adjacency = (
            to_unit_vectors(members["vector"]) @ to_unit_vectors(candidates["vector"]).T
            >= threshold
        )
        if candidates is members:
            np.fill_diagonal(adjacency, False)
        else:
            yield compute_link_stats(candidates, members, adjacency.T)
        yield compute_link_stats(members, candidates, adjacency)
