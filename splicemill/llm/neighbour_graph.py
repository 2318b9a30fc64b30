"""Build a cosine nearest-neighbour graph with NN-descent and estimate its recall.

The method is from Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for
generic similarity measures" (2011). The input is a materialized node table with a unique ``node``
id, a ``space`` blocking key that limits which nodes are compared, and a finite, non-zero
``vector``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.errors import NotConvergedError
from splicemill.llm.buckets import spanning_edges
from splicemill.plans.tasks import map_batches
from splicemill.plans.windows import top_per_group
from splicemill.storage.parquet import IterationState, materialize, materialize_result

CANDIDATES_SCHEMA = "node long, neighbour long, cosine double"
TREE_DEPTH = 48
RECALL_BLOCK_ROWS = 1024
COSINE_SENTINEL = -2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Search settings for finding links: pairs with cosine similarity of at least ``threshold``.

    A neighbour list holds ``neighbours`` entries or twice its link count, whichever is larger, up
    to ``max_neighbours``. Lists are initialized from ``trees`` random projection trees with leaves
    of ``leaf_size``. The search converges when a step grows the link count by a fraction of at most
    ``min_gain`` and recall reaches ``min_recall``, measured by brute force on a sample of
    ``audit_size`` nodes. It fails if that recall is not reached within ``max_steps``.
    """

    threshold: float = 0.98
    neighbours: int = 6
    max_neighbours: int = 32
    trees: int = 8
    leaf_size: int = 256
    min_gain: float = 0.001
    audit_size: int = 2000
    min_recall: float = 0.98
    max_steps: int = 20
    seed: int = 0


class NeighbourGraph(NamedTuple):
    """The ``links`` in each node's neighbour list, plus spanning edges.

    ``bridges`` is a much smaller edge set that preserves the connectivity of every link found,
    including links dropped from full neighbour lists.
    """

    links: DataFrame
    bridges: DataFrame


def run_nn_descent(
    nodes: DataFrame,
    config: NNDescentConfig,
    finalize: Callable[[NeighbourGraph], DataFrame],
) -> tuple[DataFrame, float]:
    """Iteratively refine neighbour lists by comparing each node's neighbours with each other.

    ``finalize`` adds the links that did not fit in the lists and returns the ``degree`` of each
    ``node``. Returns that DataFrame and its estimated recall. While the recall of the lists or the
    degrees is below ``min_recall``, each step also generates candidates from new trees.
    """
    estimator = _RecallEstimator(nodes, config)
    state = IterationState()
    is_link = f"cosine >= {config.threshold}D"
    bridges = []
    neighbour_lists = None
    n_links = 0
    recall = 0.0
    for step in range(config.max_steps + 1):
        candidate_dfs = (
            []
            if neighbour_lists is None
            else [_generate_neighbourhood_candidates(nodes, neighbour_lists, config)]
        )
        if neighbour_lists is None or recall < config.min_recall:
            candidate_dfs.append(generate_tree_candidates(nodes, config, step))
        candidates = materialize(reduce(DataFrame.union, candidate_dfs))
        bridges.append(candidates.filter("isnan(cosine)"))
        edges = (
            candidates if neighbour_lists is None else candidates.union(neighbour_lists)
        )
        neighbour_lists, metrics = state.advance(
            _keep_nearest_neighbours(edges, config), links=f"count_if({is_link})"
        )
        gain = metrics["links"] - n_links
        n_links = metrics["links"]
        recall = estimator.filled_share(neighbour_lists.filter(is_link))
        converged = step > 0 and gain <= config.min_gain * n_links
        if converged or step == config.max_steps:
            graph = NeighbourGraph(
                neighbour_lists.filter(is_link), reduce(DataFrame.union, bridges)
            )
            results = materialize_result(nodes.sparkSession, partial(finalize, graph))
            recall = estimator.recall(results)
            if recall >= config.min_recall:
                return results, recall
    raise NotConvergedError(f"Recall is {recall:.3f} after {config.max_steps} steps")


def to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale first to avoid overflow or underflow when squaring very large or small values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _keep_nearest_neighbours(edges: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Keep each node's top-k neighbours, increasing k for nodes with many links."""
    deduplicated_df = (
        edges.dropna().groupBy("node", "neighbour").agg(F.max("cosine").alias("cosine"))
    )
    n_links = f"count_if(cosine >= {config.threshold}D) OVER (PARTITION BY node)"
    return (
        top_per_group(
            deduplicated_df, ["node"], "cosine DESC, neighbour", config.max_neighbours
        )
        .withColumn("room", F.expr(f"greatest({config.neighbours}, 2 * {n_links})"))
        .filter("place <= room")
        .select("node", "neighbour", "cosine")
    )


def generate_tree_candidates(
    nodes: DataFrame, config: NNDescentConfig, step: int
) -> DataFrame:
    """Generate candidate pairs by sorting on random projection signatures and comparing leaves."""

    def compute_signatures(batches):
        for rows in iter_key_groups(batches, ["space"], RECALL_BLOCK_ROWS, sort=True):
            vectors = to_unit_vectors(rows["vector"])
            shape = vectors.shape[1], config.trees * TREE_DEPTH
            sign_bits = (
                vectors @ np.random.default_rng([config.seed, step]).normal(size=shape)
                > 0
            )
            paths = sign_bits.reshape(-1, TREE_DEPTH) @ (1 << np.arange(TREE_DEPTH))
            offsets = np.arange(len(rows) + 1) * config.trees
            yield *rows.columns, pa.ListArray.from_arrays(offsets, paths)

    def compare_within_leaves(batches):
        for leaf in iter_key_groups(batches, ["tree", "space"], config.leaf_size):
            min_cosines = np.full(len(leaf), COSINE_SENTINEL)
            yield _select_candidates(
                leaf["node"].to_numpy(),
                to_unit_vectors(leaf["vector"]),
                min_cosines,
                config,
            )

    vector_type = nodes.schema["vector"].dataType.simpleString()
    signatures = map_batches(
        nodes.select("node", "space", "vector"),
        compute_signatures,
        f"node long, space long, vector {vector_type}, paths array<long>",
    )
    sort_keys = "tree", "space", "path", F.xxhash64("tree", "node")
    tree_paths = signatures.selectExpr(
        "node", "space", "vector", "posexplode(paths) AS (tree, path)"
    )
    leaves = tree_paths.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_batches(leaves, compare_within_leaves, CANDIDATES_SCHEMA)


def _generate_neighbourhood_candidates(
    nodes: DataFrame, neighbour_lists: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Run the local join: compare all pairs among a node and its forward and reverse neighbours."""

    def compare_within_neighbourhoods(batches):
        for batch in batches:
            members = batch["members"].flatten()
            ids, min_cosines = (
                members.field("node").to_numpy(),
                members.field("floor").to_numpy(),
            )
            vectors = members.field("vector")
            sizes = batch["members"].value_lengths().to_numpy()
            candidates = [
                _select_candidates(
                    ids[start:end],
                    to_unit_vectors(vectors[start:end]),
                    min_cosines[start:end],
                    config,
                )
                for start, end in pairwise([0, *np.cumsum(sizes).tolist()])
            ]
            if candidates:
                yield map(np.concatenate, zip(*candidates))

    # Limit hub nodes to their nearest reverse neighbours, as in the paper.
    capped_edges = top_per_group(
        neighbour_lists, ["neighbour"], "cosine DESC, node", config.max_neighbours
    )
    adjacency = (
        capped_edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, host)"
        )
        .groupBy("node")
        .agg(F.collect_set("host").alias("hosts"))
    )
    min_cosine_expr = f"IF(count(*) >= {config.neighbours}, min(cosine), NULL) AS floor"
    neighbourhoods = (
        nodes.join(adjacency, "node")
        .join(
            neighbour_lists.groupBy("node").agg(F.expr(min_cosine_expr)), "node", "left"
        )
        .fillna({"floor": COSINE_SENTINEL})
        .withColumn("host", F.expr("explode(array_append(hosts, node))"))
        .groupBy("host")
        .agg(F.expr("collect_list(struct(node, floor, vector)) AS members"))
    )
    return map_batches(
        neighbourhoods.select("members"),
        compare_within_neighbourhoods,
        CANDIDATES_SCHEMA,
    )


def _select_candidates(
    ids: np.ndarray,
    vectors: np.ndarray,
    min_cosines: np.ndarray,
    config: NNDescentConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's top candidates in a small group, plus spanning edges with a NaN cosine."""
    # Sort so that spanning edges point to low ids and mostly coincide across overlapping groups.
    order = np.argsort(ids)
    ids = ids[order]
    vectors = vectors[order]
    min_cosines = min_cosines[order]
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, COSINE_SENTINEL)
    top_indices = np.argsort(-cosines, axis=1)[:, : config.max_neighbours]
    top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
    is_improvement = (top_cosines > min_cosines[:, None]) & (
        np.arange(top_cosines.shape[1]) < config.neighbours
    )
    rows, ranks = np.nonzero(is_improvement | (top_cosines >= config.threshold))
    bridge_src, bridge_dst = spanning_edges(cosines >= config.threshold)
    return (
        ids[np.concatenate([rows, bridge_src])],
        ids[np.concatenate([top_indices[rows, ranks], bridge_dst])],
        np.concatenate([top_cosines[rows, ranks], np.full(len(bridge_dst), np.nan)]),
    )


def iter_key_groups(
    batches: Iterator[pa.RecordBatch],
    keys: list[str],
    max_rows: int,
    sort: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Slice batches into runs of at most ``max_rows`` rows with equal keys."""
    for batch in batches:
        batch = batch.sort_by([(key, "ascending") for key in keys]) if sort else batch
        key_values = np.stack([batch[key].to_numpy() for key in keys])
        boundaries = (
            np.flatnonzero((key_values[:, 1:] != key_values[:, :-1]).any(axis=0)) + 1
        )
        for group_start, group_end in pairwise([0, *boundaries.tolist(), len(batch)]):
            for start in range(group_start, group_end, max_rows):
                yield batch.slice(start, min(max_rows, group_end - start))


class _RecallEstimator:
    """Estimate recall against exact link counts for a bounded node sample, computed in one scan."""

    def __init__(self, nodes: DataFrame, config: NNDescentConfig):
        vectors = nodes.select("node", "space", "vector")
        sample_df = vectors.orderBy(F.xxhash64("vector", F.lit(config.seed))).limit(
            config.audit_size
        )
        batches = sample_df.toArrow().combine_chunks().to_batches()
        broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
            {
                rows["space"][0].as_py(): (
                    rows["node"].to_numpy(),
                    to_unit_vectors(rows["vector"]),
                )
                for rows in iter_key_groups(
                    batches, ["space"], config.audit_size, sort=True
                )
            }
        )

        def count_exact_links(batches):
            for rows in iter_key_groups(
                batches, ["space"], RECALL_BLOCK_ROWS, sort=True
            ):
                if queries := broadcast_sample.value.get(rows["space"][0].as_py()):
                    ids, query_vectors = queries
                    adjacency = (
                        query_vectors @ to_unit_vectors(rows["vector"]).T
                        >= config.threshold
                    )
                    counts = (
                        adjacency & (ids[:, None] != rows["node"].to_numpy())
                    ).sum(axis=1)
                    yield ids[counts > 0], counts[counts > 0]

        totals = (
            map_batches(vectors, count_exact_links, "node long, n long")
            .groupBy("node")
            .sum("n")
        )
        self._expected = dict(totals.collect())
        self._room = config.max_neighbours

    def filled_share(self, links: DataFrame) -> float:
        """Return the sample's mean neighbour list recall, capping expected counts at list size."""
        actual = self._sampled(links.groupBy("node").count())
        recalls = [
            min(actual.get(node, 0) / min(n, self._room), 1)
            for node, n in self._expected.items()
        ]
        return float(np.mean(recalls or 1))

    def recall(self, results: DataFrame) -> float:
        """Return the sample's mean recall, comparing each ``degree`` with the exact link count.

        Saturated and unsaturated nodes are averaged separately and the lower mean is returned, so
        that a large dense cluster cannot mask low recall around it.
        """
        actual = self._sampled(results.select("node", "degree"))
        recalls = {False: [], True: []}
        for node, n in self._expected.items():
            recalls[n >= self._room].append(min(actual.get(node, 0) / n, 1))
        return min(float(np.mean(stratum or 1)) for stratum in recalls.values())

    def _sampled(self, counts: DataFrame) -> dict[int, int]:
        if not self._expected:
            return {}
        return dict(
            counts.filter(f"node IN ({', '.join(map(str, self._expected))})").collect()
        )
