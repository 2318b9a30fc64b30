"""Find the best-supported path through a gene's splice graph (the widest path problem).

Nodes are exon boundaries. Introns and exons are edges, and a path alternates between them, so
exons that meet at one splice site are never paired with each other. A path's strength is the
minimum read count over its introns.

Queries that share an endpoint share one search from that endpoint. The search visits nodes in
sequence order and keeps only the Pareto-optimal paths at each: those stronger than all shorter ones.
"""

from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.plans.grouping import split_hot_groups
from splicemill.plans.tasks import map_rows
from splicemill.plans.windows import position_block_expr
from splicemill.schemas import GENE_COLUMNS, MAX_BIGINT, TRANSCRIPT_COLUMNS
from splicemill.storage.parquet import IterationState, materialize

SEARCHES_PER_PARTITION = 256

_ROUTE_KEY = [*GENE_COLUMNS, "source", "target"]
_RESULT_SCHEMA = "seqname string, gene_id string, source bigint, target bigint, strength bigint, n_edges bigint"


def find_strongest_splice_paths(exons: DataFrame, intron_reads: DataFrame) -> DataFrame:
    """Compare each transcript's read support with the best path between its first and last exon.

    Regular genes are searched locally within tasks; a gene with many searches is split across
    several. A gene too large for one task is searched with iterative joins, one edge per iteration.
    """
    intron_reads = materialize(intron_reads)
    endpoints = exons.groupBy(*TRANSCRIPT_COLUMNS).agg(
        F.expr(_exit_node_expr("min(struct(start_pos, end_pos)).end_pos")).alias(
            "source"
        ),
        F.expr(_entry_node_expr("max(start_pos)")).alias("target"),
    )
    min_reads = intron_reads.groupBy(*TRANSCRIPT_COLUMNS).agg(
        F.expr("min(unique_reads) AS own_reads")
    )
    transcripts = materialize(min_reads.join(endpoints, TRANSCRIPT_COLUMNS))

    # Rows with a negative weight are path queries; all other rows are edges.
    intron_edge_exprs = [
        _exit_node_expr("start_pos - 1"),
        _entry_node_expr("end_pos + 1"),
        "unique_reads",
    ]
    exon_edge_exprs = [
        _entry_node_expr("start_pos"),
        _exit_node_expr("end_pos"),
        str(MAX_BIGINT),
    ]
    graph = (
        transcripts.selectExpr(*_ROUTE_KEY, "-1L AS weight")
        .union(intron_reads.selectExpr(*GENE_COLUMNS, *intron_edge_exprs))
        .union(exons.selectExpr(*GENE_COLUMNS, *exon_edge_exprs))
        .distinct()
    )
    regular, num_partitions, oversized = split_hot_groups(
        graph, GENE_COLUMNS, [position_block_expr("source")]
    )
    partitioned = _partition_searches(regular).repartition(
        num_partitions, *GENE_COLUMNS, "part"
    )
    best_paths = map_rows(
        partitioned.sortWithinPartitions(*GENE_COLUMNS, "part"),
        _search_paths_local,
        _RESULT_SCHEMA,
    )
    if oversized is not None:
        best_paths = best_paths.union(_search_paths_distributed(oversized))
    return transcripts.join(best_paths, _ROUTE_KEY, "left").selectExpr(
        *TRANSCRIPT_COLUMNS,
        "own_reads",
        "strength AS best_reads",
        "(n_edges + 1) div 2 AS n_steps",
    )


def _entry_node_expr(exon_start: str) -> str:
    """Build an exon's entry node id. Ids follow sequence order, so edges point to higher ids."""
    return f"2 * ({exon_start})"


def _exit_node_expr(exon_end: str) -> str:
    return f"2 * ({exon_end}) + 1"


def _partition_searches(graph: DataFrame) -> DataFrame:
    """Partition each gene's searches by position, copying to each partition the edges in its span.

    A query is searched ``backward`` if more queries share its target than its source.
    """
    gene_key = ", ".join(GENE_COLUMNS)
    count_over = "count(*) OVER (PARTITION BY {}, {})".format
    search_rank_expr = f"dense_rank() OVER (PARTITION BY {gene_key} ORDER BY IF(backward, target, source))"
    queries = materialize(
        graph.filter("weight < 0")
        .repartition(*GENE_COLUMNS)
        .selectExpr(
            "*",
            f"{count_over(gene_key, 'target')} > {count_over(gene_key, 'source')} AS backward",
        )
        .selectExpr("*", f"{search_rank_expr} div {SEARCHES_PER_PARTITION} AS part")
    )
    spans = queries.groupBy(*GENE_COLUMNS, "part").agg(
        F.expr("min(source) AS low"), F.expr("max(target) AS high")
    )
    edges = (
        graph.filter("weight >= 0")
        .join(spans, GENE_COLUMNS)
        .filter("low <= source AND target <= high")
    )
    columns = [*GENE_COLUMNS, "part", "source", "target", "weight"]
    return queries.select(*columns, "backward").union(
        edges.selectExpr(*columns, "false")
    )


def _search_paths_local(rows):
    for (*gene_key, _), group_rows in groupby(rows, lambda row: row[:3]):
        # Backward searches run on the reversed graph, whose node ids are negated.
        adjacency = defaultdict(dict)
        goals_by_origin = defaultdict(list)
        for *_, source, target, weight, backward in group_rows:
            if weight >= 0:
                adjacency[source][target] = adjacency[-target][-source] = weight
            elif backward:
                goals_by_origin[-target].append(-source)
            else:
                goals_by_origin[source].append(target)
        for origin, goals in goals_by_origin.items():
            best_paths = _find_strongest_paths(
                _find_edges_between(adjacency, origin, goals), origin
            )
            for goal in filter(best_paths.__contains__, goals):
                yield *gene_key, *(
                    (origin, goal) if origin > 0 else (-goal, -origin)
                ), *best_paths[goal]


def _find_edges_between(adjacency: dict, origin: int, goals: list[int]) -> dict:
    """Collect edges by bidirectional search, expanding the lower-degree side to avoid hub nodes."""
    subgraph = defaultdict(dict)
    forward_heap = [origin]
    backward_heap = [-goal for goal in goals]
    heapify(backward_heap)
    seen = {*forward_heap, *backward_heap}
    while forward_heap and backward_heap and forward_heap[0] < -backward_heap[0]:
        heap = (
            forward_heap
            if len(adjacency[forward_heap[0]]) <= len(adjacency[backward_heap[0]])
            else backward_heap
        )
        node = heappop(heap)
        for neighbor, weight in adjacency[node].items():
            source, target = (
                (node, neighbor) if heap is forward_heap else (-neighbor, -node)
            )
            subgraph[source][target] = weight
            if neighbor not in seen:
                seen.add(neighbor)
                heappush(heap, neighbor)
    return subgraph


def _find_strongest_paths(adjacency: dict, origin: int) -> dict[int, tuple[int, int]]:
    """Return each reachable node's maximum path strength and the fewest edges that achieve it."""
    best_paths = {}
    candidates = {origin: {0: MAX_BIGINT}}
    heap = [origin]
    while heap:
        node, pareto_front = heappop(heap), []
        for n_edges, strength in sorted(candidates.pop(node).items()):
            if not pareto_front or strength > pareto_front[-1][0]:
                pareto_front.append((strength, n_edges))
        best_paths[node] = pareto_front[-1]
        for neighbor, weight in adjacency[node].items():
            if neighbor not in candidates:
                heappush(heap, neighbor)
            strength_by_length = candidates.setdefault(neighbor, {})
            for strength, n_edges in pareto_front:
                strength_by_length[n_edges + 1] = max(
                    strength_by_length.get(n_edges + 1, 0), min(strength, weight)
                )
                if strength >= weight:
                    break
    return best_paths


def _search_paths_distributed(graph: DataFrame) -> DataFrame:
    edges = materialize(
        graph.filter("weight >= 0").selectExpr(
            *GENE_COLUMNS, "source AS node", "target", "weight"
        )
    )
    search_key = [*GENE_COLUMNS, "source", "horizon"]
    best_paths = (
        graph.filter("weight < 0")
        .groupBy(*GENE_COLUMNS, "source")
        .agg(F.expr("max(target) AS horizon"))
        .selectExpr("*", "source AS node", f"{MAX_BIGINT} AS strength", "0L AS n_edges")
    )
    state = IterationState()
    n_edges = 0
    improved = True
    while improved:
        candidates = (
            best_paths.filter(f"n_edges = {n_edges}")
            .join(edges, [*GENE_COLUMNS, "node"])
            .filter("target <= horizon")
            .selectExpr(*search_key, "target", "least(strength, weight)", "n_edges + 1")
        )
        n_edges += 1
        best_paths, metrics = state.advance(
            best_paths.union(candidates)
            .groupBy(*search_key, "node")
            .agg(
                F.expr("max(strength) AS strength"),
                F.expr("min(struct(-strength, n_edges)).n_edges AS n_edges"),
            ),
            improved=f"count_if(n_edges = {n_edges})",
        )
        improved = metrics["improved"] > 0
    return best_paths.selectExpr(
        *GENE_COLUMNS, "source", "node AS target", "strength", "n_edges"
    )
