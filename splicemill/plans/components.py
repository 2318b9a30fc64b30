"""Connected components by alternating star contraction.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in the path length, and the edge count never increases.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from splicemill.plans.salting import join_totals
from splicemill.plans.sizing import is_small
from splicemill.plans.windows import with_group_totals
from splicemill.storage.parquet import IterationState, materialize


def label_connected_components(members: DataFrame, link_keys: list[str]) -> DataFrame:
    """Connect the ``node`` values of rows with equal ``link_keys``; see ``find_connected_components``."""
    # Small inputs have no hot node, so plain windows find the minima with fewer shuffles.
    is_small_input = is_small(members)
    with_totals = with_group_totals if is_small_input else join_totals
    linked = with_totals(
        members if is_small_input else materialize(members),
        link_keys,
        ["node"],
        low="min(node)",
    )
    return find_connected_components(
        linked.filter("node <> low").selectExpr("node AS high", "low"), with_totals
    )


def find_connected_components(
    edges: DataFrame, with_totals: Callable[..., DataFrame] = join_totals
) -> DataFrame:
    """Find the connected components of an edge list in which ``high`` is greater than ``low``.

    Returns each ``node`` with the minimum node of its component as ``component``. The minimum node
    itself is omitted, and therefore so are isolated nodes.
    """
    state = IterationState()
    edges, metrics = state.advance(
        edges.select("high", "low").distinct(), moved="count(*)"
    )
    while metrics["moved"]:
        edges, metrics = state.advance(
            _contract_stars(edges, with_totals), moved="count_if(moved)"
        )
    return edges.selectExpr("high AS node", "low AS component")


def _contract_stars(
    edges: DataFrame, with_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    These link each node's larger, then smaller, neighbours to the minimum of its neighbourhood.
    ``moved`` is false for all edges only when every component is a star around its minimum node.
    """
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    large_star = (
        with_totals(
            adjacency, ["node"], ["neighbour"], low="min(least(node, neighbour))"
        )
        .filter("neighbour > node")
        .selectExpr("neighbour AS high", "low", "low < node AS moved")
    )
    return (
        with_totals(large_star, ["high"], ["low"], lowest="min(low)")
        .selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low > lowest AS moved",
        )
        .distinct()
    )
