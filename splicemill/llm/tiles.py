"""Partition each ``cell`` into tiles: block pairs that fit in one task regardless of cell size."""

import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.llm.neighbour_graph import iter_key_groups
from splicemill.plans.salting import join_lookup
from splicemill.storage.parquet import materialize

TILE_KEY = ["cell", "low", "high"]


def build_tiles(
    df: DataFrame, partner_roles: dict[str, list[str]], tile_size: int
) -> DataFrame:
    """Split each ``cell`` and ``role`` into blocks of about ``tile_size`` nodes, and pair them.

    ``partner_roles`` maps each role to the roles it is compared with, and must be symmetric. Only
    those combinations share a tile, and rows with no partner block are dropped before the shuffle.
    The input is scanned twice.
    """
    roles = list(partner_roles)
    block_counts = {
        f"{role}_blocks": f"ceil(count_if(role = '{role}') / {tile_size})"
        for role in roles
    }
    first_block = {
        role: " + ".join(["0L", *list(block_counts)[:i]])
        for i, role in enumerate(roles)
    }
    assigned_block = {
        role: f"{first_block[role]} + pmod(xxhash64(node), {role}_blocks)"
        for role in roles
    }
    role_blocks = {
        role: f"slice(sequence({first_block[role]}, {first_block[role]} + {count_col}), 1, int({count_col}))"
        for role, count_col in zip(roles, block_counts)
    }
    partner_blocks = {
        role: f"concat({', '.join(map(role_blocks.get, partner_roles[role]))})"
        for role in roles
    }
    cells = df.groupBy("cell").agg(
        *(F.expr(sql).alias(name) for name, sql in block_counts.items())
    )
    return (
        join_lookup(df, materialize(cells), ["cell"], ["node"])
        .selectExpr(
            "*",
            f"{_case_by_role(assigned_block)} AS block",
            f"explode({_case_by_role(partner_blocks)}) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .select(*df.columns, "low", "high", "block")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
    )


def iter_tile_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield each tile's two blocks in role order; a block paired with itself is on both sides."""

    def get_tile_key(batch: pa.RecordBatch) -> tuple:
        return tuple(batch[column][0].as_py() for column in TILE_KEY)

    for (_, low, high), tile_batches in groupby(
        iter_key_groups(batches, TILE_KEY, sys.maxsize), get_tile_key
    ):
        (tile,) = (
            pa.Table.from_batches(list(tile_batches)).combine_chunks().to_batches()
        )
        left = tile.filter(pc.equal(tile["block"], low))
        right = left if low == high else tile.filter(pc.equal(tile["block"], high))
        # Rows are assigned to blocks by hash, so a block can be empty.
        if len(left) and len(right):
            yield left, right


def _case_by_role(exprs_by_role: dict[str, str]) -> str:
    branches = (f"WHEN '{role}' THEN {sql}" for role, sql in exprs_by_role.items())
    return f"CASE role {' '.join(branches)} END"
