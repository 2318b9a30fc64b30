"""Pairwise sample dot products of a sparse matrix with far more features than samples."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.storage.parquet import materialize_with_metrics

SAMPLES_PER_TILE = 512
CELLS_PER_TASK = 2_000_000
FEATURES_PER_SLAB = 4096


def compute_sample_dot_products(
    cells: DataFrame, values: list[str], samples_per_tile: int = SAMPLES_PER_TILE
) -> DataFrame:
    """Return the dot product of every ``sample_a`` with every ``sample_b``, for each value column.

    ``cells`` has one row per ``sample_id`` and non-null ``feature``; missing cells are 0. Each task
    multiplies one feature block for two sample tiles, and the partial products are summed. Features
    are never expanded into row pairs, and task size is independent of cohort size.
    ``cells`` is read twice, so materialize it first.
    """
    tiled = _replicate_to_tile_pairs(
        cells.selectExpr("sample_id", "feature", *values), samples_per_tile
    )

    def multiply_block(block: pa.Table) -> pa.Table:
        low_tile = block["low"][0].as_py()
        high_tile = block["high"][0].as_py()
        encoded_samples = block["sample_id"].combine_chunks().dictionary_encode()
        sample_ids = encoded_samples.dictionary
        col_indices = encoded_samples.indices.to_numpy()
        # Densify one slab of features at a time to bound memory use.
        feature_indices = (
            block["feature"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        slab_ids, row_indices = np.divmod(feature_indices, FEATURES_PER_SLAB)
        slabs = np.split(
            np.argsort(slab_ids, kind="stable"), np.cumsum(np.bincount(slab_ids))[:-1]
        )
        left, right = (
            np.unique(col_indices[block["tile"].to_numpy() == tile])
            for tile in (low_tile, high_tile)
        )
        # When a tile is paired with itself, emit each sample pair only once.
        a, b = np.nonzero((left[:, None] <= right) | (low_tile != high_tile))
        pair = sample_ids.take(left[a]), sample_ids.take(right[b])
        result = {
            "sample_a": pc.min_element_wise(*pair),
            "sample_b": pc.max_element_wise(*pair),
        }
        for name in values:
            cell_values = block[name].to_numpy()
            product = np.zeros((len(left), len(right)))
            for cell_indices in slabs:
                dense = np.zeros((FEATURES_PER_SLAB, len(sample_ids)))
                dense[row_indices[cell_indices], col_indices[cell_indices]] = (
                    cell_values[cell_indices]
                )
                product += dense[:, left].T @ dense[:, right]
            result[name] = product[a, b]
        return pa.table(result)

    schema = ", ".join(
        ["sample_a string, sample_b string", *(f"{v} double" for v in values)]
    )
    symmetric_pairs = "array(struct(sample_a AS a, sample_b AS b), struct(sample_b AS a, sample_a AS b))"
    return (
        tiled.groupBy("task")
        .applyInArrow(multiply_block, schema)
        .groupBy("sample_a", "sample_b")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in values))
        .selectExpr(
            f"inline(array_distinct({symmetric_pairs})) AS (sample_a, sample_b)",
            *values,
        )
    )


def _replicate_to_tile_pairs(cells: DataFrame, samples_per_tile: int) -> DataFrame:
    """Replicate each cell to the tasks that pair its sample's ``tile`` with any tile, itself included."""
    samples, metrics = materialize_with_metrics(
        cells.groupBy("sample_id").count(),
        samples="count(*)",
        cells="ifnull(sum(count), 0)",
    )
    n_tiles = max(1, math.ceil(metrics["samples"] / samples_per_tile))
    n_tile_pairs = n_tiles * (n_tiles + 1) // 2
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(metrics["cells"] * n_tiles / CELLS_PER_TASK, n_cores) / n_tile_pairs
    )

    # Add a block of zeros for all samples so that pairs with no block in common still get a row.
    zero_block = samples.selectExpr(
        "sample_id", "''", *("0" for _ in cells.columns[2:]), str(n_blocks)
    )
    task_expr = f"int(block * {n_tile_pairs} + high * (high + 1) div 2 + low)"
    return (
        cells.selectExpr("*", f"pmod(hash(feature), {n_blocks}) AS block")
        .union(zero_block)
        .selectExpr("*", f"pmod(hash(sample_id), {n_tiles}) AS tile")
        .selectExpr("*", f"explode(sequence(0, {n_tiles - 1})) AS partner")
        .selectExpr(
            "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
        )
        .selectExpr(*cells.columns, "tile", "low", "high", f"{task_expr} AS task")
        .repartitionById((n_blocks + 1) * n_tile_pairs, "task")
    )
