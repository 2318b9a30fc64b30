"""Packed sample-by-junction tables: one row per junction, with other columns as parallel arrays.

A packed row stores its junction key once, so it is much cheaper to shuffle than one row per sample.
Each array has at most one element per sample. Tasks convert a few rows at a time to a dense matrix.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.plans.sizing import has_hot_group, partition_by

CELLS_PER_SLICE = 2**18


def pack(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each group's non-key columns into arrays. Packed input is returned unchanged."""
    if _get_array_columns(df):
        return df
    value_cols = df.drop(*keys).columns
    cells_expr = F.expr(
        f"sort_array(collect_list(struct({', '.join(value_cols)}))) AS cells"
    )
    return (
        df.groupBy(*keys)
        .agg(cells_expr)
        .select(*keys, *(f"cells.{name}" for name in value_cols))
    )


def explode_packed(packed: DataFrame) -> DataFrame:
    """Return one row per array element. Null arrays from an outer join produce one row of nulls."""
    array_cols = _get_array_columns(packed)
    cells_expr = f"inline_outer(arrays_zip({', '.join(array_cols)})) AS ({', '.join(array_cols)})"
    return packed.selectExpr(*packed.drop(*array_cols).columns, cells_expr)


def explode_packed_by(packed: DataFrame, keys: list[str]) -> DataFrame:
    """Explode for grouping by ``keys`` or a superset, shuffling first unless a group may be hot."""
    return explode_packed(
        partition_by(packed, keys) if has_hot_group(packed, keys) is False else packed
    )


def collect_sample_ids(df: DataFrame) -> pa.Array:
    """Collect the sorted distinct sample IDs, which label the matrix columns."""
    return (
        df.select("sample_id").distinct().toArrow()["sample_id"].combine_chunks().sort()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], samples: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Slice packed batches to bound the size of a dense matrix with one column per sample."""
    rows_per_slice = max(CELLS_PER_SLICE // max(len(samples), 1), 1)
    for batch in batches:
        for offset in range(0, len(batch), rows_per_slice):
            yield batch.slice(offset, rows_per_slice)


def get_matrix_indices(
    ids: pa.ListArray, samples: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list element's row index and the index of its ID in ``samples``."""
    row_indices = np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy())
    return row_indices, pc.index_in(ids.flatten(), samples).to_numpy()


def to_dense_matrix(
    ids: pa.ListArray, values: pa.ListArray, samples: pa.Array
) -> np.ndarray:
    """Build a zero-filled matrix with one column per sample. ``samples`` must contain all ``ids``."""
    flat_values = values.flatten().to_numpy()
    matrix = np.zeros((len(ids), len(samples)), flat_values.dtype)
    matrix[get_matrix_indices(ids, samples)] = flat_values
    return matrix


def to_list_array(
    flat_values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), flat_values)


def _get_array_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype.startswith("array")]
