"""Shared helpers for reading text columns, keying documents and preserving input columns."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<id: long, hash: long>"


def to_valid_text(column: str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def to_utf8_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def slice_by_size(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Split a batch into slices of whole texts, each about ``target_bytes`` plus its first text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    # Match the type read back from Parquet, or joining to a stored key adds a cast and a shuffle.
    return F.struct("doc_id", F.xxhash64(to_utf8_bytes())).cast(KEY_TYPE)


def wrap_in_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with internal columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unboxed(rows: DataFrame, *results: str) -> DataFrame:
    """Undo ``wrap_in_struct`` and append ``results``, replacing input columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(*(F.col("row")[name].alias(name) for name in names), *results)
