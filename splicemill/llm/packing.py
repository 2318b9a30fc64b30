"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

import math
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.llm.bin_completion import pack_by_bin_completion
from splicemill.llm.prefix_sums import with_prefix_sums
from splicemill.llm.rows import wrap_in_struct, to_valid_text, unboxed
from splicemill.llm.tokens import BroadcastTokenizer, encode_documents
from splicemill.plans.tasks import map_batches, map_rows
from splicemill.storage.parquet import materialize_with_metrics

ID_DTYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame, tokenizer: BroadcastTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``tokens`` (little-endian 32-bit ids that a trainer can memory-map directly). A null or
    empty text yields only the end id. Each row is treated as a separate document, even if its id
    is null or duplicated. Each text must fit in a task's memory. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")

    def split_batches(batches):
        for batch, token_ids, doc_bounds in encode_documents(
            batches, tokenizer, end_id
        ):
            piece_counts = -(-np.diff(doc_bounds) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx))
                - (np.cumsum(piece_counts) - piece_counts)[row_idx]
            )
            piece_bounds = np.append(
                doc_bounds[row_idx] + piece_idx * capacity, len(token_ids)
            )
            byte_offsets = (piece_bounds * ID_DTYPE.itemsize).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(token_ids.astype(ID_DTYPE)),
            ]
            tokens = pa.Array.from_buffers(pa.binary(), len(row_idx), buffers)
            yield batch["doc_id"].take(
                row_idx
            ), piece_idx, piece_idx * capacity, np.diff(piece_bounds), tokens

    texts = docs.select(F.col("doc_id").cast("long"), to_valid_text().alias("text"))
    return map_batches(
        texts,
        split_batches,
        "doc_id long, piece int, start long, length long, tokens binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = 16384, max_steps: int = 30000
) -> DataFrame:
    """Bin-pack the output of ``split_into_pieces`` into as few sequences as possible.

    Pieces are ranked by ``length`` and assigned round-robin to pools of at most ``pool_size``, so
    each pool mirrors the corpus length distribution and there is no skew. Each pool is packed by
    bin completion, which tries up to ``max_steps`` candidate bins and is never worse than best fit.
    Only lengths, not tokens, are shuffled to the pools.

    Adds ``sequence_id`` and ``offset`` (token offset in the sequence), replacing existing columns
    with those names. Duplicate rows are packed separately, and empty input yields empty output.
    """
    pieces_with_ids = wrap_in_struct(
        pieces,
        length=F.col("length"),
        tie=F.xxhash64("doc_id", "piece"),
        piece_id=F.monotonically_increasing_id(),
    )
    materialized, metrics = materialize_with_metrics(
        pieces_with_ids,
        n_pieces="count(*)",
        n_fitting=f"count_if(length BETWEEN 1 AND {capacity})",
    )
    if metrics["n_fitting"] < metrics["n_pieces"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    n_pools = max(1, math.ceil(metrics["n_pieces"] / pool_size))

    def pack_pool(rows):
        ids_by_length, pool_id = defaultdict(list), 0
        for rank, length, piece_id in sorted(rows):
            ids_by_length[length].append(piece_id)
            pool_id = rank % n_pools
        lengths = [length for length, ids in ids_by_length.items() for _ in ids]
        for bin_idx, bin_lengths in enumerate(
            pack_by_bin_completion(lengths, capacity, max_steps)
        ):
            for length, offset in zip(bin_lengths, accumulate(bin_lengths, initial=0)):
                yield ids_by_length[length].pop(), bin_idx * n_pools + pool_id, offset

    pools = (
        with_prefix_sums(
            materialized.drop("row"), ["length", "tie", "piece_id"], rank="1"
        )
        .select("rank", "length", "piece_id")
        .repartitionById(n_pools, F.expr(f"int(rank % {n_pools})"))
    )
    assignments = map_rows(
        pools, pack_pool, "piece_id long, sequence_id long, offset long"
    )
    return unboxed(
        materialized.join(assignments.hint("shuffle_hash"), "piece_id"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``tokens`` and collect its ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.tokens, X'', (head, tail) -> concat(head, tail)) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
