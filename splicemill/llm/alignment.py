"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Distillation between models with different vocabularies needs this alignment. Both tokenizations
cover the same bytes without gaps, so two tokens overlap if and only if one contains the other's
start offset. One as-of join in each direction therefore finds all overlaps. Overlapping pairs with
the same end offset, called *links*, split a text into *groups*: the shortest token spans that
decode to the same bytes on both sides.
"""

from collections.abc import Sequence
from functools import cache, cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.llm.rows import wrap_in_struct, slice_by_size, to_valid_text, unboxed
from splicemill.llm.token_pairs import TokenizerPair
from splicemill.plans.salting import join_lookup
from splicemill.plans.tasks import map_batches
from splicemill.storage.parquet import materialize

OUTPUT_TYPES = {
    "n_a": "long",
    "n_b": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "array<struct<a: int, b: int>>",
    "groups": "array<struct<a_stop: int, b_stop: int, byte_stop: int>>",
    "links": "array<long>",
    "grouped_ids": "string",
    "groups_sha256": "string",
}
ID_BITS = 32
TEXT_BYTES_PER_ENCODING = 2**20
TEXT_BYTES_PER_MERGE = 2**18

# Separators in ``grouped_ids``: within a side, after a group's A ids, after its B ids, end of text.
_SEPARATORS = ",", "|", ";", ""


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Align both encodings of each space-prefixed ``text``; return ``doc_id`` and ``outputs``.

    - ``a_ids``, ``b_ids`` and their lengths ``n_a``, ``n_b``, excluding special tokens;
    - ``overlaps``: the indices ``a`` and ``b`` of every token pair that shares a byte, in order;
    - ``groups``: each group's exclusive end offset, in tokens of each side and in bytes;
    - ``links``: each group's last two ids packed into a long: A's, shifted by ``ID_BITS``, plus B's;
    - ``grouped_ids``: the groups serialized as a string, such as ``a1,a2|b1;a3|b2,b3``. This is
      several times as long as the text, so ``groups_sha256`` provides its hex digest. Both are
      empty if there are no tokens.

    Only the requested outputs are computed. A text has no tokens if it is null or empty, or if
    either tokenizer fails to round-trip its bytes. Texts are never split, so each must fit in a
    single task. Rows are processed independently without a shuffle, so null ids and duplicate rows
    are preserved. Other columns are ignored, and empty input produces empty output.
    """

    def align_batches(batches):
        encoder = tokenizers.encoder()
        token_lengths = [
            pc.binary_length(token_bytes).to_numpy()
            for token_bytes in encoder.spellings
        ]
        for batch in batches:
            for encode_slice in slice_by_size(batch["text"], TEXT_BYTES_PER_ENCODING):
                rows = batch[encode_slice]
                a_ids, b_ids = encoder.encode_both(rows["text"])
                for merge_slice in slice_by_size(rows["text"], TEXT_BYTES_PER_MERGE):
                    aligned = _AlignmentBatch(
                        _Side(a_ids[merge_slice], token_lengths[0]),
                        _Side(b_ids[merge_slice], token_lengths[1]),
                    )
                    yield rows["doc_id"][merge_slice], *(
                        getattr(aligned, name)() for name in outputs
                    )
                pa.default_memory_pool().release_unused()

    schema = ", ".join(
        ["doc_id long", *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    texts = docs.select(F.col("doc_id").cast("long"), to_valid_text().alias("text"))
    return map_batches(texts, align_batches, schema)


def count_token_links(aligned: DataFrame) -> DataFrame:
    """Count ``links`` across the corpus to build a translation table from B ids to A ids.

    Returns each ``link`` with its ``a_id``, ``b_id`` and ``count``. ``is_best`` is true if no link
    with the same B id has a higher count. One token of a linked pair is always a suffix of the
    other, so the row count is roughly bounded by the vocabularies' total size in bytes, regardless
    of corpus size.
    """
    counts = materialize(
        aligned.select(F.explode("links").alias("link"))
        .groupBy("link")
        .count()
        .selectExpr(
            "*",
            f"int(link >> {ID_BITS}) AS a_id",
            f"int(link & {2**ID_BITS - 1}) AS b_id",
        )
    )
    max_counts = materialize(
        counts.groupBy("b_id").agg(F.max("count").alias("highest"))
    )
    return join_lookup(counts, max_counts, ["b_id"], ["a_id"]).selectExpr(
        "link", "a_id", "b_id", "count", "count = highest AS is_best"
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Score each document by the corpus frequency of its ``links``, using ``count_token_links``.

    Adds ``n_links``, ``n_best`` and ``count_sum``, replacing any existing columns with those names;
    all are 0 for a document without links. Every row is counted and scored, including duplicates.
    """
    indexed_docs = materialize(
        wrap_in_struct(aligned, serial=F.monotonically_increasing_id())
    )
    doc_links = indexed_docs.select("serial", "row.links")
    links = doc_links.select("serial", F.explode("links").alias("link"))
    agg_exprs = {
        "n_links": "count(*)",
        "n_best": "count_if(is_best)",
        "count_sum": "sum(count)",
    }
    scores = (
        join_lookup(
            links, materialize(count_token_links(doc_links)), ["link"], ["serial"]
        )
        .groupBy("serial")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
    )
    return unboxed(
        indexed_docs.join(scores, "serial", "left").fillna(0, list(agg_exprs)),
        *agg_exprs,
    )


class _Side:
    """One tokenizer's flattened tokens for a batch, with byte offsets cumulative across texts."""

    def __init__(self, id_lists: pa.ListArray, token_lengths: np.ndarray):
        self.lists = id_lists
        self.ids = id_lists.flatten().to_numpy()
        self.counts = id_lists.value_lengths().to_numpy()
        self.bounds = np.cumulative_sum(self.counts, include_initial=True)
        self.edges = np.cumulative_sum(
            token_lengths.take(self.ids), dtype=np.int32, include_initial=True
        )
        self.texts = np.repeat(np.arange(len(id_lists)), self.counts)
        self.tokens = np.arange(len(self.ids))
        self._starts = pd.DataFrame(
            {"text": self.texts, "start": self.edges[:-1]}, copy=False
        )

    def covered_by(self, other: "_Side") -> np.ndarray:
        """Return, for each token, the index of the token in ``other`` containing its first byte."""
        other_starts = pd.DataFrame(
            {**other._starts, "token": other.tokens}, copy=False
        )
        return pd.merge_asof(self._starts, other_starts, on="start", by="text")[
            "token"
        ].to_numpy()

    def within_text(self, token_indices: np.ndarray) -> np.ndarray:
        return token_indices - self.bounds[self.texts[token_indices]]


class _AlignmentBatch:
    """The token alignment of a batch of texts, with one method per key of ``OUTPUT_TYPES``."""

    def __init__(self, a: _Side, b: _Side):
        self._a, self._b = a, b

    @cached_property
    def _overlapping(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B indices of all overlapping token pairs.

        An overlap begins at the later token's start. Pairs that start at the same offset are found
        by both as-of joins, so they are deduplicated.
        """
        b_for_a = self._a.covered_by(self._b)
        a_for_b = self._b.covered_by(self._a)
        (later_b,) = np.nonzero(self._b.edges[:-1] > self._a.edges.take(a_for_b))
        # The alignment is monotonic, so each side's indices can be sorted independently.
        a = np.concatenate([self._a.tokens, a_for_b[later_b]])
        b = np.concatenate([b_for_a, later_b])
        return np.sort(a, kind="stable"), np.sort(b, kind="stable")

    @cached_property
    def _linked(self) -> tuple[np.ndarray, np.ndarray]:
        a, b = self._overlapping
        (link_indices,) = np.nonzero(
            self._a.edges[1:].take(a) == self._b.edges[1:].take(b)
        )
        return a[link_indices], b[link_indices]

    def n_a(self) -> np.ndarray:
        return self._a.counts.astype(np.int64)

    def n_b(self) -> np.ndarray:
        return self._b.counts.astype(np.int64)

    def a_ids(self) -> pa.Array:
        return self._a.lists

    def b_ids(self) -> pa.Array:
        return self._b.lists

    def overlaps(self) -> pa.Array:
        a, b = self._overlapping
        return self._by_text(
            a, _to_struct_array(a=self._a.within_text(a), b=self._b.within_text(b))
        )

    def groups(self) -> pa.Array:
        a, b = self._linked
        a_stop = self._a.within_text(a) + 1
        b_stop = self._b.within_text(b) + 1
        byte_stop = self._a.edges[a + 1] - self._a.edges[a + 1 - a_stop]
        return self._by_text(
            a, _to_struct_array(a_stop=a_stop, b_stop=b_stop, byte_stop=byte_stop)
        )

    def links(self) -> pa.Array:
        a, b = self._linked
        return self._by_text(
            a, self._a.ids[a].astype(np.int64) << ID_BITS | self._b.ids[b]
        )

    def grouped_ids(self) -> pa.Array:
        """Look up the string for each id and its trailing separator, then concatenate per text."""
        (a, b), stride = self._linked, len(_SEPARATORS)
        a_codes = self._a.ids * stride
        b_codes = self._b.ids * stride
        a_codes[a] += 1
        b_codes[b] += 2
        b_codes[self._b.bounds[1:][self._b.counts > 0] - 1] += 1

        run_lengths = np.column_stack(
            [np.diff(a, prepend=-1), np.diff(b, prepend=-1)]
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(a)), run_lengths)
        codes = np.empty(len(is_a), np.int32)
        codes[is_a], codes[~is_a] = a_codes, b_codes
        id_strings = _build_id_strings(
            int(codes.max(initial=0) // stride).bit_length()
        ).take(codes)
        strings_by_text = pa.ListArray.from_arrays(
            self._a.bounds + self._b.bounds, id_strings
        )
        return pc.binary_join(strings_by_text, "")

    def groups_sha256(self) -> list[str]:
        buffers = (text.as_buffer() for text in self.grouped_ids())
        return [sha256(buffer).hexdigest() if buffer.size else "" for buffer in buffers]

    def _by_text(self, a_indices: np.ndarray, values) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.searchsorted(a_indices, self._a.bounds), values
        )


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [array.astype(np.int32) for array in fields.values()], [*fields]
    )


@cache
def _build_id_strings(bits: int) -> pa.StringArray:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(2**bits)
            for separator in _SEPARATORS
        ]
    )
