"""Group near-duplicate documents by SimHash, with no false negatives.

Candidate pairs come from the bit masks of Pagh, "Locality-sensitive Hashing without False
Negatives" (2016): two fingerprints within the Hamming radius match on all bits of at least one mask.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from splicemill.llm.buckets import spanning_edges, split_hot_buckets
from splicemill.llm.rows import (
    KEY_TYPE,
    wrap_in_struct,
    to_utf8_bytes,
    document_key,
    unboxed,
)
from splicemill.plans.components import find_connected_components
from splicemill.plans.salting import join_totals, salted_join
from splicemill.plans.tasks import map_rows
from splicemill.storage.parquet import materialize, materialize_result

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_SLICE = 65536


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 2048
) -> DataFrame:
    """Find connected components of documents whose fingerprints differ in at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component) for
    every row. Fingerprints are deduplicated before the search, and buckets with more than
    ``max_bucket`` distinct fingerprints are split with additional masks; neither affects the result.

    Null texts and texts with no words have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. Rows with null ids still connect other rows, and a component with only null
    ids has a null ``component_id``. Other columns are ignored, and empty input produces empty
    output. Texts are never truncated, so each must fit in task memory.
    """
    grouped = _assign_groups(docs, shingle_words, radius, max_bucket)
    return grouped.selectExpr(
        "key.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 2048
) -> DataFrame:
    """Keep one row, with all its columns, from each ``simhash_groups`` component.

    Keeps the row with the smallest ``doc_id`` (nulls last), breaking ties by a hash of the text.
    Texts are shuffled once, after exact duplicates are dropped within each partition.
    """
    leader_keys = (
        _assign_groups(docs, shingle_words, radius, max_bucket)
        .filter("key = leader")
        .select("key")
    )
    unique_docs = wrap_in_struct(docs, key=document_key()).dropDuplicates(["key"])
    return unboxed(unique_docs.join(leader_keys.distinct().hint("shuffle_hash"), "key"))


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash: a bit is set if it is set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_SLICE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int(np.packbits(votes > 0, bitorder="little").view("<i8")[0])


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return extensions of ``base_mask`` such that at least one excludes any ``radius`` free bits.

    Each bit outside ``base_mask`` is assigned a code of ``radius + 1`` bits, and each mask selects
    the bits whose code has an odd dot product with the mask's own code. For any ``radius`` codes,
    some nonzero code has an even dot product with all of them.
    """
    # Put single-bit codes first so every mask gains a bit while more than ``radius`` bits are free.
    codes = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    masks = []
    for code in codes:
        selected_bits = (
            bit
            for i, bit in enumerate(free_bits)
            if (codes[i % len(codes)] & code).bit_count() % 2
        )
        masks.append(
            base_mask
            | sum(
                -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
                for bit in selected_bits
            )
        )
    return masks


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its group's representative key)."""
    if shingle_words < 1 or radius < 0 or max_bucket < 2**radius:
        raise ValueError(
            "Shingles need a word, and buckets room for 2 ** radius fingerprints"
        )

    def build() -> DataFrame:
        fingerprints = map_rows(
            docs.select(document_key(), to_utf8_bytes()),
            lambda rows: (
                (key, compute_simhash(text, shingle_words)) for key, text in rows
            ),
            f"key {KEY_TYPE}, fingerprint long",
        )
        fingerprints = materialize(fingerprints)
        components = find_connected_components(
            link_fingerprints(fingerprints, radius, max_bucket)
        )
        with_roots = salted_join(
            fingerprints,
            components.toDF("fingerprint", "root"),
            ["fingerprint"],
            ["key"],
            "left",
        ).withColumn("root", F.coalesce("root", "fingerprint"))
        min_key_expr = "min(struct(key.id IS NULL, key)).key"
        return join_totals(
            materialize(with_roots), ["root"], ["key"], leader=min_key_expr
        )

    return materialize_result(docs.sparkSession, build)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return ``high``-``low`` edges with the same connectivity as all pairs within ``radius`` bits."""

    def build_edges(buckets):
        for (members,) in buckets:
            members = np.unique(members)
            bits = members.view(np.uint64)
            high, low = spanning_edges(np.bitwise_count(bits[:, None] ^ bits) <= radius)
            yield from zip(members[high].tolist(), members[low].tolist())

    def refine_masks(rows):
        mask_cache = {}
        for fingerprint, mask in rows:
            if mask not in mask_cache:
                mask_cache[mask] = build_covering_masks(radius, mask)
            yield fingerprint, mask_cache[mask]

    unique_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    pending, buckets = (
        unique_fingerprints.withColumn("masks", F.lit(build_covering_masks(radius))),
        None,
    )
    while pending is not None:
        entries = pending.selectExpr(
            "fingerprint", "explode(masks) AS mask"
        ).withColumn("bucket", F.expr("xxhash64(mask, fingerprint & mask)"))
        bounded, pending = split_hot_buckets(entries, max_bucket, ["fingerprint"])
        new_buckets = bounded.groupBy("bucket").agg(
            F.collect_list("fingerprint").alias("members")
        )
        buckets = new_buckets if buckets is None else buckets.union(new_buckets)
        if pending is not None:
            hot_entries = pending.select("fingerprint", "mask").distinct()
            pending = materialize(
                map_rows(
                    hot_entries, refine_masks, "fingerprint long, masks array<long>"
                )
            )
    candidate_buckets = buckets.select("members").filter("size(members) > 1")
    return map_rows(candidate_buckets, build_edges, "high long, low long")
