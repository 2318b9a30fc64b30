"""Tests that SimHash covering masks find every near-duplicate pair, even in skewed buckets."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from splicemill.llm import simhash
from splicemill.plans.components import find_connected_components
from splicemill.storage.parquet import materialize
from tests.comparing import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.made_up import make_df


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(63) if bits[bit]) - (bits[63] << 63)


def reference_groups(fingerprints: set[int]) -> list[set[int]]:
    groups = []
    for value in fingerprints:
        matching_groups = [
            g
            for g in groups
            if any(((value ^ other) % 2**64).bit_count() <= 3 for other in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    return groups


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_hamming_radius_at_every_depth(radius):
    matched_mask = 0
    while (
        len(free_bits := [bit for bit in range(64) if not matched_mask >> bit & 1])
        > radius
    ):
        masks = simhash.build_covering_masks(radius, matched_mask)
        for flipped_bits in combinations(free_bits, radius):
            diff_mask = sum(1 << bit for bit in flipped_bits)
            assert any(not mask & diff_mask for mask in masks)
        assert all(
            mask != matched_mask and mask & matched_mask == matched_mask
            for mask in masks
        )
        matched_mask = masks[-1]


def test_groups_match_brute_force_on_edge_case_rows_and_near_duplicates(spark):
    words = generate_text(99, 400).split()
    rows = EDGE_CASE_ROWS + [
        (100 + n, " ".join(words[n : 390 + n % 10])) for n in range(30)
    ]
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    expected = []
    for group in reference_groups({value for _, value in fingerprints}):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    actual = collect_tuples(simhash.simhash_groups(documents(spark, rows)))
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert len({value for _, value, min_doc_id in actual if min_doc_id == 100}) > 3


def test_splitting_skewed_buckets_preserves_connected_components(cluster_spark):
    rng = random.Random(1)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(6)))
        for centre in (0, -0x1234_5678_9ABC_DEF0)
        for _ in range(150)
    }
    fingerprints_df = make_df(
        cluster_spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual = collect_tuples(
        find_connected_components(
            simhash.link_fingerprints(fingerprints_df, radius=3, max_bucket=8)
        )
    )
    assert actual == sorted(
        (v, min(g)) for g in reference_groups(fingerprints) for v in g if v != min(g)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    rows = [
        (None, text),
        (5, text.replace(" ", "\n")),
        (3, text),
        (3, text),
        (3, "other"),
        (8, None),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, [*rows, (9, " ")]))
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (3, text),
        (3, "other"),
        (8, None),
    ]


def test_deduplication_shuffles_texts_and_keys_once_each(cluster_spark):
    docs = materialize(
        documents(cluster_spark, [(n, generate_text(n, 20)) for n in range(6)])
    )
    plan = (
        simhash.drop_near_duplicates(docs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2
