"""Tests that sequence packing preserves tokens, respects capacity and is optimal on small inputs."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from splicemill.llm import packing
from splicemill.llm.bin_completion import best_fit_decreasing, pack_by_bin_completion
from tests.comparing import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.made_up import make_df

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in states
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


def assert_valid_packing(
    bins: list[list[int]], lengths: list[int], capacity: int
) -> None:
    assert Counter(length for bin_items in bins for length in bin_items) == Counter(
        lengths
    )
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, n_improved = random.Random(1), 0
    for _ in range(300):
        low, high = rng.choice([(1, 30), (6, 15), (4, 18)])
        lengths = [rng.randint(low, high) for _ in range(rng.randrange(10))]
        bins = pack_by_bin_completion(lengths, 30, max_steps=10**6)
        assert_valid_packing(bins, lengths, 30)
        assert len(bins) == optimal_bin_count(lengths, 30)
        n_improved += len(bins) < len(best_fit_decreasing(lengths, 30))
    assert n_improved >= 5


@pytest.mark.parametrize("max_steps", [0, 7, 5000])
def test_packing_is_valid_when_step_budget_is_exhausted(max_steps):
    lengths = random.Random(2).choices(range(200, 900), k=600)
    bins = pack_by_bin_completion(lengths, 2048, max_steps)
    assert_valid_packing(bins, lengths, 2048)
    assert len(bins) <= len(best_fit_decreasing(lengths, 2048))


def test_packed_sequences_round_trip_edge_case_rows(odd_docs, vocabulary, encode):
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(odd_docs, vocabulary, 256, end_id=0), 256, 100
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    expected = [
        (doc_id, start // 256, start, ids[start : start + 256])
        for doc_id, ids in ((row[0], [*encode(row[1]), 0]) for row in EDGE_CASE_ROWS)
        for start in range(0, len(ids), 256)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert max(map(len, sequences.values())) == 256
    assert sum(map(len, sequences.values())) == sum(len(piece[3]) for piece in expected)


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning(
    spark, cluster_spark
):
    rng = random.Random(3)
    rows = [
        (n, 0, min(2048, math.ceil(rng.lognormvariate(6.2, 0.9)))) for n in range(4000)
    ]
    rows += [(7, 0, 300)] * 2000
    single_partition_rows, multi_partition_rows = (
        collect_tuples(
            packing.pack_pieces(
                make_df(session, rows, PIECES_SCHEMA).repartition(n_partitions),
                2048,
                2000,
            )
        )
        for session, n_partitions in [(spark, 1), (cluster_spark, 5)]
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        len({row[3] for row in single_partition_rows})
        <= sum(row[2] for row in rows) / 2048 + 3
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(make_df(spark, [(1, 0, length)], PIECES_SCHEMA), 10)
