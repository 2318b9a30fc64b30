"""Test token alignment against a byte-level reference built from the raw tokenizer output."""

import random
from base64 import b64decode
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from splicemill.llm import queries
from splicemill.llm.alignment import align_tokens, count_token_links, score_links
from splicemill.llm.queries import ALIGNED_VOCABULARIES, vocabulary_path
from splicemill.llm.token_pairs import TokenizerPair
from tests.comparing import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

VOCABULARY_PATHS = [vocabulary_path(name) for name in ALIGNED_VOCABULARIES]
# Synthetic texts containing special-token strings and the SentencePiece whitespace marker.
EDGE_CASE_TEXTS = [
    " ",
    "a ",
    "a  ",
    " a",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "a▁b",
    "it 's\r\n",
]


@cache
def tools() -> tuple:
    a_tokenizer = Tokenizer.from_file(VOCABULARY_PATHS[0])
    a_tokenizer.encode_special_tokens = True
    with open(VOCABULARY_PATHS[0].replace(".json", ".tiktoken"), "rb") as ranks_file:
        a_bytes = {
            int(rank): b64decode(token) for token, rank in map(bytes.split, ranks_file)
        }
    return a_tokenizer, a_bytes, SentencePieceProcessor(model_file=VOCABULARY_PATHS[1])


def by_hand(text: str | None) -> dict:
    a_tokenizer, a_bytes, b_tokenizer = tools()

    def get_b_bytes(token_id: int) -> bytes:
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    ids = (
        [
            a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
            b_tokenizer.encode(text),
        ]
        if text
        else [[], []]
    )
    token_bytes = [list(map(a_bytes.get, ids[0])), list(map(get_b_bytes, ids[1]))]
    if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        ids = token_bytes = [[], []]
    byte_to_token = [
        [n for n, token in enumerate(side) for _ in token] for side in token_bytes
    ]
    ends = [
        {end: n for n, end in enumerate(accumulate(map(len, side)), 1)}
        for side in token_bytes
    ]
    groups = [
        (ends[0][end], ends[1][end], end)
        for end in sorted(ends[0].keys() & ends[1].keys())
    ]
    grouped_ids = ";".join(
        "|".join(
            ",".join(map(str, ids[side][start[side] : stop[side]])) for side in (0, 1)
        )
        for start, stop in pairwise([(0, 0), *groups])
    )
    return {
        "n_a": len(ids[0]),
        "n_b": len(ids[1]),
        "a_ids": ids[0],
        "b_ids": ids[1],
        "overlaps": sorted(set(zip(*byte_to_token))),
        "groups": groups,
        "links": [ids[0][i - 1] * 2**32 + ids[1][j - 1] for i, j, _ in groups],
        "grouped_ids": grouped_ids,
        "groups_sha256": grouped_ids and sha256(grouped_ids.encode()).hexdigest(),
    }


def reference_scores(links_per_doc: list[list[int]]) -> list[tuple]:
    counts = Counter(link for links in links_per_doc for link in links)
    max_counts = Counter()
    for link, count in counts.items():
        max_counts[link % 2**32] = max(max_counts[link % 2**32], count)
    return [
        (
            len(links),
            sum(counts[n] == max_counts[n % 2**32] for n in links),
            sum(map(counts.get, links)),
        )
        for links in links_per_doc
    ]


@pytest.fixture(scope="module")
def tokenizers(spark) -> TokenizerPair:
    return TokenizerPair(spark, *VOCABULARY_PATHS)


def test_all_outputs_match_reference_on_edge_cases(spark, tokenizers):
    rng = random.Random(1)
    fragments = [*"  \n\n\t\r\xa0a1.,é×日🙂'", "the", "'s"]
    random_texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)]
    rows = EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS + random_texts, 100))
    actual = align_tokens(documents(spark, rows), tokenizers).collect()
    expected = [{"doc_id": doc_id} | by_hand(text) for doc_id, text, *_ in rows]

    def sort_key(row: dict) -> tuple:
        return str(row["doc_id"]), row["a_ids"]

    assert sorted((row.asDict() for row in actual), key=sort_key) == sorted(
        expected, key=sort_key
    )
    assert by_hand("a▁b")["n_a"] == 0 < by_hand(" ")["n_a"]


def test_handles_swapped_tokenizers_and_batches_without_tokens(spark):
    docs = documents(spark, [(1, None), (2, generate_text(2, 50)), (3, "▁")])
    aligned_df = align_tokens(
        docs, TokenizerPair(spark, *VOCABULARY_PATHS[::-1]), ["overlaps"]
    )
    swapped = [pair[::-1] for pair in by_hand(generate_text(2, 50))["overlaps"]]
    assert collect_tuples(aligned_df) == [(1, []), (2, swapped), (3, [])]


def test_aligns_multi_megabyte_text_without_truncation(spark, tokenizers):
    chunk = f"{generate_text(1, 1000)}."
    docs = documents(
        spark, [(1, chunk), (2, " ".join([chunk] * 700)), (3, chunk)]
    ).coalesce(1)
    chunk_groups = by_hand(chunk)["grouped_ids"]
    actual = collect_tuples(align_tokens(docs, tokenizers, ["grouped_ids"]))
    assert actual == [
        (1, chunk_groups),
        (2, ";".join([chunk_groups] * 700)),
        (3, chunk_groups),
    ]


def test_tied_links_are_all_best_and_duplicate_rows_count_twice(cluster_spark):
    link_1_7 = 2**32 + 7
    link_2_7 = 2 * 2**32 + 7
    link_3_7 = 3 * 2**32 + 7
    link_1_8 = 2**32 + 8
    rows = [
        (1, [link_1_7, link_2_7]),
        (1, [link_1_7, link_2_7]),
        (None, [link_3_7, link_1_8]),
        (2, []),
    ]
    aligned_df = cluster_spark.createDataFrame(rows, "doc_id long, links array<long>")
    assert collect_tuples(
        count_token_links(aligned_df), "a_id", "b_id", "count", "is_best"
    ) == [
        (1, 7, 2, True),
        (1, 8, 1, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
    ]
    scores = collect_tuples(score_links(aligned_df).drop("links"))
    assert scores == [(1, 2, 2, 4), (1, 2, 2, 4), (2, 0, 0, 0), (None, 2, 1, 2)]


def test_token_alignments_query_matches_reference(spark, small_study):
    table = pq.read_table(f"{small_study}/documents.parquet").sort_by("doc_id")
    alignments = list(map(by_hand, table["text"].to_pylist()))
    scores = reference_scores([row["links"] for row in alignments])
    expected = [
        (
            doc_id,
            row["n_a"],
            row["n_b"],
            len(row["groups"]),
            *score,
            row["groups_sha256"],
        )
        for doc_id, row, score in zip(table["doc_id"].to_pylist(), alignments, scores)
    ]
    assert collect_tuples(queries.token_alignments(spark, small_study)) == expected
