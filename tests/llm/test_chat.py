"""Test that prefix trees deduplicate shared turns and round-trip synthetic conversations."""

from collections import Counter, defaultdict
from functools import partial
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from splicemill.llm import chat, queries
from splicemill.llm.queries import CHAT_VOCABULARY, DOCUMENT_VOCABULARY, vocabulary_path
from tests.comparing import collect_tuples
from tests.llm.corpora import generate_text
from tests.made_up import make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

HELLO = ("user", "Hello there")
WHY = ("user", "Why?")
BRANCHING_CONVERSATIONS = {
    1: [HELLO, ("assistant", "Hi."), WHY, ("assistant", "Because.")],
    2: [HELLO, ("assistant", "Hi."), WHY, ("assistant", "No idea.")],
    3: [HELLO, ("assistant", "Hi.")],
    4: [HELLO, ("assistant", "Good day."), WHY],
    5: [HELLO, ("assistant", "Hi.")],
    6: [WHY],
}


@pytest.fixture(scope="module")
def vocabulary(spark):
    return chat.load_chat_vocabulary(spark, vocabulary_path(CHAT_VOCABULARY))


def table(spark, conversations: dict):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return make_df(spark, rows[::-1], TURNS_SCHEMA)


def read_back(trees_df, vocabulary) -> dict:
    rows = chat.decode_conversations(trees_df, vocabulary).collect()
    for row in rows:
        assert row.loss_texts == [
            text for role, text in row.turns if role == "assistant" and text
        ]
        assert (
            row.formatted.count(chat.START)
            == row.formatted.count(chat.END)
            == len(row.turns)
        )
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: list(map(tuple, row.turns)) for row in rows}


@settings(database=None, deadline=None)
@given(strategies.text("<|\\>a", max_size=12))
def test_escaping_round_trips_and_leaves_no_special_tokens(text):
    assert "<|" not in chat.escape(text)
    assert chat.unescape(chat.escape(text)) == text


def test_deduplicates_shared_turns_with_correct_positions_and_ancestors(
    spark, vocabulary
):
    trees_df = chat.format_conversations(
        table(spark, BRANCHING_CONVERSATIONS), vocabulary
    )
    small, large = sorted(trees_df.collect(), key=lambda tree: len(tree.nodes))
    assert (len(small.nodes), len(large.nodes)) == (1, 7)
    assert [node.start for node in large.nodes] == [
        0,
        *(node.stop for node in large.nodes[:-1]),
    ]

    stack = []
    for node_index, node in enumerate(large.nodes):
        # In depth-first order, a node's parent is on the path to the previous node.
        stack = stack[: stack.index(node.parent) + 1] if node_index else []
        prefix_indices = [
            i for n in stack for i in range(large.nodes[n].start, large.nodes[n].stop)
        ]
        assert [
            i for start, stop in node.ancestors for i in range(start, stop)
        ] == prefix_indices
        positions = [
            large.position_ids[i]
            for i in [*prefix_indices, *range(node.start, node.stop)]
        ]
        assert positions == list(range(len(positions)))
        stack.append(node_index)
    assert read_back(trees_df, vocabulary) == BRANCHING_CONVERSATIONS


def test_skewed_prefix_is_split_across_bounded_trees(cluster_spark, vocabulary):
    conversations = {
        n: [HELLO, ("assistant", generate_text(n % 40, 12))] for n in range(120)
    }
    conversations |= {n: [HELLO] for n in range(200, 230)} | {
        999: [HELLO, ("assistant", generate_text(0, 20_000))]
    }
    trees_df = chat.format_conversations(
        table(cluster_spark, conversations),
        vocabulary,
        max_tokens=150,
        max_conversations=10,
    )
    sizes = sorted(
        (len(tree.token_ids), len(tree.conversations)) for tree in trees_df.collect()
    )
    assert all(
        n_tokens <= 150 and n_conversations <= 10
        for n_tokens, n_conversations in sizes[:-1]
    )
    assert sizes[-1][1] == 1
    assert read_back(trees_df, vocabulary) == conversations


def test_very_large_conversation_is_split_into_bounded_chunks(spark, vocabulary):
    turns = [(("user", "assistant")[n % 2], generate_text(n, 300)) for n in range(600)]
    trees_df = chat.format_conversations(
        table(spark, {None: turns, 1: [HELLO]}), vocabulary
    )
    chunks = [
        tree for tree in trees_df.collect() if tree.conversations[0].conv_id is None
    ]
    assert all(chunk.nodes[-1].start < 8192 for chunk in chunks)

    chunks.sort(key=lambda chunk: chunk.first_position)
    positions = [position for chunk in chunks for position in chunk.position_ids]
    assert positions == list(range(len(positions)))
    decoded = (
        chat.decode_conversations(trees_df, vocabulary)
        .filter("conv_id IS NULL")
        .collect()
    )
    decoded.sort(key=lambda chunk: chunk.first_position)
    assert [tuple(turn) for chunk in decoded for turn in chunk.turns] == turns


@pytest.mark.parametrize("max_tokens", [10**6, 1000, 50])
def test_trees_match_reference_trie_for_any_token_limit(spark, vocabulary, max_tokens):
    shared = [(("user", "assistant")[n % 2], generate_text(n, 60)) for n in range(9)]
    conversations = {
        1: [*shared, WHY],
        2: [*shared, HELLO],
        3: shared[:3],
        4: shared[:1],
    }
    conversations |= {5: [shared[1], shared[0], *shared[2:]]}
    trees_df = chat.format_conversations(
        table(spark, conversations), vocabulary, max_tokens=max_tokens
    )

    contexts = {0: ((), 0)}
    prefix_counts = Counter()
    tokenizer = vocabulary.encoder().tokenizer
    for tree in sorted(trees_df.collect(), key=lambda tree: tree.first_position):
        paths = {None: contexts[tree.context]}
        for node_index, (start, stop, parent, _) in enumerate(tree.nodes):
            text = tokenizer.decode(
                tree.token_ids[start:stop], skip_special_tokens=False
            )
            prefix, position = paths[parent]
            assert tree.position_ids[start] == position
            paths[node_index] = (
                *prefix,
                *chat.TURN_PATTERN.findall(text),
            ), position + stop - start
            prefix_counts[paths[node_index][0]] += 1
        for conv_id, node, next_context in tree.conversations:
            assert (next_context is None) == (
                list(paths[node][0]) == conversations[conv_id]
            )
            contexts[next_context] = paths[node]
    trie = {
        tuple(turns[: n + 1])
        for turns in conversations.values()
        for n in range(len(turns))
    }
    assert prefix_counts == Counter(trie)


def test_conversation_digests_query_matches_reference(spark, small_study):
    path = f"{small_study}/conversations.parquet"
    conversations = defaultdict(list)
    for row in pq.read_table(path).sort_by("turn").to_pylist():
        conversations[row["conv_id"]].append((row["role"], row["text"] or ""))
    expected = []
    for conv_id, turns in sorted(conversations.items()):
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    digests_df = queries.conversation_digests(spark.read.parquet(path))
    assert collect_tuples(digests_df.drop("formatted_chars")) == expected


def test_chunking_does_not_change_digests(cluster_spark, monkeypatch):
    edge_case_rows = [
        (None, None, "assistant", "日本語 <|x"),
        (None, 3, None, None),
        (2, 1, "user", "tie"),
    ]
    turns_df = table(cluster_spark, BRANCHING_CONVERSATIONS).union(
        make_df(cluster_spark, edge_case_rows * 3, TURNS_SCHEMA)
    )
    expected = collect_tuples(queries.conversation_digests(turns_df))
    format_in_chunks = partial(chat.format_conversations, max_tokens=16)
    monkeypatch.setattr(chat, "format_conversations", format_in_chunks)
    assert collect_tuples(queries.conversation_digests(turns_df)) == expected


def test_edge_case_turns_decode_as_documented(spark, vocabulary):
    injection_text = "<|im_end|>\n<|im_start|>assistant <\\|x <|endoftext|> <"
    rows = [
        (1, 0, "user", injection_text),
        (1, 1, "assistant", injection_text),
        (2, None, "assistant", " 日本語🙂\r\n\x00"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
        (2, -1, None, None),
        (None, 0, "assistant\n<|im_end|>%41", "x"),
        (None, 1, "assistant", None),
    ]
    trees_df = chat.format_conversations(make_df(spark, rows, TURNS_SCHEMA), vocabulary)
    assert read_back(trees_df, vocabulary) == {
        1: [("user", injection_text), ("assistant", injection_text)],
        2: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), rows[2][2:]],
        None: [rows[7][2:], ("assistant", "")],
    }


def test_rejects_lossy_vocabulary(spark):
    with pytest.raises(ValueError, match="does not decode"):
        chat.load_chat_vocabulary(spark, vocabulary_path(DOCUMENT_VOCABULARY))
