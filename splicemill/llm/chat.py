"""Format conversations as prefix trees, in which shared leading turns are stored once.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Sorting conversations by their
turns lists the leaves of the prefix tree in depth-first order, so trees are built in one pass over
sorted range partitions. A very common prefix is spread over many partitions and trees, like any
other range of the sort order.

The tree is also split by depth. A *part* of a conversation holds the turns that start within one
window of token positions, and its *context* is a running hash of all preceding turns. Parts with
the same context share a parent node and are merged by prefix in the same way. Most conversations
have a single part.
"""

import re
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from splicemill.llm.prefix_sums import with_prefix_sums
from splicemill.llm.rows import to_valid_text
from splicemill.llm.tokens import PROBE_TEXT, Encoder, BroadcastTokenizer
from splicemill.plans.salting import join_lookup
from splicemill.plans.tasks import to_column_batches, map_batches, iter_tuples
from splicemill.plans.windows import position_block_expr, with_running_aggregates
from splicemill.storage.parquet import materialize, materialize_with_count

START, END = "<|im_start|>", "<|im_end|>"
TURN_PATTERN = re.compile(
    f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL
)

CONTEXT_HASH_TYPE = "decimal(38, 0)"
TREES_SCHEMA = (
    "token_ids array<int>, position_ids array<long>, loss_mask array<boolean>,"
    " nodes array<struct<start: int, stop: int, parent: int,"
    " ancestors: array<struct<start: int, stop: int>>>>,"
    f" conversations array<struct<conv_id: long, node: int, next_context: {CONTEXT_HASH_TYPE}>>,"
    f" first_position long, context {CONTEXT_HASH_TYPE}"
)
CONVERSATIONS_SCHEMA = (
    "conv_id long, formatted string, turns array<struct<role: string, text: string>>,"
    " loss_texts array<string>, first_position long"
)
ROWS_PER_BATCH = 64
CONVERSATIONS_PER_SLICE = 1024
MARKER_BYTES = len(f"{START}\n{END}\n")


def escape(text: str) -> str:
    """Escape special tokens by inserting an extra backslash between every ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def load_chat_vocabulary(spark: SparkSession, path: str) -> BroadcastTokenizer:
    """Load a tokenizer with ids for the turn markers, and validate that it round-trips text."""
    vocabulary = BroadcastTokenizer(spark, path, [START, END])
    tokenizer = vocabulary.encoder().tokenizer
    if (
        tokenizer.decode(tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids)
        != PROBE_TEXT
    ):
        raise ValueError(f"{path} does not decode to the text that it encoded")
    return vocabulary


def format_conversations(
    turns: DataFrame,
    vocabulary: BroadcastTokenizer,
    trained_role: str = "assistant",
    max_tokens: int = 8192,
    max_conversations: int = 1024,
) -> DataFrame:
    """Merge rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversation prefix trees.

    Each output row is one training example:

    - ``token_ids``: the tokens of each distinct turn, once, in depth-first order;
    - ``position_ids``: each token's position within the conversations it belongs to;
    - ``loss_mask``: true for the text tokens of ``trained_role``;
    - ``nodes``: each turn's ``start`` and ``stop``, its ``parent`` node, and the intervals of its
      ``ancestors``. A token may attend to those intervals, and causally within its own turn;
    - ``conversations``: each ``conv_id`` with its last ``node`` in this row and, if it continues
      from that node in another row, that row's context as ``next_context``;
    - ``first_position`` and ``context``: the count and hash of the tokens preceding the row's
      turns, which those turns may also attend to. Both are 0 at the start of a conversation.

    A row holds the turns that start within one window of ``max_tokens`` positions. It is flushed at
    ``max_conversations``, or when a new branch would make it exceed both ``max_tokens`` and twice
    the length of the shared prefix that the next row would repeat. Long conversations therefore
    share prefixes just as short ones do.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form a single
    conversation. Null turns sort last, ties are broken by role and text, and duplicate rows become
    repeated turns. A conversation may have any length, but each turn must fit in a single task.
    Other columns are ignored, and empty input produces empty output.
    """

    def build_trees(batches):
        tree = None
        for part, encoded_turns in _encode_turns(
            batches, vocabulary.encoder(), trained_role
        ):
            origin = part["first_position"], part["context"]
            n_shared = (
                tree.shared_turns(encoded_turns)
                if tree and tree.origin == origin
                else 0
            )
            turn_lengths = [len(turn.ids) for turn in encoded_turns]
            prefix_len = sum(turn_lengths[:n_shared])
            suffix_len = sum(turn_lengths[n_shared:])
            if (
                not n_shared
                or len(tree.leaves) >= max_conversations
                or (
                    suffix_len
                    and tree.n_tokens + suffix_len
                    > max(max_tokens, prefix_len + suffix_len, 2 * prefix_len)
                )
            ):
                if tree:
                    yield tree.row()
                tree, n_shared = _PrefixTree(*origin), 0
            tree.add(part["conv_id"], encoded_turns, n_shared, part["next_context"])
        if tree:
            yield tree.row()

    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"))
    turns = turns.select(
        join_key.alias("key"),
        "turn",
        to_valid_text("role").alias("role"),
        to_valid_text().alias("text"),
    )
    # A token is at least one byte, so only conversations over max_tokens bytes can have more parts.
    max_escaped_bytes = (
        "3L * octet_length(role) + octet_length(replace(text, '|', '||'))"
    )
    long_keys, n_long = materialize_with_count(
        turns.groupBy("key.conv_id")
        .agg(F.expr(f"sum({max_escaped_bytes} + {MARKER_BYTES}) AS size"))
        .filter(f"size > {max_tokens}")
        .select(join_key.alias("key"))
    )
    salt_cols = ["turn", "text"]
    short_conv_turns = (
        join_lookup(turns, long_keys, ["key"], salt_cols, "left_anti")
        if n_long
        else turns
    )
    parts = short_conv_turns.groupBy("key.conv_id").agg(
        _collect_sorted_turns().alias("turns")
    )
    parts = parts.selectExpr(
        "*", "0L AS first_position", "0 AS context", "NULL AS next_context"
    )
    if n_long:
        long_conv_turns = join_lookup(turns, long_keys, ["key"], salt_cols, "left_semi")
        parts = parts.union(
            _group_turns_into_parts(
                _assign_turn_positions(long_conv_turns, vocabulary, trained_role),
                max_tokens,
            )
        )

    sort_cols = "context", "path", "conv_id"
    context_cols = (
        F.col(name).cast(CONTEXT_HASH_TYPE).alias(name)
        for name in ("context", "next_context")
    )
    sorted_parts = (
        parts.withColumn(
            "path", F.expr("transform(turns, it -> xxhash64(it.role, it.text))")
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            F.struct("conv_id", "first_position", *context_cols),
            "turns.role",
            "turns.text",
        )
        .toDF("part", "roles", "texts")
    )
    return map_batches(
        sorted_parts,
        lambda batches: to_column_batches(build_trees(batches), ROWS_PER_BATCH),
        TREES_SCHEMA,
    )


def decode_conversations(trees: DataFrame, vocabulary: BroadcastTokenizer) -> DataFrame:
    """Reconstruct each conversation by decoding the tokens that its last token attends to.

    Returns ``conv_id``, the ``formatted`` text, the original ``turns``, and ``loss_texts``, the
    unescaped spans where the loss mask is true. A multi-part conversation produces one row per
    part, to be ordered by ``first_position``, which is null for a single-part conversation.
    """

    def decode_batches(batches):
        tokenizer = vocabulary.encoder().tokenizer
        for batch in batches:
            for token_ids, loss_mask, nodes, conversations, first_position in zip(
                *batch.columns
            ):
                decode_cache = {}
                for conversation in conversations.as_py():
                    if (node_index := conversation["node"]) not in decode_cache:
                        node = nodes[node_index].as_py()
                        ids, mask = (
                            _gather_attended_values(values, node)
                            for values in (token_ids, loss_mask)
                        )
                        decode_cache = {
                            node_index: _decode_conversation(tokenizer, ids, mask)
                        }
                    is_single_part = (
                        first_position.as_py() == 0
                        and conversation["next_context"] is None
                    )
                    position = None if is_single_part else first_position.as_py()
                    yield conversation["conv_id"], *decode_cache[node_index], position

    projected = trees.select(
        "token_ids", "loss_mask", "nodes", "conversations", "first_position"
    )
    return map_batches(
        projected,
        lambda batches: to_column_batches(decode_batches(batches), ROWS_PER_BATCH),
        CONVERSATIONS_SCHEMA,
    )


def _collect_sorted_turns() -> Column:
    return F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )


def _assign_turn_positions(
    turns: DataFrame, vocabulary: BroadcastTokenizer, trained_role: str
) -> DataFrame:
    """Add each turn's start ``position`` in its conversation, tokenizing before any shuffle."""

    def count_tokens(batches):
        for metadata, (turn,) in _encode_turns(
            batches, vocabulary.encoder(), trained_role
        ):
            yield metadata["key"], metadata["turn"], *turn.said, len(turn.ids)

    token_counts = map_batches(
        turns.selectExpr("struct(key, turn)", "array(role)", "array(text)"),
        lambda batches: to_column_batches(
            count_tokens(batches), CONVERSATIONS_PER_SLICE
        ),
        f"key struct<conv_id: long>, turn {turns.schema['turn'].dataType.simpleString()},"
        " role string, text string, n_tokens long",
    )
    # A unique id lets heavily duplicated rows spread across range partitions, avoiding skew.
    indexed_turns = materialize(
        token_counts.selectExpr(
            "*", "isnull(turn) AS late", "monotonically_increasing_id() AS serial"
        )
    )
    sort_cols = ["key", "late", "turn", "role", "text", "serial"]
    prefix_sums = materialize(
        with_prefix_sums(indexed_turns, sort_cols, earlier="n_tokens")
    )
    start_offsets = materialize(
        prefix_sums.groupBy("key").agg(F.min("earlier").alias("origin"))
    )
    return join_lookup(prefix_sums, start_offsets, ["key"], ["earlier"]).selectExpr(
        *turns.columns, "earlier - origin AS position"
    )


def _group_turns_into_parts(positioned_turns: DataFrame, max_tokens: int) -> DataFrame:
    """Group turns into parts and compute each part's context.

    A part's hash includes its index, so a running sum of hashes is an order-sensitive context.
    """
    parts = (
        positioned_turns.groupBy("key", F.expr(f"position div {max_tokens} AS part"))
        .agg(
            _collect_sorted_turns().alias("turns"),
            F.min("position").alias("first_position"),
        )
        .withColumn(
            "own",
            F.xxhash64("part", "turns.role", "turns.text").cast(CONTEXT_HASH_TYPE),
        )
    )
    aggregates = {"before": {"context": "sum(own)"}, "overall": {"last": "max(part)"}}
    return with_running_aggregates(
        parts, ["key"], ["part"], position_block_expr("part"), **aggregates
    ).selectExpr(
        "key.conv_id",
        "turns",
        "first_position",
        "context",
        "IF(part < last, context + own, NULL)",
    )


class _EncodedTurn(NamedTuple):
    said: tuple[str, str]
    ids: np.ndarray
    loss_mask: np.ndarray


class _PrefixTree:
    """A prefix tree of the parts that share a context, which must be added in depth-first order."""

    def __init__(self, first_position: int, context: Decimal) -> None:
        self.origin = first_position, context
        self.n_tokens, self.leaves = 0, []
        self._nodes, self._tokens = [], []
        self._path: list[tuple[_EncodedTurn, int]] = []

    def shared_turns(self, turns: list[_EncodedTurn]) -> int:
        """Count the leading turns that a conversation shares with the previously added one."""
        matches = (
            previous.said == current.said
            for (previous, _), current in zip(self._path, turns)
        )
        return sum(takewhile(bool, matches))

    def add(
        self,
        conv_id: int | None,
        turns: list[_EncodedTurn],
        n_shared: int,
        next_context: Decimal | None,
    ) -> None:
        del self._path[n_shared:]
        for turn in turns[n_shared:]:
            parent = self._path[-1][1] if self._path else None
            ancestors = [] if parent is None else self._intervals_through(parent)
            position = self.origin[0] + sum(stop - start for start, stop in ancestors)
            positions = np.arange(position, position + len(turn.ids), dtype=np.int64)
            self._path.append((turn, len(self._nodes)))
            self._nodes.append(
                (self.n_tokens, self.n_tokens + len(turn.ids), parent, ancestors)
            )
            self._tokens.append((turn.ids, positions, turn.loss_mask))
            self.n_tokens += len(turn.ids)
        self.leaves.append((conv_id, self._path[-1][1], next_context))

    def row(self) -> tuple:
        token_arrays = map(np.concatenate, zip(*self._tokens))
        return *token_arrays, self._nodes, self.leaves, *self.origin

    def _intervals_through(self, node_index: int) -> list[tuple[int, int]]:
        start, stop, _, ancestors = self._nodes[node_index]
        if ancestors and ancestors[-1][1] == start:
            return [*ancestors[:-1], (ancestors[-1][0], stop)]
        return [*ancestors, (start, stop)]


def _encode_turns(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, trained_role: str
) -> Iterator[tuple[dict, list[_EncodedTurn]]]:
    """Encode texts separately from their markers, so that no token spans a loss mask boundary."""

    @lru_cache
    def encode_marker(text: str) -> np.ndarray:
        return np.array(
            encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def build_turn(role: str, text: str, body_ids: pa.ListScalar) -> _EncodedTurn:
        segments = (
            encode_marker(f"{START}{quote(role)}\n"),
            body_ids.values.to_numpy(),
            encode_marker(f"{END}\n"),
        )
        mask = np.repeat(
            [False, role == trained_role, False], [len(segment) for segment in segments]
        )
        return _EncodedTurn((role, text), np.concatenate(segments), mask)

    for metadata, roles, texts in to_column_batches(
        iter_tuples(batches), CONVERSATIONS_PER_SLICE
    ):
        encoded_texts = iter(
            encoder.encode(
                pa.array([escape(text) for row_texts in texts for text in row_texts])
            )
        )
        for row_metadata, row_roles, row_texts in zip(metadata, roles, texts):
            yield row_metadata, list(
                map(build_turn, row_roles, row_texts, encoded_texts)
            )


def _gather_attended_values(values: pa.ListScalar, node: dict) -> np.ndarray:
    intervals = [*node["ancestors"], node]
    return np.concatenate(
        [values.values[interval["start"] : interval["stop"]] for interval in intervals]
    )


def _decode_conversation(
    tokenizer: Tokenizer, token_ids: np.ndarray, loss_mask: np.ndarray
) -> tuple:
    # A conversation starts with a marker, so the loss mask is true for the odd-indexed spans.
    spans = np.split(token_ids, np.flatnonzero(np.diff(loss_mask)) + 1)
    texts = [
        tokenizer.decode(span.tolist(), skip_special_tokens=False) for span in spans
    ]
    formatted = "".join(texts)
    turns = [
        (unquote(role), unescape(text))
        for role, text in TURN_PATTERN.findall(formatted)
    ]
    return formatted, turns, [unescape(text) for text in texts[1::2]]
