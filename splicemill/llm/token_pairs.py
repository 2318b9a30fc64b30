"""Encode texts with two tokenizers at once, and map each of their tokens to its bytes."""

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from splicemill.llm.tokens import TOKEN_IDS_TYPE, PROBE_TEXT, TEXTS_PER_CALL, Encoder

SPACE_MARK = "▁"

# Protobuf fields appended to a SentencePiece model to stop it from adding or removing spaces.
_PRESERVE_WHITESPACE_SPEC = bytes([0x1A, 4, 0x18, 0, 0x20, 0])
_SPLIT_PROBE_TEXT = f"{PROBE_TEXT}Café, end.\n\nNew's \n1\nline.\nüber\n"
# UTF-8 continuation bytes of the letters from U+00C0 to U+00FF, and their shared lead byte.
_ACCENTED = [n for n in range(0x80, 0xC0) if chr(n + 0x40).isalpha()]
_ACCENT_LEAD = 0xC3
_ALWAYS, _AFTER_ACCENT, _AFTER_LINE_FEED = 1, 2, 3


class TokenizerPair:
    """Two tokenizers, A and B, read once and broadcast so that executors do not need the files.

    Each file is a byte-level ``.json`` from the ``tokenizers`` library or a SentencePiece ``.model``.
    """

    def __init__(self, spark: SparkSession, a_path: str, b_path: str):
        definitions = []
        for path in (a_path, b_path):
            with open(path, "rb") as file:
                definitions.append((path.endswith(".json"), file.read()))
        self._definitions = spark.sparkContext.broadcast(tuple(definitions))

    def encoder(self) -> "PairEncoder":
        """Return this process's cached encoder, which later tasks on the same worker reuse."""
        return _load_encoder(self._definitions.value)


class _ByteLevelTokenizer:
    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        # Visible Latin-1 characters represent their own bytes; other bytes map to U+0100 onward.
        remapped_bytes = [
            n for n in range(256) if not chr(n).isprintable() or n == ord(" ")
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self.spellings = [
            token.translate(byte_decoder).encode("latin-1", "ignore")
            for token in tokens
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _SentencePieceTokenizer:
    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(
            model_proto=definition + _PRESERVE_WHITESPACE_SPEC
        )
        self.spellings = list(map(self._spelling, range(self._model.get_piece_size())))

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class _PreTokenizer:
    """Splits texts into words, punctuation and whitespace to maximize cache hits.

    It splits only where a byte-level tokenizer would, and never between two bytes that are adjacent
    in any token, so encoding the pieces gives the same tokens as encoding the whole text.
    """

    def __init__(self, token_bytes: list[bytes]):
        letters = list(string.ascii_letters.encode())
        punctuation = list(string.punctuation.encode())
        visible = list(range(ord("!"), ord("~") + 1))
        whitespace = list(b" \n")
        split_rules = np.zeros((256, 256), np.uint8)
        split_rules[np.ix_(visible, whitespace)] = split_rules[
            np.ix_(letters, punctuation)
        ] = _ALWAYS
        split_rules[np.ix_(_ACCENTED, punctuation + whitespace)] = _AFTER_ACCENT
        split_rules[ord("\n"), visible] = _AFTER_LINE_FEED
        split_rules[
            *zip(*{pair for token in token_bytes for pair in zip(token, token[1:])})
        ] = 0
        self._kinds = split_rules.T.ravel()

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        byte_values = np.frombuffer(data, np.uint8, bounds[-1])
        byte_pairs = np.ndarray(
            max(bounds[-1] - bounds[0] - 1, 0), "<u2", byte_values, bounds[0], strides=1
        )
        rules = self._kinds[byte_pairs]
        (match_indices,) = rules.astype(bool).nonzero()
        rules = rules[match_indices]
        positions = bounds[0] + 1 + match_indices
        is_split = (rules != _AFTER_ACCENT) | (
            byte_values[positions - 2] == _ACCENT_LEAD
        )
        # The last line feed before a word is split from any preceding whitespace.
        split_points = [
            bounds,
            positions[is_split],
            positions[rules == _AFTER_LINE_FEED] - 1,
        ]
        split_points = np.sort(np.concatenate(split_points), kind="stable").astype(
            np.int32
        )
        words = pa.StringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), data
        )
        return pa.ListArray.from_arrays(np.searchsorted(split_points, bounds), words)


class PairEncoder(Encoder):
    """Caches both encodings of a word as one list: A's ids, then the bitwise complements of B's."""

    def __init__(self, tokenizers: list[_ByteLevelTokenizer | _SentencePieceTokenizer]):
        self._sides = tokenizers
        self.spellings = [
            pa.array(tokenizer.spellings, pa.binary()) for tokenizer in tokenizers
        ]
        pre_tokenizer = _PreTokenizer(
            [token for tokenizer in tokenizers for token in tokenizer.spellings]
        )
        # Halve the usual cache size to leave memory for the second tokenizer and the merges.
        super().__init__(None, [pre_tokenizer], cache_share=0.5)

    def encode_both(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return A's and B's token ids for each text, with a leading space added.

        Special tokens are treated as plain text. Both id lists are empty if the text is empty, or
        if either tokenizer's output does not decode back to the same bytes.
        """
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        combined = self.encode(prefixed)
        ids = combined.values.to_numpy()
        offsets = combined.offsets.to_numpy()
        encodings, is_lossless = [], True
        for token_bytes, signed_ids in zip(self.spellings, (ids, ~ids)):
            (positions,) = np.nonzero(signed_ids >= 0)
            encoding = pa.ListArray.from_arrays(
                np.searchsorted(positions, offsets), signed_ids[positions]
            )
            decoded = pa.ListArray.from_arrays(
                encoding.offsets, token_bytes.take(encoding.values)
            )
            matches_input = pc.equal(
                pc.binary_join(decoded, b""), prefixed.cast(pa.binary())
            )
            encodings, is_lossless = [*encodings, encoding], pc.and_(
                is_lossless, matches_input
            )
        if is_lossless.false_count:
            return [
                pc.if_else(is_lossless, encoding, pa.scalar([], TOKEN_IDS_TYPE))
                for encoding in encodings
            ]
        return encodings

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts.slice(start, TEXTS_PER_CALL).to_pylist()
            a_ids, b_ids = (
                pa.array(tokenizer.encode(batch), TOKEN_IDS_TYPE)
                for tokenizer in self._sides
            )
            b_ids = pa.ListArray.from_arrays(
                b_ids.offsets, pc.bit_wise_not(b_ids.values)
            )
            interleaved = pa.concat_arrays([a_ids, b_ids]).take(
                np.arange(2 * len(a_ids)).reshape(2, -1).T.ravel()
            )
            chunks.append(
                pa.ListArray.from_arrays(interleaved.offsets[::2], interleaved.values)
            )
        return pa.concat_arrays(chunks)

    def _keeps_ids(self, pre_tokenizer: _PreTokenizer) -> bool:
        def encode_grouped_by_tokenizer(texts: pa.Array) -> list[int]:
            return sorted(
                self._encode_each(texts).flatten().to_pylist(),
                key=lambda token_id: token_id < 0,
            )

        probe = pa.array([_SPLIT_PROBE_TEXT])
        return encode_grouped_by_tokenizer(
            pre_tokenizer(probe).flatten()
        ) == encode_grouped_by_tokenizer(probe)


@lru_cache(maxsize=1)
def _load_encoder(definitions: tuple[tuple[bool, bytes], ...]) -> PairEncoder:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PairEncoder(
        [
            (_ByteLevelTokenizer if is_json else _SentencePieceTokenizer)(definition)
            for is_json, definition in definitions
        ]
    )
