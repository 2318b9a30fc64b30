"""Tokenize text on executors using the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TEXT_BYTES_PER_SLICE = 4 * 2**20
MAX_CACHE_BYTES = 48 * 2**20
TEXTS_PER_CALL = 512

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Varied words and every ASCII whitespace character, to check that splitting preserves token ids.
PROBE_TEXT = " The quick\tfox's\n\nof the 12,\r3\x0b(Über)\x0će  日本 . "


class BroadcastTokenizer:
    """A tokenizer loaded once and broadcast, so executors do not need access to its file.

    ``control_tokens`` missing from the vocabulary are appended with new ids. Any truncation or
    padding configured in the file is disabled.
    """

    def __init__(
        self, spark: SparkSession, path: str, control_tokens: Sequence[str] = ()
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(control_tokens))
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())

    def encoder(self) -> "Encoder":
        """Return this process's cached encoder, which is reused across tasks on the same worker."""
        return _load_encoder(self._definition.value)


class Encoder:
    """Encode text to the same ids as the wrapped tokenizer, without adding special tokens.

    For most tokenizers, a text's ids are the concatenation of its words' ids. In that case each
    word is encoded once and cached, which avoids nearly all tokenizer calls.
    """

    def __init__(
        self,
        tokenizer: Tokenizer | None,
        splitters: Sequence[Callable] = (),
        cache_share: float = 1,
    ):
        self.tokenizer = tokenizer
        self._cache_share = cache_share
        splitters = splitters or [pc.ascii_split_whitespace, _split_at_spaces]
        self._split = next(filter(self._keeps_ids, splitters), None)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text. Texts must not be null."""
        if self._split is None:
            return self._encode_each(texts)
        words = self._split(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(words.offsets), token_ids.values
        )

    def _keeps_ids(self, split: Callable[[pa.Array], pa.ListArray]) -> bool:
        probe = pa.array([PROBE_TEXT])
        ids_per_word = self._encode_each(split(probe).flatten())
        return ids_per_word.flatten() == self._encode_each(probe).flatten()

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for offset in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts.slice(offset, TEXTS_PER_CALL).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        while (
            self._words.nbytes + self._word_ids.nbytes
            > self._cache_share * MAX_CACHE_BYTES
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        # Build the hash table on the small side (requested words) and probe it with the cache.
        request_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = self._encode_each(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return self._word_ids.take(cache_indices)


def encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: BroadcastTokenizer, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Tokenize each ``text`` and append ``end_id``, in slices of a few megabytes.

    Yields each slice of rows, its token ids as a flat array, and the row offsets into that array.
    """
    encoder = tokenizer.encoder()
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            // TEXT_BYTES_PER_SLICE
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            rows = batch.slice(start, stop - start)
            encoded = encoder.encode(rows["text"])
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            yield rows, token_ids, offsets + np.arange(len(offsets))
        # The cache is copied as it grows, and Arrow would otherwise retain the old copies' memory.
        pa.default_memory_pool().release_unused()


def _split_at_spaces(texts: pa.StringArray) -> pa.ListArray:
    """Split before each space that follows a visible ASCII character, without copying the data."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    text_bytes = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_boundary = (
        (text_bytes[1:] == ord(" "))
        & (text_bytes[:-1] > ord(" "))
        & (text_bytes[:-1] <= ord("~"))
    )
    word_offsets = np.sort(
        np.concatenate([offsets, offsets[0] + 1 + np.flatnonzero(is_boundary)])
    )
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets.astype(np.int32)), data_buffer
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, offsets), words)


@lru_cache(maxsize=2)
def _load_encoder(definition: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))
