"""Split texts into segments and find the maximal repeats among the segments of one bucket.

A text is a sequence of *symbols*, either bytes or words. A *window* is a substring of the minimum
repeat length. Its *anchor* (minimizer) is a position determined only by the window's content, and
a *segment* is a run of consecutive windows that share an anchor. Equal windows therefore have the
same anchor offset and the same symbols at the anchor, which form their *bucket* key. The LCP
(longest common prefix) interval scan is from Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix
trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, compress, count, pairwise
from operator import ne
from typing import NamedTuple

import numpy as np

WINDOWS_PER_SLICE = 2**18
# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(2**32 - 1)
BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
WORDS_PER_RANK = 3


class Segment(NamedTuple):
    """A symbol sequence with its anchor at offset ``lead``, seen ``copies`` times in the corpus.

    ``owner`` identifies the document that contains it, and is None if several do.
    """

    data: Sequence
    lead: int
    copies: int
    owner: int | None = None


class LcpInterval(NamedTuple):
    """A range ``[first, stop)`` of a sorted array whose entries share a ``length``-symbol prefix."""

    length: int
    first: int
    stop: int


class ByteAlphabet:
    """Treats texts as sequences of bytes."""

    @staticmethod
    def cut(
        text: bytes, window_size: int, choices: int
    ) -> Iterator[tuple[int, int, int, bytes]]:
        """Yield each segment's start byte, exclusive stop byte, anchor offset and anchor content."""
        anchor_size = window_size - choices + 1
        for start, anchor, stop in split_into_segments(text, window_size, choices):
            yield start, stop, anchor - start, text[anchor : anchor + anchor_size]

    @staticmethod
    def symbols(segment: bytes) -> Sequence:
        return segment

    @staticmethod
    def byte_range(segment: bytes, start: int, stop: int) -> tuple[int, int]:
        """Convert a range of symbols in a segment to byte offsets."""
        return start, stop


class WordAlphabet:
    """Treats texts as sequences of words, ignoring differences in ASCII whitespace."""

    @staticmethod
    def cut(
        text: bytes, window_size: int, choices: int
    ) -> Iterator[tuple[int, int, int, bytes]]:
        byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
        word_bounds = np.flatnonzero(
            np.diff((byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13)))
        )
        starts = word_bounds[::2]
        stops = word_bounds[1::2]
        if len(starts) < window_size:
            return
        anchor_size = window_size - choices + 1
        word_prefixes = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)[starts]
        word_prefixes &= BYTE_PREFIX_MASKS[np.minimum(stops - starts, 8)]
        hashes = np.zeros(len(starts) - anchor_size + 1, np.uint64)
        for offset in range(min(WORDS_PER_RANK, anchor_size)):
            hashes = (
                hashes ^ word_prefixes[offset : offset + len(hashes)]
            ) * HASH_MULTIPLIER
        first_windows, anchors, last_windows = _find_minimizer_runs(hashes, choices)
        bounds = (
            starts[first_windows],
            stops[last_windows + window_size - 1],
            anchors - first_windows,
        )
        bounds += starts[anchors], stops[anchors + anchor_size - 1]
        for start, stop, anchor_offset, anchor_start, anchor_stop in zip(
            *(positions.tolist() for positions in bounds)
        ):
            yield start, stop, anchor_offset, b" ".join(
                text[anchor_start:anchor_stop].split()
            )

    @staticmethod
    def symbols(segment: bytes) -> Sequence:
        return segment.split()

    @staticmethod
    def byte_range(segment: bytes, start: int, stop: int) -> tuple[int, int]:
        start_suffix, stop_suffix = (
            b"".join(segment.split(None, n)[n:]) for n in (start, stop)
        )
        prefix = segment[: len(segment) - len(stop_suffix)].rstrip()
        return len(segment) - len(start_suffix), len(prefix)


Alphabet = type[ByteAlphabet] | type[WordAlphabet]


def split_into_segments(
    text: bytes, window_size: int, choices: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, anchor and stop byte offsets of each segment.

    Of a window's first ``choices`` positions, the anchor is the one with the lowest n-gram hash.
    """
    unused_bits = np.uint64(64 - 8 * min(8, window_size - choices + 1))
    for base in range(0, len(text) - window_size + 1, WINDOWS_PER_SLICE):
        chunk = text[base : base + WINDOWS_PER_SLICE + window_size - 1]
        ngrams = np.ndarray(
            len(chunk) - window_size + choices, "<u8", chunk + bytes(8), strides=1
        )
        runs = _find_minimizer_runs((ngrams << unused_bits) * HASH_MULTIPLIER, choices)
        for first, anchor, last in zip(*(positions.tolist() for positions in runs)):
            yield base + first, base + anchor, base + last + window_size


def _find_minimizer_runs(
    hashes: np.ndarray, choices: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, anchor and last window of each run that shares a minimizer."""
    minimizers = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < choices:
        step = min(width, choices - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    is_boundary = np.ones(len(minimizers) + 1, bool)
    np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
    (run_bounds,) = is_boundary.nonzero()
    return (
        run_bounds[:-1],
        (minimizers[run_bounds[:-1]] & POSITION_MASK).view(np.int64),
        run_bounds[1:] - 1,
    )


def find_maximal_repeats(
    segments: list[Segment], window_size: int
) -> Iterator[tuple[list[tuple[int, int]], list[LcpInterval]]]:
    """Yield slices of the bucket's suffix array with their maximal repeats, innermost first.

    A slice is a list of (segment index, offset) pairs, and a repeat is the interval of the slice
    that contains all its occurrences. A repeat has at least ``window_size`` symbols, and its
    occurrences differ in both the preceding and the following symbol; a segment boundary counts as
    a mismatch. A repeat can only start where segments diverge to the left of their anchor, so only
    those suffixes are sorted.
    """
    # Two copies are enough to detect that a whole segment repeats.
    left_contexts = sorted(
        (segment.data[: segment.lead][::-1], index)
        for index, segment in enumerate(segments)
        for _ in range(min(segment.copies, 2))
    )
    for left_interval in find_lcp_intervals(
        [context for context, _ in left_contexts], 0
    ):
        indices = (
            index
            for _, index in left_contexts[left_interval.first : left_interval.stop]
        )
        starts = (
            (index, segments[index].lead - left_interval.length) for index in indices
        )
        suffixes = sorted(
            (segments[index].data[offset:], index, offset)
            for index, offset in starts
            if len(segments[index].data) - offset >= window_size
        )
        if intervals := find_lcp_intervals(
            [suffix for suffix, _, _ in suffixes], window_size
        ):
            predecessors = [
                segments[i].data[offset - 1] if offset else None
                for _, i, offset in suffixes
            ]
            yield [
                (index, offset) for _, index, offset in suffixes
            ], filter_diverse_intervals(intervals, predecessors)


def filter_diverse_intervals(
    intervals: list[LcpInterval], labels: list
) -> list[LcpInterval]:
    """Keep the intervals with more than one distinct label; each None counts as distinct."""
    change_counts = [0, *accumulate(a is None or a != b for a, b in pairwise(labels))]
    return [
        interval
        for interval in intervals
        if change_counts[interval.stop - 1] > change_counts[interval.first]
    ]


def find_lcp_intervals(
    sorted_sequences: list[Sequence], min_length: int
) -> list[LcpInterval]:
    """Return the LCP intervals of sorted sequences in post-order (children before parents)."""
    lcp_array = [
        _common_prefix_length(a, b, min_length) for a, b in pairwise(sorted_sequences)
    ]
    intervals, stack = [], [(-1, 0)]
    for stop, length in enumerate([*lcp_array, -1], start=1):
        first = stop - 1
        while length < stack[-1][0]:
            depth, first = stack.pop()
            intervals.append(LcpInterval(depth, first, stop))
        if length > stack[-1][0]:
            stack.append((length, first))
    return intervals


def _common_prefix_length(a: Sequence, b: Sequence, min_length: int) -> int:
    """Return the common prefix length, or -1 if the first ``min_length`` symbols differ."""
    if a[:min_length] != b[:min_length]:
        return -1
    size = min(len(a), len(b))
    if not isinstance(a, bytes):
        return next(compress(count(), map(ne, a, b)), size)
    diff_bits = int.from_bytes(a[min_length:size]) ^ int.from_bytes(b[min_length:size])
    return size - (diff_bits.bit_length() + 7) // 8
