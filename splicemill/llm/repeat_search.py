"""Find repeated substrings in a corpus using a suffix array partitioned into buckets.

Texts are split into segments so that identical windows always land in the same bucket (see
``suffix_array``). Initially only hashes are shuffled: singleton buckets are dropped because they
contain no repeats, and identical segments are deduplicated. The remaining segments are fetched, and
each bucket's suffixes are sorted and scanned for maximal repeats. A hot bucket, one with too many
distinct segments, is recursively split into shorter segments with longer anchors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from splicemill.llm.buckets import drop_singleton_buckets, split_hot_buckets
from splicemill.llm.rows import to_utf8_bytes, document_key, slice_by_size
from splicemill.llm.suffix_array import (
    Alphabet,
    Segment,
    filter_diverse_intervals,
    find_maximal_repeats,
)
from splicemill.plans.salting import salted_join
from splicemill.plans.tasks import map_batches, map_rows
from splicemill.storage.parquet import materialize, materialize_result

# When a hot bucket is split again, the number of candidate anchor positions shrinks by this factor.
REFINEMENT_FACTOR = 16
SIGN_BIT = 2**63
TEXT_BYTES_PER_SLICE = 2**20

_OCCURRENCES_SCHEMA = (
    "id long, hash long, owner long, copies long, bucket long, variant long, start int, size int,"
    " lead int, times int, stride int"
)

# Maps a bucket to rows of (segment index, start symbol, stop symbol, ``shared``, ``opening``).
RepeatReporter = Callable[
    [list[Segment], int], Iterator[tuple[int, int, int, bool, int | None]]
]


def coverage(segments: list[Segment], window: int) -> Iterator[tuple]:
    """Yield the union of each segment's maximal repeats, which is much smaller when they nest.

    A segment is shorter than two windows, so all of its repeats overlap and merge into one span.
    """
    spans: dict[int, tuple[int, int, bool]] = {}
    for segment_idx, start, stop, shared in _find_repeating_suffixes(segments, window):
        min_start, max_stop, was_shared = spans.get(segment_idx, (start, stop, shared))
        spans[segment_idx] = (
            min(start, min_start),
            max(stop, max_stop),
            shared or was_shared,
        )
    for segment_idx, span in spans.items():
        yield segment_idx, *span, None


def openings(segments: list[Segment], window: int) -> Iterator[tuple]:
    """Yield each possible start of a maximal byte repeat, keyed by the hash of its first window."""
    for segment_idx, start, stop, shared in set(
        _find_repeating_suffixes(segments, window)
    ):
        window_hash = (
            xxh3_64_intdigest(segments[segment_idx].data[start : start + window])
            - SIGN_BIT
        )
        yield segment_idx, start, stop, shared, window_hash


@dataclass(frozen=True)
class RepeatSearch:
    """Finds repeats of at least ``window`` symbols, sorting at most ``max_bucket`` segments at once."""

    alphabet: Alphabet
    window: int
    max_bucket: int
    report: RepeatReporter

    def over(self, docs: DataFrame) -> DataFrame:
        """Return the spans from ``report`` as document ``key`` and byte ``start`` and ``length``.

        ``shared`` is true if any repeat in the span also occurs under a different ``doc_id``.
        """
        if self.window < 1 or self.max_bucket < 1:
            raise ValueError("The least length and the bucket size must be positive")
        texts = docs.select(
            document_key().alias("key"),
            to_utf8_bytes().alias("data"),
            F.xxhash64("doc_id").alias("owner"),
            F.lit(1).alias("copies"),
        )
        return self._within(texts, choices=self.window - self.window // 4)

    def locate(self, text: bytes, choices: int) -> list[list[int]]:
        """Return a text's segments as [bucket, variant, start, size, lead, times, stride].

        Identical segments have the same variant. Those that overlap at a fixed stride, as in
        periodic text, are run-length encoded as ``times`` occurrences, ``stride`` bytes apart.
        """
        occurrences, last_run_by_variant = [], {}
        for start, stop, lead, anchor in self.alphabet.cut(text, self.window, choices):
            variant = xxh3_64_intdigest(text[start:stop]) - SIGN_BIT
            if run := last_run_by_variant.get(variant):
                _, _, run_start, size, _, times, stride = run
                stride = stride or start - run_start
                if stride <= size and start == run_start + times * stride:
                    run[-2:] = times + 1, stride
                    continue
            bucket = xxh3_64_intdigest(anchor) - SIGN_BIT
            last_run_by_variant[variant] = [
                bucket,
                variant,
                start,
                stop - start,
                lead,
                1,
                0,
            ]
            occurrences.append(last_run_by_variant[variant])
        return occurrences

    def _within(self, texts: DataFrame, choices: int) -> DataFrame:
        occurrences = materialize_result(
            texts.sparkSession, lambda: self._in_company(texts, choices)
        )
        segments = materialize(_fetch_segments(texts, occurrences))
        # With choices == 1 the anchor is the whole window, so each bucket has one distinct segment.
        bounded, hot = (
            split_hot_buckets(segments, self.max_bucket, ["variant"])
            if choices > 1
            else (segments, None)
        )
        repeats = self._scan(bounded)
        if hot is not None:
            hot_texts = hot.selectExpr(
                "struct(bucket AS id, variant AS hash) AS key",
                "data",
                "owner",
                "copies",
            )
            hot_repeats = self._within(
                materialize(hot_texts.distinct()), max(1, choices // REFINEMENT_FACTOR)
            )
            repeats = repeats.union(
                hot_repeats.select("key.*", *hot_repeats.columns[1:])
            )
        # A run yields a single merged span for coverage, but one row per occurrence for openings.
        n_spans = "IF(opening IS NULL, 1, times)"
        return salted_join(
            occurrences, repeats, ["bucket", "variant"], ["key", "start"]
        ).selectExpr(
            "key",
            f"explode(sequence(start + offset, start + offset + ({n_spans} - 1) * stride,"
            " greatest(stride, 1))) AS start",
            f"length + (times - {n_spans}) * stride AS length",
            "shared",
            "opening",
        )

    def _in_company(self, texts: DataFrame, choices: int) -> DataFrame:
        """Return segment occurrences, excluding those in singleton buckets."""

        def locate_segments(batches):
            for batch in batches:
                for row_slice in slice_by_size(batch["data"], TEXT_BYTES_PER_SLICE):
                    keys, data, *metadata = batch[row_slice].columns
                    per_text = [self.locate(text, choices) for text in data.to_pylist()]
                    row_idx = np.repeat(
                        np.arange(len(per_text)), list(map(len, per_text))
                    )
                    doc_columns = (
                        column.take(row_idx) for column in [*keys.flatten(), *metadata]
                    )
                    if len(row_idx):
                        yield *doc_columns, *np.array(
                            list(chain.from_iterable(per_text))
                        ).T

        occurrences = materialize(
            map_batches(texts, locate_segments, _OCCURRENCES_SCHEMA).withColumn(
                "copies", F.expr("copies * times")
            )
        )
        candidates = drop_singleton_buckets(occurrences, ["id", "hash", "start"])
        return candidates.withColumn("key", F.struct("id", "hash")).drop("id", "hash")

    def _scan(self, segments: DataFrame) -> DataFrame:
        def scan_partition(rows):
            for bucket, bucket_rows in groupby(rows, itemgetter(0)):
                distinct_rows = list({row[1]: row for row in bucket_rows}.values())
                parsed = [
                    Segment(self.alphabet.symbols(row[2]), *row[3:])
                    for row in distinct_rows
                ]
                for segment_idx, start, stop, *metadata in self.report(
                    parsed, self.window
                ):
                    _, variant, data, *_ = distinct_rows[segment_idx]
                    byte_start, byte_end = self.alphabet.byte_range(data, start, stop)
                    yield bucket, variant, byte_start, byte_end - byte_start, *metadata

        partitioned = (
            segments.select("bucket", "variant", *Segment._fields)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        schema = "bucket long, variant long, offset int, length int, shared boolean, opening long"
        return map_rows(partitioned, scan_partition, schema)


def _fetch_segments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Read each variant's bytes from its first occurrence."""
    sole_owner = (
        "IF(count(owner) = count(*) AND min(owner) = max(owner), min(owner), NULL)"
    )
    first_occurrences = (
        occurrences.groupBy("bucket", "variant", "size", "lead")
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr(f"{sole_owner} AS owner"),
            F.expr("min(struct(key, start)) AS first"),
        )
        .select("bucket", "variant", "size", "lead", "copies", "owner", "first.*")
    )
    # Aggregate to one row per text so the join does not copy a long text for each of its segments.
    per_text = first_occurrences.groupBy("key").agg(
        F.expr(
            "collect_list(struct(bucket, variant, lead, copies, owner, start, size)) AS wanted"
        )
    )
    segment_fields = "w.bucket, w.variant, substring(data, w.start + 1, w.size), w.lead, w.copies, w.owner"
    return texts.join(per_text.hint("shuffle_hash"), "key").selectExpr(
        f"inline(transform(array(data), data -> transform(wanted, w -> struct({segment_fields})))[0])"
        " AS (bucket, variant, data, lead, copies, owner)"
    )


def _find_repeating_suffixes(segments: list[Segment], window: int) -> Iterator[tuple]:
    """Yield each suffix's longest maximal repeat and whether any of its repeats spans owners."""
    for suffixes, repeats in find_maximal_repeats(segments, window):
        max_lengths = [0] * len(suffixes)
        shared = [False] * len(suffixes)
        for length, start, stop in reversed(repeats):
            max_lengths[start:stop] = [length] * (stop - start)
        for _, start, stop in filter_diverse_intervals(
            repeats, [segments[idx].owner for idx, _ in suffixes]
        ):
            shared[start:stop] = [True] * (stop - start)
        for (segment_idx, offset), length, is_shared in zip(
            suffixes, max_lengths, shared
        ):
            if length:
                yield segment_idx, offset, offset + length, is_shared
