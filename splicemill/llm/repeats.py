"""List and remove long repeated substrings found by ``repeat_search``'s distributed suffix array.

Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Null text is treated
as empty. Every row is a document, even if its id is null or duplicated, so the entire text of a
duplicate row is a repeat. Texts are never truncated; each is one row and must fit in task memory.
"""

from collections.abc import Callable
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128, xxh3_128_digest

from splicemill.llm.buckets import split_hot_buckets
from splicemill.llm.repeat_search import RepeatSearch, coverage, openings
from splicemill.llm.rows import wrap_in_struct, to_utf8_bytes, document_key, unboxed
from splicemill.llm.suffix_array import (
    Alphabet,
    ByteAlphabet,
    WordAlphabet,
    filter_diverse_intervals,
    find_lcp_intervals,
)
from splicemill.plans.salting import join_totals, salted_join
from splicemill.plans.tasks import map_rows
from splicemill.storage.parquet import materialize, materialize_result

# Maximum number of distinct segments that one task sorts together (a few megabytes).
MAX_BUCKET_SIZE = 4096

# The preceding byte shared by all rows; null if they differ or any is at the start of its text.
_COMMON_PREDECESSOR_EXPR = (
    "IF(count(before) = count(*) AND min(before) = max(before), min(before), NULL)"
)


def repeat_groups(
    docs: DataFrame, min_length: int = 400, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """List the maximal repeats of at least ``min_length`` bytes with all their occurrences.

    A repeat is maximal if its occurrences differ in both the preceding and the following byte; a
    text boundary counts as a mismatch. Returns one row per occurrence: ``group_id``, ``length``,
    ``n_occurrences``, ``doc_id`` and ``start``.

    Maximal repeats can be nested, so thousands of near-duplicates or a long run of one byte produce
    far more results than input bytes. ``cut_repeats`` only needs the covered spans, which grow
    linearly.
    """

    def build() -> DataFrame:
        candidates = materialize(_find_candidate_suffixes(docs, min_length, max_bucket))
        suffixes = materialize(
            candidates.groupBy("bucket", "variant", "suffix").agg(
                F.expr("count(*) AS copies"),
                F.expr(f"{_COMMON_PREDECESSOR_EXPR} AS before"),
            )
        )
        bounded, hot = split_hot_buckets(suffixes, max_bucket, ["variant"])
        repeats = _scan_suffixes(bounded, min_length)
        if hot is not None:
            repeats = repeats.unionByName(_count_prefixes(hot, min_length))
        occurrences = salted_join(
            candidates, materialize(repeats), ["variant"], ["key", "start"]
        )
        return occurrences.selectExpr(
            "lower(hex(repeat)) AS group_id",
            "length",
            "n_occurrences",
            "key.id AS doc_id",
            "start",
        )

    return materialize_result(docs.sparkSession, build)


def cut_repeats(
    docs: DataFrame,
    min_length: int = 400,
    max_bucket: int = MAX_BUCKET_SIZE,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every occurrence of every repeat from the texts, including the first.

    Adds ``removed_spans`` (sorted, merged byte ranges with ``start`` and ``stop``) and
    ``kept_bytes``, replacing any existing columns with those names. Repeats are detected on the
    original input and may overlap themselves. ``max_bucket`` bounds task memory and does not affect
    the result. Each text must fit in task memory. Empty input produces empty output.

    Setting ``passage_words`` also adds ``has_shared_passage``: whether the text shares that many
    consecutive words with a document that has a different id, regardless of their byte length. It
    does not affect which spans are removed.
    """
    doc_spans = _compute_removed_spans(docs, min_length, max_bucket)
    flag_columns = {}
    if passage_words is not None:
        passages = _find_repeated_spans(
            docs, WordAlphabet, passage_words, max_bucket
        ).filter("shared")
        shared_keys = passages.select("key", "shared").distinct()
        doc_spans = materialize(doc_spans.join(shared_keys, "key", "full"))
        flag_columns = {"has_shared_passage": F.expr("shared IS TRUE")}
    new_columns = {
        "kept_bytes": _remove_spans(to_utf8_bytes("row.text"), F.col("removed_spans"))
    } | flag_columns
    return unboxed(
        _join_removed_spans(docs, doc_spans).withColumns(new_columns),
        "removed_spans",
        *new_columns,
    )


def drop_repeated_passages(
    docs: DataFrame,
    min_length: int = 400,
    max_bucket: int = MAX_BUCKET_SIZE,
    min_words: int | None = None,
) -> DataFrame:
    """Replace each ``text`` with what remains after ``cut_repeats``.

    If ``min_words`` is set, repeats of that many whole words are also removed, regardless of their
    byte length or the ASCII whitespace between them.

    Spans are expanded to character boundaries so the output is valid UTF-8. Fully repeated
    documents are dropped; documents without repeats are unchanged, even if null or empty. Each text
    must fit in task memory.
    """
    text_bytes = to_utf8_bytes("row.text")
    spans = F.col("removed_spans")

    def align_spans(text: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                _align_to_char_boundary(text, span["start"], -1).alias("start"),
                _align_to_char_boundary(text, span["stop"], +1).alias("stop"),
            ),
        )

    remaining_text = _remove_spans(
        text_bytes, _bind_once(text_bytes, align_spans)
    ).cast("string")
    text = F.when(F.size(spans) > 0, remaining_text).otherwise(F.col("row.text"))
    first_span = F.get(spans, 0)
    return (
        _join_removed_spans(
            docs, _compute_removed_spans(docs, min_length, max_bucket, min_words)
        )
        .filter(
            ~(first_span["stop"] - first_span["start"]).eqNullSafe(F.length(text_bytes))
        )
        .select(F.col("row").withField("text", text).alias("row"))
        .transform(unboxed)
    )


def _find_repeated_spans(
    docs: DataFrame, alphabet: Alphabet, window_size: int, max_bucket: int
) -> DataFrame:
    """Materialize the repeated spans, dropping intermediate tables before the next search runs."""
    search = RepeatSearch(alphabet, window_size, max_bucket, coverage)
    return materialize_result(docs.sparkSession, partial(search.over, docs))


def _compute_removed_spans(
    docs: DataFrame, min_length: int, max_bucket: int, min_words: int | None = None
) -> DataFrame:
    def build() -> DataFrame:
        spans = _find_repeated_spans(docs, ByteAlphabet, min_length, max_bucket)
        if min_words is not None:
            spans = spans.union(
                _find_repeated_spans(docs, WordAlphabet, min_words, max_bucket)
            )
        return _merge_spans(spans)

    return materialize_result(docs.sparkSession, build)


def _merge_spans(spans: DataFrame) -> DataFrame:
    runs = _with_run_ids(spans, ["key"]).groupBy("key", "run")
    merged_span = F.expr(
        "struct(min(start) AS start, max(start + length) AS stop) AS span"
    )
    return (
        runs.agg(merged_span)
        .groupBy("key")
        .agg(F.expr("sort_array(collect_list(span)) AS spans"))
    )


def _join_removed_spans(docs: DataFrame, doc_spans: DataFrame) -> DataFrame:
    return (
        wrap_in_struct(docs, key=document_key())
        .join(doc_spans.hint("shuffle_hash"), "key", "left")
        .withColumn("removed_spans", F.coalesce("spans", F.array()))
    )


def _find_candidate_suffixes(
    docs: DataFrame, window_size: int, max_bucket: int
) -> DataFrame:
    """Return the suffixes whose first window (``bucket``) is left-diverse across the corpus.

    Only these, whose occurrences differ in the preceding byte, can start a maximal repeat. Each
    suffix extends across segment boundaries to the end of its repeated region.
    """
    texts = docs.select(document_key().alias("key"), to_utf8_bytes().alias("data"))
    matches = materialize(
        RepeatSearch(ByteAlphabet, window_size, max_bucket, openings).over(docs)
    )
    run_stop = F.max(F.expr("start + length")).over(Window.partitionBy("key", "run"))
    candidates = _with_run_ids(matches, ["key"]).select(
        "key", F.col("opening").alias("bucket"), "start", run_stop.alias("stop")
    )

    def extract_fields(positions: DataFrame, *fields: str) -> DataFrame:
        positions_by_doc = positions.groupBy("key").agg(
            F.expr("collect_set(struct(bucket, start, stop)) AS places")
        )
        before_expr = "IF(it.start > 0, substring(data, it.start, 1), NULL) AS before"
        row_expr = f"struct(key, it.bucket, it.start, it.stop, {', '.join([before_expr, *fields])})"
        return texts.join(positions_by_doc.hint("shuffle_hash"), "key").selectExpr(
            f"inline(transform(array(data), data -> transform(places, it -> {row_expr}))[0])"
        )

    with_predecessors = join_totals(
        materialize(extract_fields(candidates)),
        ["bucket"],
        ["key", "start"],
        common=_COMMON_PREDECESSOR_EXPR,
    )
    suffix_expr = "substring(data, it.start + 1, it.stop - it.start) AS suffix"
    suffixes = extract_fields(with_predecessors.filter("common IS NULL"), suffix_expr)
    return suffixes.withColumn("variant", F.unhex(F.sha2("suffix", 256)))


def _scan_suffixes(suffixes: DataFrame, window_size: int) -> DataFrame:
    """Traverse each bucket's LCP interval tree and keep the left-diverse intervals."""

    def scan_partition(rows):
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            entries = []
            for _, suffix, variant, predecessor, copies in bucket_rows:
                # A second entry represents all duplicates, so the suffix forms its own interval.
                entries += [
                    (suffix, variant, predecessor, n) for n in (1, copies - 1) if n
                ]
            sorted_suffixes, variants, predecessors, counts = zip(*entries)
            for length, first, stop in filter_diverse_intervals(
                find_lcp_intervals(sorted_suffixes, window_size), predecessors
            ):
                repeat_id = xxh3_128_digest(sorted_suffixes[first][:length])
                n_occurrences = sum(counts[first:stop])
                for variant in set(variants[first:stop]):
                    yield variant, repeat_id, length, n_occurrences

    partitioned = (
        suffixes.select("bucket", "suffix", "variant", "before", "copies")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "suffix")
    )
    schema = "variant binary, repeat binary, length int, n_occurrences long"
    return map_rows(partitioned, scan_partition, schema)


def _count_prefixes(suffixes: DataFrame, window_size: int) -> DataFrame:
    """Find maximal repeats in buckets too large for one task by grouping on each prefix."""

    def hash_prefixes(rows):
        for suffix, *fields in rows:
            hasher = xxh3_128(suffix[: window_size - 1])
            for length in range(window_size, len(suffix) + 1):
                hasher.update(suffix[length - 1 : length])
                yield *fields, hasher.digest(), length, suffix[length : length + 1]

    prefix_hashes = map_rows(
        suffixes.select("suffix", "variant", "before", "copies"),
        hash_prefixes,
        "variant binary, before binary, copies long, repeat binary, length int, after binary",
    )
    aggregations = {
        "n_occurrences": "sum(copies)",
        "common": _COMMON_PREDECESSOR_EXPR,
        "branches": "min(after) = X'' OR min(after) < max(after)",
    }
    return (
        join_totals(materialize(prefix_hashes), ["repeat"], ["variant"], **aggregations)
        .filter("n_occurrences > 1 AND common IS NULL AND branches")
        .select("variant", "repeat", "length", "n_occurrences")
    )


def _with_run_ids(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Assign the same ``run`` id to overlapping or adjacent spans within a text."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "length")
    prev_max_stop = F.max(F.expr("start + length")).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    return spans.withColumn("run", is_run_start).withColumn(
        "run", F.count_if("run").over(window_spec)
    )


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans``, which must be sorted."""
    starts = F.concat(F.array(F.lit(0)), spans["stop"])
    stops = F.concat(spans["start"], F.array(F.length(text_bytes)))

    def extract_gaps(text: Column) -> Column:
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: text.substr(start + 1, stop - start).cast("string"),
        )

    return F.array_join(_bind_once(text_bytes, extract_gaps), "").cast("binary")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a lambda variable; each binary column reference is a copy."""
    return F.transform(F.array(value), func)[0]


def _align_to_char_boundary(
    text_bytes: Column, offset: Column, direction: int
) -> Column:
    """Move a byte offset to the nearest UTF-8 character boundary in ``direction``."""
    candidates = [offset + direction * distance for distance in range(4)]
    boundaries = [
        F.when(~text_bytes.substr(pos + 1, F.lit(1)).between(b"\x80", b"\xbf"), pos)
        for pos in candidates
    ]
    return F.greatest(F.coalesce(*boundaries, offset), F.lit(0))
