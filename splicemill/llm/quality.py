"""Filter out documents that are atypical of their language, using only DataFrame operations.

Each document's character-class and common-word histograms are compared with per-language reference
distributions learned from the whole corpus. Scoring does not shuffle the text.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from splicemill.llm.rows import wrap_in_struct, to_valid_text, unboxed
from splicemill.plans.projection import with_pushdown_barrier
from splicemill.plans.salting import join_lookup
from splicemill.plans.windows import top_per_group
from splicemill.storage.parquet import materialize

SYMBOLS = "#*$%&|<>"
# Lowercase or caseless letters, sentence punctuation, uppercase letters and digits. Two more
# classes are implicit: all other non-whitespace characters, and whitespace.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]+""",
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
)
N_CLASSES = len(CHARACTER_CLASSES) + 2
LANGUAGES_PER_BLOCK = 16

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (
    *COUNT_COLUMNS,
    "base_failed",
    "kept",
    "class_distance",
    "word_distance",
    "has_reference",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``score_quality``. Distances are Jensen-Shannon distances, from 0 to 1.

    Up to ``rival_languages`` references, each under a kilobyte, are sent to every task. Additional
    languages require a second pass, but the setting does not affect which documents are kept.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    common_words: int = 24
    min_reference_documents: int = 10
    rival_languages: int = 2048


def score_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics for each ``text`` and flag whether it is ``kept``.

    Adds these columns, replacing existing columns with the same names:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words`` (words covered by a word trigram that occurs repeatedly);
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``class_distance`` and ``word_distance`` from the reference for its ``lang``. Labels can be
      wrong, so a document that exceeds the limit or has a null ``lang`` is also compared with all
      other references, and the minimum distance is used;
    - ``has_reference``: whether its ``lang`` has a reference. If a non-null language has none, only
      the nearest character-class distance is checked, since its expected word distribution is
      unknown;
    - ``kept``: not ``base_failed``, and both distances are within their limits. Limits are widened
      by the sampling noise expected for a text of that length.

    ``references`` is the output of ``build_language_references`` and is built from ``docs`` by
    default. A null text has no words, and a text shorter than ``min_words`` has null distances.
    Texts are never truncated, so each must fit in a task's memory. Duplicate rows are scored
    separately, and empty input yields empty output.
    """
    references = materialize(
        build_language_references(docs, rules) if references is None else references
    )
    df = wrap_in_struct(docs, lang=F.col("lang").cast("string"))
    df = join_lookup(df, references, ["lang"], ["row.text", "row.doc_id"], "left")
    df = _with_words(df.withColumn("text", to_valid_text("row.text")))
    df = _with_base_counts(_with_character_classes(df))

    top_references = _top_language_references(references, rules.rival_languages)
    class_limit = _adjust_limit_for_sample_size(
        rules.max_class_distance, N_CLASSES, F.col("word_chars")
    )
    word_limit = _adjust_limit_for_sample_size(
        rules.max_word_distance, rules.common_words + 1, F.col("n_words")
    )
    df = df.withColumn("has_reference", F.isnotnull("n_documents"))
    has_min_words = F.col("n_words") >= max(rules.min_words, 1)
    can_check_words = F.isnull("lang") | F.col("has_reference")
    max_bytes_expr = F.expr(
        "max(array_max(transform(reference.words, word -> octet_length(word))))"
    )
    n_languages, max_word_bytes = references.agg(
        F.count("*"), F.zeroifnull(max_bytes_expr)
    ).first()
    short_words = F.filter("words", lambda word: F.octet_length(word) <= max_word_bytes)
    df = df.withColumn("short_words", _pad_with_spaces(F.array_join(short_words, "  ")))
    checks = {
        "class_distance": _DistanceCheck(_class_distance, class_limit, has_min_words),
        "word_distance": _DistanceCheck(
            partial(_word_distance, class_limit),
            word_limit,
            has_min_words & can_check_words,
        ),
    }
    df = df.withColumns(
        {
            name: _nearest_reference_distance(check, top_references)
            for name, check in checks.items()
        }
    )
    if n_languages > rules.rival_languages:
        n_blocks = math.ceil(n_languages / LANGUAGES_PER_BLOCK)
        df = _recheck_against_all_references(df, checks, references, n_blocks)

    metric_cols = [*COUNT_COLUMNS, *checks, "has_reference"]
    barrier_df = with_pushdown_barrier(df, measures=f"struct({', '.join(metric_cols)})")
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    fails_base_rules = f"n_words < {rules.min_words} OR {is_repetitive}"
    exceeds_limit = (F.col("class_distance") > class_limit) | (
        F.col("word_distance") > word_limit
    )
    scored = (
        barrier_df.select("row", "measures.*")
        .withColumn("base_failed", F.expr(fails_base_rules))
        .withColumn(
            "kept", ~F.col("base_failed") & ~F.coalesce(exceeds_limit, F.lit(False))
        )
    )
    return unboxed(scored, *RESULT_COLUMNS)


def drop_low_quality_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``score_quality``, with only their original columns."""
    wrapped = wrap_in_struct(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), lang=F.col("lang")
    )
    return unboxed(score_quality(wrapped, rules, references).filter("kept"))


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a ``reference`` for each ``lang`` with enough non-empty documents (``n_documents``).

    A reference holds the median share of each character class, which is robust to outliers, and the
    most frequent alphabetic words (function words) with their relative frequencies. A language with
    no such words is scored on character classes only. If no language reaches
    ``min_reference_documents``, the threshold is lowered to the size of the largest language.
    """
    texts = _with_words(
        docs.select(F.col("lang").cast("string"), to_valid_text().alias("text"))
    )
    # Rounding bounds the exact median's state to about a thousand values, regardless of group size.
    median_exprs = ", ".join(
        f"median(round(class_shares[{i}], 3))" for i in range(N_CLASSES)
    )
    class_stats = materialize(
        _with_character_classes(texts)
        .groupBy("lang")
        .agg(
            F.expr("count(class_shares[0]) AS n_documents"),
            F.expr(f"array({median_exprs}) AS medians"),
        )
        .filter("lang IS NOT NULL AND array_max(medians) > 0")
    )
    min_documents = class_stats.selectExpr(
        f"least(max(n_documents), {rules.min_reference_documents})"
    )
    class_stats = class_stats.filter(F.col("n_documents") >= min_documents.scalar())
    word_counts = materialize(
        texts.select("lang", F.explode_outer("words").alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("word").alias("count"))
    )
    lang_stats = (
        word_counts.groupBy("lang")
        .agg(F.sum("count").alias("n_words"))
        .join(class_stats, "lang")
    )
    alphabetic_words = word_counts.filter(F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
    top_words = (
        top_per_group(
            alphabetic_words, ["lang"], "count DESC, word", rules.common_words
        )
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(place, word, count))) AS common"))
    )
    reference = F.struct(
        F.transform(
            "medians", lambda share: share / _array_sum(F.col("medians"))
        ).alias("class_shares"),
        F.col("common.word").alias("words"),
        F.expr("transform(common.count, n -> n / n_words)").alias("word_shares"),
    )
    return (
        lang_stats.join(top_words, "lang", "left")
        .withColumn("common", F.coalesce("common", F.array()))
        .select("lang", "n_documents", reference.alias("reference"))
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _with_words(df: DataFrame) -> DataFrame:
    """Split on ASCII whitespace, normalized first because single-character splits are fastest."""
    return (
        df.withColumn("flat", F.regexp_replace("text", r"[\x09-\x0D]", " "))
        .withColumn("between_spaces", F.split("flat", " "))
        .withColumn("words", F.array_remove("between_spaces", ""))
    )


def _with_character_classes(df: DataFrame) -> DataFrame:
    """Count character classes by stripping each in turn, after a fast pass removes most text."""
    df = df.withColumn("rest_0", F.regexp_replace("flat", "[a-z ]+", ""))
    for i, pattern in enumerate(CHARACTER_CLASSES):
        df = df.withColumn(f"rest_{i + 1}", F.regexp_replace(f"rest_{i}", pattern, ""))
    remainder_cols = [f"rest_{i + 1}" for i in range(len(CHARACTER_CLASSES))]
    n_word_chars = F.length("flat") - F.size("between_spaces") + 1
    df = df.withColumn(
        "sizes",
        F.array(
            F.length("flat"), n_word_chars, *map(F.length, remainder_cols), F.lit(0)
        ),
    )
    sizes = [F.col("sizes")[i] for i in range(N_CLASSES + 1)]
    return df.withColumns(
        {
            "class_shares": F.array(
                *(F.try_divide(a - b, sizes[0]) for a, b in pairwise(sizes))
            ),
            "word_chars": sizes[1].cast("long"),
            "n_symbols": (
                sizes[-2] - F.length(F.translate(remainder_cols[-1], SYMBOLS, ""))
            ).cast("long"),
        }
    )


def _with_base_counts(df: DataFrame) -> DataFrame:
    """Count words, duplicate lines and words in repeated trigrams.

    Trigrams are sorted as longs with a hash in the high bits and a position in the low bits. Only
    those with matching hashes are then sorted and compared as strings, so the count is exact and
    takes O(n log n) time.
    """
    first_word_hashes = "slice(word_hashes, 1, greatest(size(words) - 2, 0))"
    # Spark sorts numeric arrays much faster when the elements are non-nullable.
    trigram_hash = (
        "ifnull(first ^ (word_hashes[i + 1] << 11) ^ (word_hashes[i + 2] << 22), 0)"
    )
    sort_keys = (
        f"transform({first_word_hashes}, (first, i) -> {trigram_hash} >> 32 << 32 | i)"
    )
    pair_if_same_hash = "(a, b) -> IF((a ^ b) >> 32 = 0, array(a, b), array())"
    hash_matches = f"flatten(zip_with(hashed, slice(hashed, 2, size(hashed)), {pair_if_same_hash}))"
    candidate_positions = (
        f"array_distinct(transform({hash_matches}, entry -> int(entry & {2**31 - 1})))"
    )
    trigram = "concat_ws(' ', words[i], words[i + 1], words[i + 2])"
    candidate_trigrams = (
        f"transform({candidate_positions}, i -> struct({trigram} AS text, i AS place))"
    )
    is_duplicate = "it.text IN (get(spelled, j - 1).text, get(spelled, j + 1).text)"
    newly_covered = (
        "transform(places, (place, j) -> least(place - get(places, j - 1), 3))"
    )
    return (
        df.withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn(
            "n_dup_lines", F.expr("bigint(size(lines) - size(array_distinct(lines)))")
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_hashes", F.expr("transform(words, word -> xxhash64(word))"))
        .withColumn("hashed", F.sort_array(F.expr(sort_keys)))
        .withColumn("spelled", F.sort_array(F.expr(candidate_trigrams)))
        .withColumn(
            "places",
            F.expr(f"sort_array(filter(spelled, (it, j) -> {is_duplicate}).place)"),
        )
        .withColumn(
            "n_repeat_words",
            F.expr(f"aggregate({newly_covered}, 0L, (n, new) -> n + new)"),
        )
    )


class _DistanceCheck(NamedTuple):
    """A ``distance`` function, its upper ``limit``, and the condition for when it ``applies``."""

    distance: Callable[[Column], Column]
    limit: Column
    applies: Column


def _recheck_against_all_references(
    df: DataFrame,
    checks: dict[str, _DistanceCheck],
    references: DataFrame,
    n_blocks: int,
) -> DataFrame:
    """Replace each distance that exceeds its limit with the minimum over all references.

    Only failing texts are compared again, against one block of references at a time.
    """
    exceeds_limit = {
        name: F.coalesce(F.col(name) > check.limit, check.applies)
        for name, check in checks.items()
    }
    df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    required_cols = "digest", "class_shares", "short_words", "n_words", "word_chars"
    struct_fields = ", ".join([*required_cols, "lang", "has_reference", *checks])
    barrier_df = with_pushdown_barrier(df, found=f"struct({struct_fields})")
    failing = materialize(
        barrier_df.select("found.*")
        .filter(F.greatest(*exceeds_limit.values()))
        .select(*required_cols)
    )
    reference_blocks = materialize(
        references.selectExpr("reference", f"pmod(hash(lang), {n_blocks}) AS block")
    )
    replicated = failing.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    min_exprs = (
        F.min(c.distance(F.col("reference"))).alias(f"least_{n}")
        for n, c in checks.items()
    )
    min_distances = materialize(
        join_lookup(replicated, reference_blocks, ["block"], ["digest"])
        .groupBy("digest")
        .agg(*min_exprs)
    )
    return join_lookup(
        df, min_distances, ["digest"], ["row.doc_id"], "left"
    ).withColumns(
        {
            name: F.when(exceeds_limit[name], F.least(name, f"least_{name}")).otherwise(
                F.col(name)
            )
            for name in checks
        }
    )


def _top_language_references(references: DataFrame, n_languages: int) -> Column:
    """Return the references of the ``n_languages`` largest languages as a constant array."""
    top_rows = (
        references.orderBy(F.desc("n_documents"), "lang").limit(n_languages).collect()
    )
    references_json = json.dumps([row.reference.asDict() for row in top_rows])
    return F.from_json(
        F.lit(references_json), ArrayType(references.schema["reference"].dataType)
    )


def _nearest_reference_distance(
    check: _DistanceCheck, top_references: Column
) -> Column:
    def resolve_distance(own_distance: Column) -> Column:
        min_distance = F.least(
            own_distance, F.array_min(F.transform(top_references, check.distance))
        )
        return F.when(own_distance <= check.limit, own_distance).otherwise(min_distance)

    return F.when(
        check.applies,
        F.transform(F.array(check.distance(F.col("reference"))), resolve_distance)[0],
    )


def _class_distance(reference: Column) -> Column:
    return jensen_shannon_distance(F.col("class_shares"), reference["class_shares"])


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _word_distance(class_limit: Column, reference: Column) -> Column:
    def word_share(word: Column) -> Column:
        without_word = F.replace("short_words", _pad_with_spaces(word))
        removed_bytes = F.octet_length("short_words") - F.octet_length(without_word)
        return removed_bytes / (F.octet_length(word) + 2) / F.col("n_words")

    doc_shares = F.transform(reference["words"], word_share)
    distance = jensen_shannon_distance(
        _append_remainder(doc_shares), _append_remainder(reference["word_shares"])
    )
    # A reference with no words would match any text, so require its character classes to match.
    applies = (F.size(reference["words"]) > 0) | (
        _class_distance(reference) <= class_limit
    )
    return F.when(applies, distance)


def _append_remainder(shares: Column) -> Column:
    def append(known_shares: Column) -> Column:
        return F.concat(known_shares, F.array(F.abs(1 - _array_sum(known_shares))))

    return F.transform(F.array(shares), append)[0]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _adjust_limit_for_sample_size(
    limit: float, n_bins: int, sample_size: Column
) -> Column:
    """Widen a distance limit by the divergence expected from sampling noise at this sample size."""
    return F.sqrt(
        limit**2 + (n_bins - 1) / (8 * math.log(2) * F.greatest(sample_size, F.lit(1)))
    )
