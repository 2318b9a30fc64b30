"""Tests quality counts against a Python reference and filter decisions against held-out labels."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from splicemill.llm import quality, queries
from splicemill.storage.parquet import materialize
from tests.comparing import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

CLEAN_ROWS = [
    (n, generate_text(n, 300, lang), lang) for n, lang in enumerate(["en", "de"] * 15)
]


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "é\t", "#| ", "\n", "\n", "\r", "\xa0", "<&>"]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=3 * n))) for n in range(60)
    ]
    unique_words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["a"] * 25,
        unique_words[:24] + ["a"] * 26,
    ]
    rows += [(200 + n, " ".join(words)) for n, words in enumerate(boundary_cases)]
    scored_df = quality.score_quality(documents(spark, rows))
    actual = collect_tuples(
        scored_df, "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept"
    )
    expected = [(row[0], *reference_counts(row[1])) for row in rows]
    assert sorted((row[:-1] for row in actual), key=str) == sorted(expected, key=str)
    assert not any(base_failed and kept for *_, base_failed, kept in actual)


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = [quality.jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in cases]
    expected = [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(expected)


@pytest.mark.parametrize("session", ["spark", "cluster_spark"])
def test_distance_filters_reject_corrupted_text_and_respect_guards(request, session):
    # The low-quality samples are deliberately corrupted versions of clean text.
    text = generate_text(77, 900)
    expected_kept = {
        (text.upper(), "en"): False,
        (text.replace(" ", "### "), "en"): False,
        (" ".join(word for word in text.split() if len(word) > 5), "en"): False,
        (text.upper(), None): False,
        (text, None): True,
        (text, "de"): True,
        (text, "a language without reference"): True,
        (text.upper(), "a language without reference"): False,
        (generate_text(78, 50), "en"): True,
        (generate_text(78, 49), "en"): False,
    }
    rows = CLEAN_ROWS + [(100 + n, *case) for n, case in enumerate(expected_kept)]
    scored_df = quality.score_quality(documents(request.getfixturevalue(session), rows))
    actual = collect_tuples(
        scored_df, "doc_id", "kept", "class_distance", "word_distance"
    )
    assert [row[1] for row in actual] == [True] * len(CLEAN_ROWS) + list(
        expected_kept.values()
    )
    without_common_words = actual[len(CLEAN_ROWS) + 2]
    assert without_common_words[2] < 0.2 and without_common_words[3] > 0.3
    assert actual[-1][2:] == (None, None)
    assert actual[-3][2] > 0.2 and actual[-3][3] is None


@pytest.mark.parametrize(("others", "has_reference"), [(CLEAN_ROWS, False), ([], True)])
def test_filtering_is_consistent_below_minimum_reference_size(
    spark, others, has_reference
):
    texts = [
        generate_text(50, 200).upper(),
        *(generate_text(n, 200) for n in range(51, 60)),
    ]
    rows = [(100 + n, text, "nine") for n, text in enumerate(texts[:9])]
    rows += [(200 + n, text, "ten") for n, text in enumerate(texts) if others]
    scored_df = quality.score_quality(documents(spark, others + rows)).filter(
        "doc_id >= 100"
    )
    assert collect_tuples(scored_df, "doc_id", "kept", "has_reference") == [
        (doc_id, doc_id % 100 > 0, has_reference or lang == "ten")
        for doc_id, _, lang in rows
    ]


def test_scores_fifty_languages_in_one_pass_with_expected_distances(spark, capsys):
    # Simulate each language by adding a unique two-letter prefix to every word.
    def generate_language_text(seed: int, lang: str) -> str:
        return " ".join(lang + word for word in generate_text(seed, 200).split())

    def js_distance(left: list[float], right: list[float]) -> float:
        pairs = [*zip(left, right), *zip(right, left)]
        return math.sqrt(
            sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p > 0) / 2
        )

    languages = [a + b for a in "abcde" for b in "fghijklmno"]
    rows = [
        (n, generate_language_text(n, lang), lang)
        for n, lang in enumerate(languages * 2)
    ]
    references_df = materialize(
        quality.build_language_references(documents(spark, rows))
    )
    text = generate_language_text(500, languages[-1])
    docs = materialize(documents(spark, [(1, text, languages[-1]), (2, text, None)]))
    scored_df = quality.score_quality(docs, references=references_df)
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "partitioning" not in plan and plan.count("FileScan") == 2

    char_classes = [" ", "a-zéü", ".", "A-ZÉÜ", "0-9", "#"]
    doc_class_freqs = [
        len(re.findall(f"[{char_class}]", text)) / len(text)
        for char_class in char_classes
    ]
    word_counts, expected = Counter(text.split()), {}
    for (
        lang,
        _,
        (ref_class_freqs, common_words, ref_word_freqs),
    ) in references_df.collect():
        doc_word_freqs = [
            word_counts[word] / word_counts.total() for word in common_words
        ]
        word_distance = js_distance(
            *([*freqs, 1 - sum(freqs)] for freqs in (doc_word_freqs, ref_word_freqs))
        )
        expected[lang] = js_distance(doc_class_freqs, ref_class_freqs), word_distance
    labelled, unlabelled = collect_tuples(
        scored_df, "doc_id", "class_distance", "word_distance"
    )
    assert labelled[1:] == pytest.approx(expected[languages[-1]])
    assert unlabelled[1:] == pytest.approx(tuple(map(min, zip(*expected.values()))))


def test_builds_references_for_languages_with_long_or_non_alphabetic_words(spark):
    # Both synthetic languages and their low-quality samples are built by prefixing every word.
    def generate_prefixed_text(seed: int, prefix: str) -> str:
        return " ".join(prefix + word for word in generate_text(seed, 300).split())

    prefixes = {"long": "kala", "coded": "0000"}
    clean_rows = [
        (n, generate_prefixed_text(n, prefixes[lang]), lang)
        for n, lang in enumerate([*prefixes] * 12)
    ]
    rare_words = " ".join(
        word for word in generate_prefixed_text(50, "kala").split() if len(word) > 9
    )
    low_quality_rows = [
        (100, rare_words, "long"),
        (101, generate_prefixed_text(51, "0000").upper(), "coded"),
    ]
    docs = documents(spark, clean_rows + low_quality_rows)
    words_by_lang = dict(
        quality.build_language_references(docs)
        .select("lang", "reference.words")
        .collect()
    )
    assert "kalathat" in words_by_lang["long"] and words_by_lang["coded"] == []
    assert collect_tuples(quality.drop_low_quality_documents(docs), "doc_id") == [
        row[:1] for row in clean_rows
    ]


@pytest.mark.parametrize("session", ["spark", "cluster_spark"])
def test_unlabelled_document_is_also_scored_against_least_frequent_language(
    request, session
):
    # Simulate each language by adding a unique one-letter prefix to every word.
    def generate_language_text(seed: int, lang: str) -> str:
        return " ".join(lang + word for word in generate_text(seed, 200).split())

    *common_langs, rare_lang = "abcdefghijklmnopqr"
    clean_rows = [
        (n, generate_language_text(n, lang), lang)
        for n, lang in enumerate(common_langs * 11 + [rare_lang] * 10)
    ]
    text = generate_language_text(500, rare_lang)
    expected_kept = {
        (text, None): True,
        (text, "a"): True,
        (text.upper(), None): False,
        (generate_language_text(500, "z"), None): False,
    }
    rows = clean_rows + [(1000 + n, *case) for n, case in enumerate(expected_kept)]
    two_pass_rules = quality.QualityRules(rival_languages=8)
    scored_df = quality.score_quality(
        documents(request.getfixturevalue(session), rows), two_pass_rules
    )
    actual = [kept for _, kept in collect_tuples(scored_df, "doc_id", "kept")]
    assert actual == [True] * len(clean_rows) + list(expected_kept.values())


def test_precomputed_references_filter_another_corpus(spark):
    references_df = quality.build_language_references(documents(spark, CLEAN_ROWS))
    new_docs = documents(
        spark, [(1, generate_text(50, 200)), (2, generate_text(50, 200).upper())]
    )
    assert collect_tuples(
        quality.drop_low_quality_documents(new_docs, references=references_df), "doc_id"
    ) == [(1,)]


def test_filter_decisions_agree_with_ground_truth_labels(spark, medium_study):
    labels_df = spark.read.parquet(f"{medium_study}/labels.parquet")
    scored_df = queries.document_quality(spark, medium_study).join(labels_df, "doc_id")
    pass_rates_df = (
        scored_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    (_, low_quality_pass_rate), (_, clean_pass_rate) = collect_tuples(pass_rates_df)
    assert low_quality_pass_rate <= 0.1 and clean_pass_rate >= 0.99
