"""Tests suffix-array repeat detection against a brute-force sliding-window search."""

import random
import re
from collections import Counter, defaultdict

import pytest

from splicemill.llm import repeats, suffix_array
from splicemill.llm.repeat_search import RepeatSearch, coverage
from splicemill.llm.suffix_array import ByteAlphabet, Segment, WordAlphabet
from tests.comparing import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def brute_force_cut_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    window_counts = Counter(
        text[i : i + window] for _, text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [run.span() for run in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return sorted(results, key=str)


def brute_force_passages(rows: list[tuple], n_words: int) -> list[tuple]:
    """Remove repeated word n-grams from each text and flag those sharing one with another doc_id."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    doc_ids_by_ngram = defaultdict(list)
    ngrams_per_doc = []
    for doc_id, text in texts:
        words = list(re.finditer(rb"\S+", text))
        spans = [
            (first.start(), last.end())
            for first, last in zip(words, words[n_words - 1 :])
        ]
        ngrams_per_doc.append(
            [(start, end, b" ".join(text[start:end].split())) for start, end in spans]
        )
        for *_, ngram in ngrams_per_doc[-1]:
            doc_ids_by_ngram[ngram].append(doc_id)
    results = []
    for (doc_id, text), ngrams in zip(texts, ngrams_per_doc):
        removed_offsets = {
            i
            for start, end, ngram in ngrams
            if len(doc_ids_by_ngram[ngram]) > 1
            for i in range(start, end)
        }
        kept_text = bytes(
            byte for i, byte in enumerate(text) if i not in removed_offsets
        ).decode()
        results.append(
            (
                doc_id,
                kept_text,
                any(len(set(doc_ids_by_ngram[ngram])) > 1 for *_, ngram in ngrams),
            )
        )
    return results


def brute_force_repeat_groups(rows: list[tuple], window: int) -> list[tuple]:
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in ((doc_id, text.encode()) for doc_id, text in rows):
        for start in range(len(text)):
            for end in range(start + window, len(text) + 1):
                occurrences_by_substring[text[start:end]].append(
                    (
                        (doc_id, start),
                        text[max(start - 1, 0) : start],
                        text[end : end + 1],
                    )
                )
    groups = []
    for substring, occurrences in occurrences_by_substring.items():
        positions, *contexts = zip(*occurrences)
        if len(positions) > 1 and all(
            b"" in context or len(set(context)) > 1 for context in contexts
        ):
            groups.append((len(substring), len(positions), sorted(positions)))
    return sorted(groups)


def cut(spark, rows: list[tuple], *args: int) -> list[tuple]:
    result_rows = repeats.cut_repeats(documents(spark, rows), *args).collect()
    result_tuples = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    return sorted(result_tuples, key=str)


def make_near_duplicates(seed: int, count: int, alphabet: str) -> list[tuple]:
    rng = random.Random(seed)
    original = rng.choices(alphabet, k=260)
    rows = []
    for doc_id in range(count):
        variant = original[rng.randrange(60) : rng.randrange(150, 260)]
        for _ in range(rng.randrange(4)):
            variant[rng.randrange(len(variant))] = rng.choice(alphabet) * rng.randrange(
                3
            )
        rows.append((doc_id, "".join(variant)))
    return rows


def test_cut_repeats_matches_brute_force_on_edge_case_rows(spark):
    assert cut(spark, EDGE_CASE_ROWS) == brute_force_cut_repeats(EDGE_CASE_ROWS, 400)


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    passage, other_passage, split_passage = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(3)
    )
    rows = [
        (1, f"<{passage[:400]}>{other_passage[:399]}!"),
        (2, f"[{passage[:400]}]{other_passage[:399]}?"),
        (3, split_passage[:300]),
        (4, split_passage[300:600]),
        (5, split_passage[:600]),
    ]
    assert [spans for _, spans, _ in cut(spark, rows)] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, "abcdefghij"), (11, "ab"), (64, "aé日")]
)
def test_cut_repeats_matches_brute_force_on_near_duplicates_and_periodic_text(
    spark, window, alphabet
):
    rows = [
        *make_near_duplicates(window, 40, alphabet),
        (50, "xyz" * 40 + "Q"),
        (51, "w" * window),
    ]
    assert cut(spark, rows, window) == brute_force_cut_repeats(rows, window)


def test_splitting_skewed_buckets_does_not_change_results(cluster_spark):
    rows = make_near_duplicates(5, 60, "abc")
    rows += rows[:1] * 5
    assert cut(cluster_spark, rows, 90, 2) == brute_force_cut_repeats(rows, 90)


def test_segments_of_sliced_text_cover_each_window_exactly_once(monkeypatch):
    monkeypatch.setattr(suffix_array, "WINDOWS_PER_SLICE", 70)
    text = generate_text(1, 40).encode() * 3
    anchor_offsets, starts = defaultdict(set), []
    for start, anchor, stop in suffix_array.split_into_segments(text, 40, 30):
        for i in range(start, stop - 39):
            anchor_offsets[text[i : i + 40]].add(anchor - i)
            starts.append(i)
    assert starts == list(range(len(text) - 39))
    assert all(
        len(offsets) == 1 and 0 <= min(offsets) < 30
        for offsets in anchor_offsets.values()
    )


def test_maximal_repeats_include_nested_but_not_left_extendable_matches():
    texts = [b"1abANCHORxy1", b"2abANCHORxy2", b"3abANCHORz33", b"44cANCHORxy4"]
    segments = [Segment(text, lead=3, copies=1) for text in texts]
    actual = {
        texts[suffixes[first][0]][suffixes[first][1] :][:length]: sorted(
            segment_index for segment_index, _ in suffixes[first:stop]
        )
        for suffixes, intervals in suffix_array.find_maximal_repeats(segments, 6)
        for length, first, stop in intervals
    }
    assert actual == {
        b"abANCHORxy": [0, 1],
        b"abANCHOR": [0, 1, 2],
        b"ANCHORxy": [0, 1, 3],
        b"ANCHOR": [0, 1, 2, 3],
    }


def test_repeat_groups_report_full_passages_with_all_occurrences(spark):
    long_passage = generate_text(1, 500)
    short_passage = generate_text(2, 70)
    rows = [(n, f"{'-' * n}{n}{long_passage}{n}") for n in range(5)] + [
        (9, f"({short_passage})[{short_passage}]")
    ]
    positions_by_group = defaultdict(list)
    for row in repeats.repeat_groups(documents(spark, rows)).collect():
        positions_by_group[row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert {
        group: sorted(positions) for group, positions in positions_by_group.items()
    } == {
        (len(long_passage.encode()), 5): [(n, n + 1) for n in range(5)],
        (len(short_passage.encode()), 2): [
            (9, 1),
            (9, len(short_passage.encode()) + 3),
        ],
    }


def test_dropping_passages_respects_utf8_character_boundaries(spark):
    passage = generate_text(1, 80)
    # In UTF-8, the characters before the passage share a suffix and those after it share a prefix.
    rows = [
        (1, f"aé{passage}日b"),
        (2, f"cũ{passage}旦d"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "é"),
    ]
    trimmed_df = repeats.drop_repeated_passages(documents(spark, rows))
    assert collect_tuples(trimmed_df, "doc_id", "text") == [
        (1, "ab"),
        (2, "cd"),
        (4, None),
        (5, ""),
        (6, "é"),
    ]


@pytest.mark.parametrize("max_bucket", [1000, 3])
def test_repeat_groups_match_brute_force_maximal_repeats(spark, max_bucket):
    rows = [
        *make_near_duplicates(1, 8, "abcdefghij"),
        (8, "xyz" * 20 + "Q"),
        (9, "=" * 45),
    ]
    rows += rows[:1]
    positions_by_group = defaultdict(list)
    for row in repeats.repeat_groups(documents(spark, rows), 40, max_bucket).collect():
        positions_by_group[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    groups = sorted(
        (*group[1:], sorted(positions))
        for group, positions in positions_by_group.items()
    )
    assert groups == brute_force_repeat_groups(rows, 40)


@pytest.mark.parametrize(("n_words", "max_bucket"), [(51, 1000), (24, 2)])
def test_removes_repeated_word_ngrams_regardless_of_whitespace(
    spark, n_words, max_bucket
):
    rng = random.Random(3)
    words = {"a": "a", "b": "é", "c": "interminable", "d": "interminably"}
    rows = [
        (
            doc_id,
            "".join(rng.choice([" "] * 30 + ["\n", "\t "]) + words[c] for c in letters),
        )
        for doc_id, letters in [
            *make_near_duplicates(n_words, 25, "abcd"),
            (30, "abc" * 40),
            (31, ""),
        ]
    ]
    docs = documents(spark, rows)
    expected = brute_force_passages(rows, n_words)
    trimmed_df = repeats.drop_repeated_passages(docs, 10**6, max_bucket, n_words)
    assert collect_tuples(trimmed_df, "doc_id", "text") == [row[:2] for row in expected]
    flagged_df = repeats.cut_repeats(docs, 10**6, max_bucket, n_words)
    assert collect_tuples(flagged_df, "doc_id", "has_shared_passage") == [
        row[::2] for row in expected
    ]
    assert expected[-2] == (30, rows[-2][1][0], False)


@pytest.mark.parametrize(
    ("alphabet", "period"),
    [(ByteAlphabet, "="), (ByteAlphabet, "=" * 30 + "\n"), (WordAlphabet, "a ")],
)
def test_periodic_text_does_not_cause_row_explosion(alphabet, period):
    text = period.encode() * (10**6 // len(period))
    assert len(RepeatSearch(alphabet, 400, 1, coverage).locate(text, 300)) < 100
