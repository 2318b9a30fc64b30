"""Test that the fill-in-the-middle transform matches a pure-Python reference and is reversible."""

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from splicemill.llm import queries
from splicemill.llm.infilling import (
    OUTPUT_TYPES,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from tests.comparing import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}
# Synthetic texts containing full or partial sentinels.
SENTINEL_LIKE_TEXTS = [
    "a <P> b",
    "<M>",
    "< P> <S <\nM> > <",
    "\xa0ÿ\x85 \\0 \\1  ",
    "\n\n日本\n語 🙂",
]


def reference_infill(
    doc_id: int | None, text: str | None, config: InfillingConfig = InfillingConfig()
) -> tuple:
    text = text or ""
    units = re.findall(PATTERNS[config.unit], text)
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.marks)
        or draws[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, stop = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:stop], units[stop:])
    )
    segments = {"p": config.prefix_mark + prefix, "s": config.suffix_mark + suffix}
    segments["m"] = config.middle_mark + middle
    form = "spm" if draws[3] % 100 < config.spm_percent else "psm"
    return len(units), form, len(prefix), len(middle), "".join(map(segments.get, form))


@pytest.mark.parametrize(
    "plan",
    [
        InfillingConfig(),
        InfillingConfig("word", 100, 50),
        InfillingConfig("line", 100, 0, seed=1),
        InfillingConfig("character", 100, 100, 2, "«pre»", "«suf»", "«mid»"),
    ],
)
def test_edge_case_texts_match_reference_and_round_trip(spark, plan):
    rows = EDGE_CASE_ROWS + list(enumerate(SENTINEL_LIKE_TEXTS * 8, 100))
    restored_col = restore_text(F.col("output"), F.col("form"), plan)
    result_df = fill_in_middle(documents(spark, rows), plan).select(
        "doc_id", *OUTPUT_TYPES, restored_col
    )
    expected = [
        (doc_id, *reference_infill(doc_id, text, plan), text or "")
        for doc_id, text, *_ in rows
    ]
    assert sorted(collect_tuples(result_df), key=str) == sorted(expected, key=str)


def test_multi_megabyte_text_matches_reference(spark):
    rows = [(1, "short"), (2, generate_text(2, 1000) * 700), (3, "also short")]
    config = InfillingConfig(percent=100)
    result_df = fill_in_middle(documents(spark, rows).coalesce(1), config)
    assert collect_tuples(result_df, "doc_id", *OUTPUT_TYPES) == [
        (row[0], *reference_infill(*row, config)) for row in rows
    ]


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>", "<M>"), ("ab", "bc", "d"), ("", "a", "b")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="Marks"):
        InfillingConfig("word", 50, 50, 0, *marks)


def test_infilled_documents_query_matches_reference(spark, small_study):
    expected = []
    for row in (
        pq.read_table(f"{small_study}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        *metadata, output = reference_infill(row["doc_id"], row["text"])
        digests = (sha256(text.encode()).hexdigest() for text in (output, row["text"]))
        expected.append((row["doc_id"], *metadata, *digests))
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert collect_tuples(queries.infilled_documents(spark, small_study)) == expected
