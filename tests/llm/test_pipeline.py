"""Tests for each corpus pipeline stage and the output digests of the built-in queries."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from splicemill.llm import queries
from splicemill.storage.parquet import materialize
from tests.comparing import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_repeats import brute_force_cut_repeats, brute_force_passages
from tests.llm.test_simhash import reference_fingerprint


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(small_study) -> dict[int, str]:
    table = pq.read_table(f"{small_study}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_pipeline_stages_remove_injected_defects(spark, encode, tmp_path):
    passage = generate_text(100, 90)
    long_text = generate_text(101, 2000)
    injected_rows = [
        (100, long_text),
        (101, f"{long_text} Added."),
        (102, long_text.upper()),
        (103, f"{generate_text(103, 80)}({passage})"),
        (104, f"[{passage}]{generate_text(104, 80)}"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + injected_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs, str(tmp_path)))
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    filtered, deduplicated, trimmed, mixed = (
        collect_tuples(output, "doc_id", "text") for output in outputs[:-1]
    )

    assert {row[0] for row in EDGE_CASE_ROWS + injected_rows} - set(dict(filtered)) == {
        20,
        21,
        22,
        23,
        24,
        26,
        102,
    }
    assert set(dict(filtered)) - set(dict(deduplicated)) == {32, 101}
    assert len(deduplicated) == len(filtered) - 3
    assert set(trimmed) - set(deduplicated) == {
        (103, f"{generate_text(103, 80)}()"),
        (104, f"[]{generate_text(104, 80)}"),
    }
    assert outputs[2].where("n_chars <> length(text)").isEmpty()
    assert set(mixed) < set(trimmed) and len(set(mixed)) < len(mixed)

    expected = [
        (doc_id, checksum(ids[start : start + 2048]))
        for doc_id, ids in ((doc_id, [*encode(text), 0]) for doc_id, text in mixed)
        for start in range(0, len(ids), 2048)
    ]
    assert sorted(
        collect_tuples(outputs[-1], "doc_id", "ids_crc32"), key=str
    ) == sorted(expected, key=str)
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == collect_tuples(
        outputs[-1]
    )


def test_removes_repeats_over_fifty_words_regardless_of_word_length(spark):
    # Synthetic passages of single letters (the shortest possible words) and numbered words.
    letters = " ".join("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXY")
    lines = "\n".join(f"é{n}" for n in range(54))
    fifty_words = " ".join(f"w{n}" for n in range(50))
    rows = [
        (n, f"a{n}a {text} z{n}z")
        for n, text in enumerate([letters, lines, fifty_words] * 2)
    ]
    trimmed_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, [*rows, (6, letters)]), ""
    )
    expected = [
        (n, text if fifty_words in text else f"a{n}a  z{n}z") for n, text in rows
    ]
    assert collect_tuples(trimmed_df, "doc_id", "text") == expected


def test_stored_tokens_query_matches_reference(spark, small_study, texts, encode):
    ids = [[*encode(text), 2] for text in texts.values()]
    offsets = np.cumsum([0, *map(len, ids)])
    expected = list(zip(texts, offsets, map(len, ids), map(checksum, ids)))
    assert collect_tuples(queries.stored_tokens(spark, small_study)) == expected


def test_repeated_passages_query_matches_brute_force(spark, small_study, texts):
    expected = [
        (
            doc_id,
            n_bytes := len(texts[doc_id].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_cut_repeats(
            list(texts.items()), 400
        )
    ]
    actual = collect_tuples(queries.repeated_passages(spark, small_study))
    assert [row[:5] for row in actual] == sorted(expected)
    shared_flags = [
        is_shared for *_, is_shared in brute_force_passages(list(texts.items()), 51)
    ]
    assert any(shared_flags) and [row[5] for row in actual] == shared_flags
    assert all(row[6] == texts[row[0]] for row in actual if not row[2])


def test_shard_and_simhash_queries_match_reference(spark, small_study, texts):
    shards = collect_tuples(
        queries.balanced_shards(spark, small_study), "doc_id", "size", "text_crc32"
    )
    assert shards == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    fingerprints = collect_tuples(
        queries.simhash_duplicates(spark, small_study), "doc_id", "fingerprint"
    )
    assert fingerprints == [
        (doc_id, f"{reference_fingerprint(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize(
    "query", [queries.balanced_shards, queries.mixed_sources, queries.document_quality]
)
def test_native_query_plans_have_no_python_operators(spark, small_study, query, capsys):
    query(spark, small_study).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cartesian")
    )
