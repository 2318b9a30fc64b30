"""Test that a text longer than the operators' chunk size is still processed as one document."""

import numpy as np
import pytest

from splicemill.llm import packing, quality, repeats, simhash
from splicemill.llm.token_store import TokenStore
from splicemill.storage.parquet import materialize
from tests.comparing import collect_tuples
from tests.llm.corpora import documents, generate_text
from tests.llm.test_quality import reference_counts
from tests.llm.test_simhash import reference_fingerprint

SUFFIX_TEXT = generate_text(1, 100)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    long_text = f"{generate_text(2, 700_000)}({SUFFIX_TEXT}"
    assert len(long_text.encode()) > 4 * 2**20
    return [generate_text(3, 60), long_text, f"[{SUFFIX_TEXT}"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return materialize(
        documents(spark, list(enumerate(texts))).coalesce(1).orderBy("doc_id")
    )


def test_token_store_and_splitting_preserve_all_tokens(
    docs, texts, vocabulary, encode, tmp_path
):
    expected = [[*encode(text), 2] for text in texts]
    store = TokenStore(docs.sparkSession, f"{tmp_path}/store")
    store.write(docs, vocabulary, 2)
    assert (
        store.documents().toArrow().sort_by("doc_id").columns[-1].to_pylist()
        == expected
    )
    pieces = collect_tuples(
        packing.split_into_pieces(docs, vocabulary, 2048, 2),
        "doc_id",
        "piece",
        "tokens",
    )
    assert (
        b"".join(row[2] for row in pieces)
        == np.concatenate(expected).astype("<u4").tobytes()
    )


def test_quality_counts_and_simhash_match_reference(docs, texts):
    counts = collect_tuples(
        quality.score_quality(docs), "doc_id", *quality.COUNT_COLUMNS, "base_failed"
    )
    assert counts == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert simhash.compute_simhash(texts[1].encode(), 3) == reference_fingerprint(
        texts[1]
    )


def test_removes_duplicate_passage_at_end_of_text(docs, texts):
    deduplicated = collect_tuples(
        repeats.drop_repeated_passages(docs, min_words=51), "doc_id", "text"
    )
    assert deduplicated == [
        (doc_id, text.removesuffix(SUFFIX_TEXT)) for doc_id, text in enumerate(texts)
    ]
