"""Tests that every operator and pipeline stage handles empty input and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from splicemill.llm import (
    alignment,
    embeddings,
    extraction,
    infilling,
    mixing,
    quality,
    queries,
    repeats,
    sharding,
    simhash,
    warc,
)
from splicemill.llm.token_pairs import TokenizerPair
from splicemill.llm.token_store import TokenStore
from splicemill.llm.tokens import BroadcastTokenizer
from splicemill.storage.scratch import new_scratch_path
from tests.llm.corpora import EDGE_CASE_ROWS

CONFLICTING_COLUMNS = [
    *"row key data size words length rank count bucket node part copy draw spans tie".split(),
    *"shard SLOT kept n_words reference fingerprint kept_bytes offset tokens _salt _range".split(),
    *"digest result FORM output page payload content original serial links link".split(),
    "with.dot and `tick`",
]


def stored_tokens(docs):
    spark = docs.sparkSession
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        docs,
        BroadcastTokenizer(spark, queries.vocabulary_path(queries.DOCUMENT_VOCABULARY)),
        2,
    )
    return store.documents()


def archived_pages(pages):
    path = new_scratch_path(pages.sparkSession, "archives")
    warc.write_warc(pages, path)
    return warc.resolve_archived_pages(warc.read_warc(pages.sparkSession, path).records)


def scored_links(docs):
    paths = map(queries.vocabulary_path, queries.ALIGNED_VOCABULARIES)
    tokenizers = TokenizerPair(docs.sparkSession, *paths)
    return alignment.score_links(alignment.align_tokens(docs, tokenizers))


def as_operator(stage):
    return lambda docs: stage(docs.sparkSession, docs, "")


OPERATORS = {
    "token_store": stored_tokens,
    "cut_repeats": repeats.cut_repeats,
    "repeat_groups": repeats.repeat_groups,
    "sharding": lambda docs: sharding.assign_shards(
        docs, 3, sharding.record_size(), ["text", "doc_id"]
    ),
    "embeddings": embeddings.embedding_groups,
    "mixing": mixing.mix_sources,
    "simhash": simhash.simhash_groups,
    "quality": quality.score_quality,
    "extraction": extraction.extract_main_text,
    "chat": queries.conversation_digests,
    "infilling": infilling.fill_in_middle,
    "warc": archived_pages,
    "alignment": scored_links,
} | {name: as_operator(stage) for name, stage in corpus_pipeline.STAGES}


@pytest.fixture(scope="module")
def results(odd_docs, request):
    """Yield futures for each selected operator on edge-case, extra-column and empty inputs."""
    base_df = odd_docs.filter("doc_id IS DISTINCT FROM 25").selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        "doc_id AS page_id",
        "source AS url",
        "text AS html",
        "doc_id AS vec_id",
        "array(double(doc_id % 3), 1D) AS embedding",
        "1 AS label",
        "doc_id % 5 AS conv_id",
        "doc_id AS turn",
        "lang AS role",
    )
    wide_df = base_df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_names = {item.callspec.params["name"] for item in test_items}
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, case): pool.submit(
                lambda transform, df: transform(df).toArrow(), operator, input_df
            )
            for name, operator in OPERATORS.items()
            if name in selected_names
            for case, input_df in {
                "plain": base_df,
                "wide": wide_df,
                "empty": base_df.limit(0),
            }.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(results, name):
    base_table = results[name, "plain"].result()
    wide_table = results[name, "wide"].result()
    assert base_table.num_rows > 0
    assert sorted(
        map(str, wide_table.select(base_table.column_names).to_pylist())
    ) == sorted(map(str, base_table.to_pylist()))
    passthrough_table = wide_table.drop_columns(base_table.column_names)
    assert all(
        set(column.to_pylist()) == {"mine"} for column in passthrough_table.columns
    )
    if "source" in base_table.column_names:
        assert {name.lower() for name in CONFLICTING_COLUMNS} <= {
            name.lower() for name in wide_table.column_names
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(results, name):
    empty_table = results[name, "empty"].result()
    assert empty_table.num_rows == 0
    assert empty_table.column_names == results[name, "plain"].result().column_names


@pytest.mark.parametrize(
    "name",
    "token_store cut_repeats sharding simhash quality infilling warc alignment".split(),
)
def test_preserves_row_count(results, name):
    assert results[name, "plain"].result().num_rows == len(EDGE_CASE_ROWS) - 1
