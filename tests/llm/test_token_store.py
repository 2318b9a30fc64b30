"""Tests that the token store round-trips token IDs in order and supports selective reads."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from splicemill.llm import tokens
from splicemill.llm.queries import CHAT_VOCABULARY, DOCUMENT_VOCABULARY, vocabulary_path
from splicemill.llm.token_store import StorageLayout, TokenStore
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


@pytest.fixture(scope="module")
def store(cluster_spark, vocabulary, tmp_path_factory) -> TokenStore:
    token_store = TokenStore(
        cluster_spark, f"{tmp_path_factory.mktemp('store')}/tokens"
    )
    token_store.write(documents(cluster_spark, EDGE_CASE_ROWS), vocabulary, end_id=2)
    return token_store


def collect_token_stream(df) -> list[int]:
    return [token for row in df.orderBy("start").collect() for token in row.token_ids]


@pytest.mark.parametrize("name", [DOCUMENT_VOCABULARY, CHAT_VOCABULARY])
def test_encoder_matches_tokenizer_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 2000)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = tokens.Encoder(tokenizer)
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0aAΣς'sé́1.<|",
        "'re",
        "<|endoftext|>",
        "the ",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(50)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected


def test_documents_round_trip_in_id_order_with_contiguous_offsets(store, encode):
    rows = store.documents().orderBy("start").collect()
    expected = [(doc_id, [*encode(text), 2]) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert sorted(((row.doc_id, row.token_ids) for row in rows), key=str) == sorted(
        expected, key=str
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    offset = 0
    for row in rows:
        assert (row.start, row.n_tokens) == (offset, len(row.token_ids))
        offset += row.n_tokens


def test_files_sorted_by_name_preserve_token_order(store):
    files = sorted(Path(store.path, "tokens").glob("*.parquet"))
    token_lists = [
        ids for file in files for ids in pq.read_table(file)["token_ids"].to_pylist()
    ]
    assert len(files) > 1
    assert [token for ids in token_lists for token in ids] == collect_token_stream(
        store.documents()
    )


def test_token_range_matches_slice_of_full_stream(store):
    stream = collect_token_stream(store.documents())
    for start, stop in [
        (0, 1),
        (5, 5),
        (150, 4000),
        (len(stream) - 3, 10**9),
        (10**8, 10**9),
    ]:
        assert (
            collect_token_stream(store.token_range(start, stop)) == stream[start:stop]
        )


def test_metadata_reads_use_predicate_pushdown_and_column_pruning(store, capsys):
    store.metadata().filter("doc_id = 7").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan
    assert "token_ids" not in plan


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_sets_encoding_row_groups_and_page_index(
    spark, vocabulary, tmp_path, encoding, stored_as
):
    docs = documents(spark, [(n, generate_text(n, 400)) for n in range(90)])
    layout = StorageLayout(
        encoding, row_group_bytes=20_000, page_bytes=4000, page_rows=4
    )
    TokenStore(spark, str(tmp_path)).write(docs, vocabulary, 2, layout)
    footers = [pq.read_metadata(file) for file in tmp_path.glob("tokens/*.parquet")]
    assert max(footer.num_row_groups for footer in footers) > 1
    row_group = footers[0].row_group(0)
    token_ids_column = row_group.column(row_group.num_columns - 1)
    assert stored_as in token_ids_column.encodings and token_ids_column.has_offset_index
    assert row_group.column(0).has_column_index


def test_write_fails_if_store_already_exists(store, odd_docs, vocabulary):
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(odd_docs, vocabulary, 2)
