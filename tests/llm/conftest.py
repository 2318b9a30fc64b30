"""Shared tokenizer and corpus fixtures."""

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from splicemill.llm.queries import DOCUMENT_VOCABULARY, vocabulary_path
from splicemill.llm.tokens import BroadcastTokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def vocabulary(spark) -> BroadcastTokenizer:
    return BroadcastTokenizer(spark, vocabulary_path(DOCUMENT_VOCABULARY))


@pytest.fixture(scope="session")
def encode():
    """A reference encoder that calls the tokenizer directly on a full text to get its token IDs."""
    tokenizer = Tokenizer.from_file(vocabulary_path(DOCUMENT_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)
