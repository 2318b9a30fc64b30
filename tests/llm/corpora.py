"""Synthetic text, and documents covering the edge cases that the operators support."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.made_up import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

FUNCTION_WORDS = {
    "en": "the of and to in is that it".split(),
    "de": "der die und zu das von".split(),
}
SYLLABLES = "ba ro mi ten sul ka lo ver é ün na pe dor shi gam tu".split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random words, about a third of them function words of ``lang``."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.35 else pseudoword
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples with optional lang and source fields."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return make_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(3)


EDGE_CASE_ROWS = [
    *((n, generate_text(n, 60 + 9 * n)) for n in range(12)),
    (20, None),
    (21, ""),
    (22, " \t\n\x0b\x0c\r"),
    (23, "One"),
    (24, "İSTANBUL ΟΔΟΣ Straße é ́x 日本語 🙂 a b\x00c it's <|endoftext|> 2024"),
    (25, generate_text(25, 30_000)),
    (26, "x" * 3000),
    (-(2**62), generate_text(27, 70), None, None),
    (None, generate_text(28, 70)),
    (None, None, None, None),
    (30, generate_text(30, 80)),
    (30, generate_text(30, 80)),
    (30, generate_text(31, 80)),
    (32, generate_text(3, 87)),
]
