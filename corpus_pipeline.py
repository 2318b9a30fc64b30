"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the document schema, so they can be run alone or in a different order. Extra
columns pass through them unchanged regardless of name, and empty input yields empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.llm import mixing, packing, quality, queries, repeats, simhash
from splicemill.storage.parquet import materialize_result

# About fifty words: long enough that prose does not repeat it by chance.
MIN_PASSAGE_BYTES = 300
# A span of more than fifty words counts as a passage even if it is below MIN_PASSAGE_BYTES.
MIN_PASSAGE_WORDS = 51


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical of their language.

    Null and empty texts are dropped. A null language is treated as the closest match, and duplicate
    rows are kept or dropped together. Each text is evaluated whole and must fit in task memory.
    """
    return quality.drop_low_quality_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null ids sort last. Duplicate rows form one group, as do all texts without words. Each text is
    fingerprinted whole and must fit in task memory.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of the remaining duplicate passages and recompute ``n_chars``.

    Fully duplicated texts are dropped, including long duplicate rows. Null and empty texts are
    kept. Each text is searched whole and must fit in task memory.
    """
    deduped_df = repeats.drop_repeated_passages(
        docs, MIN_PASSAGE_BYTES, min_words=MIN_PASSAGE_WORDS
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources by temperature sampling and shuffle. Copies keep their document's id.

    Null counts as a separate source, sources with no text are dropped, and duplicate rows are each
    replicated. Each text is weighted by its full byte length and must fit in task memory.
    """
    return mixing.mix_sources(
        docs, temperature=queries.MIXING_TEMPERATURE, annotate=False
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document copy into pieces and assign each piece a position in a sequence.

    A null or empty text yields only the end token. The id is the only document column retained.
    A long text is split into as many pieces as needed, but must fit in task memory.
    """
    packed_df = packing.pack_pieces(
        queries.split_pieces_with_checksums(docs), queries.SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("tokens").columns, "tokens")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
