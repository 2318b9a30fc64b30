"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

Large outputs are reduced to checksums so that results can be compared across runs or systems.
Tokenizer files are read from the directory set in the TOKENIZER_DIR environment variable.
"""

import os
import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.llm import (
    alignment,
    chat,
    embeddings,
    extraction,
    infilling,
    mixing,
    packing,
    quality,
    repeats,
    sharding,
    warc,
)
from splicemill.llm.rows import to_utf8_bytes
from splicemill.llm.simhash import simhash_groups
from splicemill.llm.token_pairs import TokenizerPair
from splicemill.llm.token_store import TokenStore
from splicemill.llm.tokens import BroadcastTokenizer
from splicemill.plans.sizing import estimate_input_bytes
from splicemill.plans.tasks import map_batches, map_rows
from splicemill.storage.parquet import materialize_with_metrics
from splicemill.storage.scratch import new_scratch_path

DOCUMENT_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.json"
ALIGNED_VOCABULARIES = "byte_bpe_50k.json", "piece_bpe_32k.model"
STORE_END_ID = 2
PACKING_END_ID = 0
SEQUENCE_TOKENS = 2048
N_SHARDS = 24
MIN_REPEAT_BYTES = 400
PASSAGE_WORDS = 51
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3
MIN_COSINE = 0.98
MIXING_TEMPERATURE = 2.0

MIN_BYTES_PER_CORE = 4 * 2**20

CONVERSATION_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small to give every core a split."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_input_bytes(df) < n_cores * MIN_BYTES_PER_CORE
        else df
    )


def vocabulary_path(name: str) -> str:
    """Return the path of the named tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and checksum."""

    def with_checksums(batches):
        for *metadata, token_lists in (batch.columns for batch in batches):
            ids, offsets = (
                token_lists.values.to_numpy(),
                token_lists.offsets.to_pylist(),
            )
            yield *metadata, [
                zlib.crc32(ids[a:b].astype("<u4")) for a, b in pairwise(offsets)
            ]

    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    tokenizer = BroadcastTokenizer(spark, vocabulary_path(DOCUMENT_VOCABULARY))
    store.write(read_table(spark, folder, "documents"), tokenizer, STORE_END_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(store.documents(), with_checksums, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and report what is removed and kept per document.

    ``has_shared_passage`` is true if over 50 consecutive words also occur in another document.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated = repeats.cut_repeats(
        docs, MIN_REPEAT_BYTES, passage_words=PASSAGE_WORDS
    )
    return deduplicated.selectExpr(
        "doc_id",
        "bigint(ifnull(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (n, span) -> n + span.stop - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "has_shared_passage",
        "make_valid_utf8(string(kept_bytes)) AS kept_text",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents, in id order, to 24 shards of roughly equal byte size."""
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        records, N_SHARDS, F.col("size"), ["doc_id", "text_crc32"]
    )
    shard_exprs = (
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_offset",
    )
    return sharded.selectExpr(*records.columns, *shard_exprs)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's sequence and offset."""
    pieces = split_pieces_with_checksums(read_table(spark, folder, "documents"))
    return packing.pack_pieces(pieces.drop("tokens"), SEQUENCE_TOKENS)


def split_pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit in a sequence and add a CRC32 of their token ids."""
    tokenizer = BroadcastTokenizer(
        docs.sparkSession, vocabulary_path(DOCUMENT_VOCABULARY)
    )
    pieces = packing.split_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, PACKING_END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("tokens"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.98."""
    config = embeddings.NNDescentConfig(threshold=MIN_COSINE)
    return embeddings.embedding_groups(read_table(spark, folder, "embeddings"), config)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a shuffled corpus of equal size, weighting each source by sqrt(total bytes)."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, temperature=MIXING_TEMPERATURE)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by SimHash of 3-word shingles, linking pairs within Hamming distance 3."""
    groups = simhash_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, language reference distances and quality filter result."""
    scored = quality.score_quality(read_table(spark, folder, "documents"))
    return scored.select("doc_id", *quality.RESULT_COLUMNS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extraction.extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply fill-in-the-middle to half the documents and hash each output and its restored text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    restored = infilling.restore_text(F.col("output"), F.col("form"))
    return infilling.fill_in_middle(docs).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC archives, writing large duplicates as revisit records."""
    path = new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, folder, "pages"), path)
    records = warc.read_warc(spark, path, with_payloads=False).records
    return warc.resolve_archived_pages(records).drop("url", "html")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document and score its links against the whole corpus."""
    tokenizers = TokenizerPair(spark, *map(vocabulary_path, ALIGNED_VOCABULARIES))
    docs = read_table(spark, folder, "documents")
    aligned = alignment.align_tokens(
        docs, tokenizers, ["n_a", "n_b", "links", "groups_sha256"]
    )
    with_group_counts = aligned.withColumn("n_groups", F.size("links").cast("long"))
    return alignment.score_links(with_group_counts).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, then decode their tokens and hash the result."""
    tokenizer = chat.load_chat_vocabulary(
        turns.sparkSession, vocabulary_path(CHAT_VOCABULARY)
    )
    trees = chat.format_conversations(turns, tokenizer)
    transcript = (
        r"array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), '')"
    )
    loss_text = "array_join(loss_texts, '')"
    # Parts of a split conversation carry raw text in the hash columns until they are merged below.
    decoded = chat.decode_conversations(trees, tokenizer).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"IF(first_position IS NULL, sha2({transcript}, 256), {transcript}) AS turns_sha256",
        f"bigint(length({loss_text})) AS loss_chars",
        f"IF(first_position IS NULL, sha2({loss_text}, 256), {loss_text}) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "first_position",
    )
    decoded, metrics = materialize_with_metrics(
        decoded, n_parts="count(first_position)"
    )
    unsplit = decoded.filter("first_position IS NULL").drop("first_position")
    if not metrics["n_parts"]:
        return unsplit
    parts = (
        decoded.filter("first_position IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_position")
    )
    return unsplit.union(
        map_rows(parts, _hash_conversation_parts, CONVERSATION_DIGESTS_SCHEMA)
    )


def _hash_conversation_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Hash each conversation's parts incrementally, since SHA-256 digests cannot be merged."""
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for (
            _,
            part_turns,
            transcript,
            part_loss_chars,
            loss_text,
            part_formatted_chars,
            _,
        ) in parts:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            n_turns += part_turns
            loss_chars += part_loss_chars
            formatted_chars += part_formatted_chars
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
