"""Store a tokenized corpus as Parquet list columns, optimized for selective reads.

``tokens/`` has one row per document, in files (parts) range-partitioned by ``doc_id``.
``manifest/`` has one row per part with its global token offset. It is written last, so a store
without a manifest is incomplete. Row offsets are relative to the start of their part, which lets
all parts be written in parallel.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.llm.rows import to_valid_text
from splicemill.llm.tokens import BroadcastTokenizer, encode_documents
from splicemill.plans.sizing import broadcast_if_small
from splicemill.plans.tasks import map_batches
from splicemill.storage.parquet import load

TOKENS_SCHEMA = "doc_id long, part int, part_start long, part_stop long, n_tokens long, token_ids array<int>"
MANIFEST_SCHEMA = "part int, n_documents long, part_tokens long, tokens_before long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and size settings, which determine the I/O needed to read one document.

    Dictionary encoding packs token ids into as few bits as the vocabulary needs. The other columns
    are increasing or small, so they are always delta-encoded. Every page is listed in the file's
    page index.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 512 * 2**10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large, so check the page size earlier than the default of 100 rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class TokenStore:
    """Write a token store at ``path``, or read documents, metadata or a token range from it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(
        self,
        docs: DataFrame,
        tokenizer: BroadcastTokenizer,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize each ``text``, append ``end_id`` and write the ids; the path must not exist.

        A null or empty text yields only ``end_id``. Null ``doc_id`` values sort first. Rows with
        the same ``doc_id``, including exact duplicates, are all stored, ordered by text hash.
        Other columns are ignored, and an empty input produces an empty store. Texts are never
        truncated, so each must fit in a task's memory.
        """

        def tokenize_partition(batches):
            tokens_written = 0
            for batch, token_ids, offsets in encode_documents(
                batches, tokenizer, end_id
            ):
                part_offsets = tokens_written + offsets
                token_lists = pa.ListArray.from_arrays(offsets, token_ids)
                yield batch["doc_id"], batch["part"], part_offsets[:-1], part_offsets[
                    1:
                ], np.diff(offsets), token_lists
                tokens_written = part_offsets[-1]

        sorted_docs = (
            docs.select(F.col("doc_id").cast("long"), to_valid_text().alias("text"))
            .withColumn("tie", F.xxhash64("text"))
            .repartitionByRange("doc_id", "tie")
            .sortWithinPartitions("doc_id", "tie")
            .select("doc_id", "text", F.spark_partition_id().alias("part"))
        )
        tokenized = map_batches(sorted_docs, tokenize_partition, TOKENS_SCHEMA)
        tokenized.write.options(**layout.options()).parquet(f"{self.path}/tokens")

        by_part = self._tokens().groupBy("part")
        part_totals = by_part.agg(
            F.count("*").alias("n_documents"), F.sum("n_tokens").alias("part_tokens")
        )
        tokens_before = F.expr("sum(part_tokens) OVER (ORDER BY part) - part_tokens")
        part_totals.withColumn("tokens_before", tokens_before).write.parquet(
            f"{self.path}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to skip files, row groups and pages.
        """
        return self._placed(self._tokens())

    def metadata(self) -> DataFrame:
        """Return the same rows as ``documents``, without reading the ``token_ids`` column."""
        return self.documents().drop("token_ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``documents`` sliced to the global token range ``[start, stop)``."""
        part_bounds = (
            self._manifest()
            .filter(f"tokens_before < {stop} AND tokens_before + part_tokens > {start}")
            .selectExpr(
                "min(part)", "min(tokens_before)", "max(part)", "max(tokens_before)"
            )
        )
        first_part, first_offset, last_part, last_offset = part_bounds.first()
        if first_part is None or stop <= start:
            return self.documents().limit(0)
        overlapping_docs = self._tokens().filter(
            f"(part > {first_part} OR part = {first_part} AND part_stop > {start - first_offset})"
            f" AND (part < {last_part} OR part = {last_part} AND part_start < {stop - last_offset})"
        )
        start_expr = f"greatest(start, {start})"
        length_expr = f"least(start + n_tokens, {stop}) - {start_expr}"
        return self._placed(overlapping_docs).selectExpr(
            "doc_id",
            f"{start_expr} AS start",
            f"{length_expr} AS n_tokens",
            f"slice(token_ids, int({start_expr} - start + 1), int({length_expr})) AS token_ids",
        )

    def _tokens(self) -> DataFrame:
        return load(self.spark, TOKENS_SCHEMA, f"{self.path}/tokens")

    def _manifest(self) -> DataFrame:
        return load(self.spark, MANIFEST_SCHEMA, f"{self.path}/manifest")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        return tokens.join(broadcast_if_small(self._manifest()), "part").selectExpr(
            "doc_id", "tokens_before + part_start AS start", "n_tokens", "token_ids"
        )
