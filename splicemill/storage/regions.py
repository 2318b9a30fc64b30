"""A position-sorted gzip TSV export with an index for region queries.

The files are block gzip (BGZF), so any gzip tool can read them. Records are grouped into *chunks*:
consecutive records of one sequence that fill a block. The index has one row per chunk, with its
genomic interval and byte range.
"""

import gzip
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.errors import MissingInputError
from splicemill.functions import tsv
from splicemill.plans.intervals import join_overlapping
from splicemill.plans.tasks import to_column_batches, map_batches, iter_tuples
from splicemill.schemas import (
    JUNCTION_COLUMNS,
    JUNCTION_KEY_FIELDS,
    column_names,
    column_types,
)
from splicemill.sources.tsv import parse_records, read_tsv
from splicemill.storage import bgzf, binary, filesystem, parquet, ranges
from splicemill.storage.commits import list_commits, new_commit
from splicemill.storage.scratch import scratch_scope

SUFFIX = ".tsv.gz"
CHUNK_BYTES = bgzf.BLOCK_BYTES
CHUNKS_PER_BATCH = 64
# Matching chunks in the same file range of this size are read by one task.
READ_RANGE_BYTES = 4 * 2**20

_CHUNK_SCHEMA = f"{JUNCTION_KEY_FIELDS}, n_records bigint, offset bigint, size bigint"
INDEX_SCHEMA = f"{_CHUNK_SCHEMA}, file_name string"


class IndexedExport:
    """An indexed export of rows with ``seqname``, ``start_pos`` and ``end_pos`` columns.

    Each write creates ``<root>/<run>/data`` and ``index``, atomically superseding the previous run.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema

    def write(self, rows: DataFrame) -> None:
        """Export the rows, globally sorted in file name order, with a header in each file.

        Nulls are written as empty fields and empty strings as ``""``, so all values round-trip.
        """
        columns = column_names(self.schema)
        chunk_bytes = CHUNK_BYTES
        header = bgzf.compress(tsv.format_header(columns))
        record_expr = tsv.record(column_types(self.schema), quote_empty=True)
        sorted_df = rows.orderBy(
            *JUNCTION_COLUMNS,
            *(name for name in columns if name not in JUNCTION_COLUMNS),
        )
        compressed_df = map_batches(
            sorted_df.selectExpr(
                *JUNCTION_COLUMNS, rf"binary(concat({record_expr}, '\n')) AS line"
            ),
            lambda batches: to_column_batches(
                _iter_chunks(batches, len(header), chunk_bytes), CHUNKS_PER_BATCH
            ),
            f"{_CHUNK_SCHEMA}, data binary",
        )
        with scratch_scope(self.spark), new_commit(
            self.spark, self.root, "run", "export"
        ) as run_dir:
            # Build the data files and the index from one materialized table so they are consistent.
            chunks_df, metrics = parquet.materialize_with_metrics(
                compressed_df.withColumn("part", F.spark_partition_id()),
                n_parts="ifnull(max(part), 0) + 1",
            )
            header_and_eof_df = self.spark.range(metrics["n_parts"]).selectExpr(
                "int(id)",
                f"stack(2, 0L, X'{header.hex()}', NULL, X'{bgzf.EOF_BLOCK.hex()}')",
            )
            blocks_df = (
                chunks_df.select("part", "offset", "data")
                .union(header_and_eof_df)
                .repartitionById(metrics["n_parts"], "part")
                .sortWithinPartitions(F.asc_nulls_last("offset"))
            )
            binary.write_binary_parts(blocks_df.select("data"), f"{run_dir}/data")
            binary.rename_part_files(self.spark, f"{run_dir}/data", SUFFIX)
            file_name = f"printf('part-%05d{SUFFIX}', part) AS file_name"
            chunks_df.selectExpr(*column_names(_CHUNK_SCHEMA), file_name).write.parquet(
                f"{run_dir}/index"
            )

    def folder(self) -> str:
        """Return the current run's directory."""
        commits = list_commits(self.spark, self.root)
        if not commits:
            raise MissingInputError(f"No indexed export is stored in {self.root}")
        return commits[-1].path

    def index(self) -> DataFrame:
        """Return the current run's index."""
        return parquet.load(self.spark, INDEX_SCHEMA, f"{self.folder()}/index")

    def lookup(self, regions: DataFrame) -> DataFrame:
        """Join each region (``seqname``, ``region_start``, ``region_end``) to its overlapping rows.

        Bounds are inclusive, and a row that spans the whole region also matches. Regions with no
        matches, a null or reversed bounds produce no output. Other region columns are preserved,
        unless the export has a column of the same name. Only chunks that overlap a region are
        read, each once regardless of how many regions it overlaps.
        """
        run_dir = self.folder()
        bounds = ("region_start", "region_end")
        value_columns = [
            name for name in column_names(self.schema) if name != "seqname"
        ]
        regions = parquet.materialize(
            regions.drop(*value_columns).filter("region_start <= region_end")
        )
        if ranges.can_open(self.spark, run_dir):
            index_df = parquet.load(self.spark, INDEX_SCHEMA, f"{run_dir}/index")
            intervals_df = regions.select("seqname", *bounds)
            chunks_df = join_overlapping(
                index_df, ("start_pos", "end_pos"), intervals_df, bounds, ["seqname"]
            )
            rows = self._read_chunks(
                f"{filesystem.qualify_path(self.spark, run_dir)}/data", chunks_df
            )
        else:
            rows = read_tsv(
                self.spark, f"{run_dir}/data", self.schema, quoted_empty_is_text=True
            )
        joined_df = join_overlapping(
            parquet.materialize(rows),
            ("start_pos", "end_pos"),
            regions,
            bounds,
            ["seqname"],
        )
        return joined_df.select(*map(tsv.identifier, regions.columns), *value_columns)

    def _read_chunks(self, folder: str, chunks_df: DataFrame) -> DataFrame:
        def decompress_chunks(chunks):
            for name, file_chunks in groupby(chunks, itemgetter(0)):
                with ranges.open_file(f"{folder}/{name}", read_ahead=0) as reader:
                    for _, offset, size in file_chunks:
                        yield (gzip.decompress(reader.read(offset, size)),)

        # Index rows are far smaller than their chunks, so partitions must not be coalesced by size.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = (
            chunks_df.select("file_name", "offset", "size")
            .distinct()
            .repartition(
                n_partitions, "file_name", F.expr(f"offset div {READ_RANGE_BYTES}")
            )
            .sortWithinPartitions("file_name", "offset")
        )
        text_df = map_batches(
            partitioned_df,
            lambda batches: to_column_batches(
                decompress_chunks(iter_tuples(batches)), CHUNKS_PER_BATCH
            ),
            "text binary",
        )
        records_df = text_df.selectExpr(
            f"explode({tsv.records('string(text)')}) AS line_text"
        )
        return parse_records(
            records_df, column_types(self.schema), folder, quoted_empty_is_text=True
        )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], offset: int, chunk_bytes: int
) -> Iterator[tuple]:
    """Group sorted lines into compressed chunks. An oversized line forms one multi-block chunk."""
    for seqnames, starts, ends, lines in (batch.columns for batch in batches):
        line_offsets = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy()))
        for first_row, sequence_stop in pairwise(
            [0, *pc.run_end_encode(seqnames).run_ends.tolist()]
        ):
            while first_row < sequence_stop:
                max_stop = (
                    np.searchsorted(
                        line_offsets, line_offsets[first_row] + chunk_bytes, "right"
                    )
                    - 1
                )
                row_slice = slice(
                    first_row, int(np.clip(max_stop, first_row + 1, sequence_stop))
                )
                data = bgzf.compress(b"".join(lines[row_slice].tolist()))
                interval = (
                    seqnames[first_row],
                    pc.min(starts[row_slice]),
                    pc.max(ends[row_slice]),
                )
                yield *(
                    value.as_py() for value in interval
                ), row_slice.stop - first_row, offset, len(data), data
                first_row = row_slice.stop
                offset = offset + len(data)
