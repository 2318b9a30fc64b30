"""Incrementally load raw sample folders into a typed table, and quarantine invalid lines."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.errors import MissingInputError
from splicemill.operators.samples import (
    validate_sample_lines,
    get_sample_tissues,
    with_tissue,
)
from splicemill.plans.salting import join_lookup
from splicemill.plans.windows import first_per_group
from splicemill.schemas import QUARANTINED_LINES, STAR_FIELDS, STAR_LINES, column_names
from splicemill.sources import star, text
from splicemill.sources.sheet import read_sample_sheet
from splicemill.storage import filesystem, parquet
from splicemill.storage.commits import list_commits, new_commit
from splicemill.storage.scratch import scratch_scope

MAX_LINES_PER_FILE = 10**10

_FILE_VERSION_SCHEMA = "file_no bigint, load_no int"
_FILES_SCHEMA = f"file_path string, stamp string, tissue string, {_FILE_VERSION_SCHEMA}"
_JUNCTIONS_SCHEMA = f"line_id bigint, sample_id string, tissue string, {STAR_FIELDS}"


class SampleArchive:
    """Store of the typed junction rows and quarantined lines from all ingested files.

    Each line appears in exactly one of the two tables, based on the latest load of its file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def load(
        self,
        files: DataFrame,
        read_lines: Callable[[DataFrame], DataFrame],
        tissues: DataFrame,
    ) -> None:
        """Atomically load the ``files`` that are new or whose ``stamp`` or tissue has changed.

        ``read_lines`` receives those files and returns them joined with their lines.
        """
        latest_loads = self._latest_loads()
        is_unchanged = "struct(stamp, tissue) <=> loaded"
        max_file_no = latest_loads.selectExpr("ifnull(max(file_no), 0)").scalar()
        next_file_no = max_file_no + F.expr("row_number() OVER (ORDER BY file_path)")
        loaded_files = latest_loads.selectExpr(
            "file_path", "file_no", "struct(stamp, tissue) AS loaded"
        )
        with scratch_scope(self.spark):
            pending_files, n_pending = parquet.materialize_with_count(
                with_tissue(files.selectExpr("*", star.SAMPLE_ID_EXPR), tissues)
                .join(loaded_files, "file_path", "left")
                .filter(f"NOT ({is_unchanged})")
                .withColumn("file_no", F.coalesce("file_no", next_file_no))
                .withColumn("load_no", F.lit(len(list_commits(self.spark, self.root))))
            )
            if not n_pending:
                return
            lines = read_lines(pending_files.drop("stamp", "tissue", "loaded"))
            validated_lines = validate_sample_lines(lines, tissues).selectExpr(
                "* EXCEPT (line_text)",
                "IF(problem IS NULL, NULL, line_text) AS line_text",
                "IF(problem IS NULL, 'junctions', 'quarantine') AS kept_in",
            )
            with new_commit(self.spark, self.root, "load", "samples") as path:
                validated_lines.write.partitionBy("kept_in").parquet(f"{path}/lines")
                pending_files.select(*column_names(_FILES_SCHEMA)).write.parquet(
                    f"{path}/files"
                )

    def junctions(self) -> DataFrame:
        """Return the valid rows, with their sample and tissue."""
        return self._current("junctions", _JUNCTIONS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines, with their path, text and problem."""
        return self._current("quarantine", QUARANTINED_LINES)

    def _latest_loads(self) -> DataFrame:
        return first_per_group(
            self._read("files", _FILES_SCHEMA), ["file_path"], "load_no DESC"
        )

    def _current(self, partition: str, schema: str) -> DataFrame:
        df = self._read(
            f"lines/kept_in={partition}", f"{schema}, {_FILE_VERSION_SCHEMA}"
        )
        if len(list_commits(self.spark, self.root)) > 1:
            join_keys = column_names(_FILE_VERSION_SCHEMA)
            df = join_lookup(
                df, self._latest_loads(), join_keys, ["line_id"], "left_semi"
            )
        return df.select(*column_names(schema))

    def _read(self, folder: str, schema: str) -> DataFrame:
        paths = [
            f"{commit.path}/{folder}" for commit in list_commits(self.spark, self.root)
        ]
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        return parquet.load(self.spark, schema, *existing_paths)


def ingest_sample_folders(
    spark: SparkSession,
    folder: str,
    sheet: str,
    output: str,
    landing_table: str | None = None,
) -> SampleArchive:
    """Load every new or changed ``<folder>/<sample>/SJ.out.tab`` into the archive at ``output``.

    A file that has grown, or whose sample was since added to the sheet, replaces its earlier rows.
    Unchanged files are never opened, regardless of how many are pending. A ``line_id`` is the file's
    number in the archive times ``MAX_LINES_PER_FILE``, plus the line number. If ``landing_table`` is
    given, lines are read from it instead and keep their existing ids.
    """
    pattern = star.sample_file_pattern(folder)
    if landing_table is None:
        text.require_path(spark, pattern, "junction file")
        files = text.list_files(spark, pattern)
        read_lines = partial(_read_files, pattern)
    else:
        lines = star.select_sample_files(
            parquet.load(spark, STAR_LINES, landing_table), folder
        )
        if lines.isEmpty():
            raise MissingInputError(f"No junction file found at {pattern}")
        fingerprint = F.expr(
            "concat(count(*), ' ', bit_xor(xxhash64(line_id, line_text))) AS stamp"
        )
        files = lines.groupBy("file_path").agg(fingerprint)
        read_lines = partial(
            join_lookup,
            lines.drop("sample_id"),
            keys=["file_path"],
            salt_by=["line_id"],
        )
    archive = SampleArchive(spark, output)
    archive.load(files, read_lines, get_sample_tissues(read_sample_sheet(spark, sheet)))
    return archive


def _read_files(pattern: str, files: DataFrame) -> DataFrame:
    lines = text.read_listed(files, pattern)
    files = files.drop("length")
    numbered_lines = text.add_file_order_ordinal(
        text.materialize_with_scan_order(lines),
        ["file_path", "split_start"],
        "scan_order",
        per_file=True,
    )
    return join_lookup(numbered_lines, files, ["file_path"], ["ordinal"]).selectExpr(
        *files.columns,
        f"file_no * {MAX_LINES_PER_FILE} + ordinal AS line_id",
        "line_text",
    )
