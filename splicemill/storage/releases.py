"""Results stored per annotation version, under ``<root>/<version>/<stage>/<run>/``.

A run's tables are stored in ``tables/<name>/release=<version>/``. The current runs of all versions
therefore form the partitions of one table, and committing a rerun replaces its partition.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from splicemill import schemas
from splicemill.errors import MissingInputError, SpliceMillError
from splicemill.storage import exports, filesystem, parquet
from splicemill.storage.commits import (
    COMMIT_MARKER,
    parse_commit_label,
    list_commits,
    new_commit,
)

ANNOTATION = "annotation"
GFF3 = "gff3"
SCORES = "scores"
LEGACY_SCORES = "legacy_scores"
PUBLISHED = "published"

_PARTITION_COLUMN = "release"

TABLE_SCHEMAS = {
    "malformed": schemas.GFF_LINES,
    "unlisted_samples": "sample_id string",
    "complete": schemas.COMPLETE,
    "introns": schemas.INTRONS,
    "tissue_peaks": schemas.TISSUE_PEAKS,
    "junction_peaks": schemas.JUNCTION_PEAKS,
    "junction_scores": schemas.JUNCTION_SCORES,
    "transcript_scores": schemas.LOCATED_TRANSCRIPT_SCORES,
    "outcomes": schemas.RECORD_OUTCOMES,
}


@dataclass(frozen=True)
class Run:
    """A run's output directory: Parquet in ``tables/``, TSV in ``exports/``, and a report."""

    spark: SparkSession
    path: str
    single_file: bool = False

    @property
    def name(self) -> str:
        """The run's unique directory name."""
        return self.path.rpartition("/")[2]

    def save(self, name: str, rows: DataFrame, **metrics: str) -> dict[str, Any]:
        """Write a table and return ``n_rows`` along with the named SQL aggregates."""
        return parquet.save_with_metrics(
            rows, self.table_path(name), n_rows="count(*)", **metrics
        )[1]

    def table(self, name: str) -> DataFrame:
        """Read a stored table with its declared schema."""
        return parquet.load(self.spark, TABLE_SCHEMAS[name], self.table_path(name))

    def table_path(self, name: str) -> str:
        """Return the directory of a stored table."""
        version = filesystem.encode_folder_name(parse_commit_label(self.name))
        return f"{self.path}/tables/{name}/{_PARTITION_COLUMN}={version}"

    def has_exports(self) -> bool:
        """Return whether exports exist, which distinguishes a full run from a single-table run."""
        return filesystem.exists(self.spark, self.export_path("*"))

    def export_path(self, name: str) -> str:
        """Return the directory of a text export."""
        return f"{self.path}/exports/{name}"

    def export(self, name: str, rows: DataFrame, order: list[str | Column]) -> None:
        """Write sorted gzip TSV with headers."""
        exports.write_tsv(rows, self.export_path(name), order, self.single_file)

    def save_report(self, report: dict[str, Any]) -> None:
        """Write the run's metrics as JSON."""
        filesystem.write_text(
            self.spark, f"{self.path}/report.json", json.dumps(report, indent=2)
        )

    def report(self) -> dict[str, Any]:
        """Read the run's metrics."""
        return json.loads(filesystem.read_text(self.spark, f"{self.path}/report.json"))


@dataclass(frozen=True)
class ReleaseStore:
    """Versioned results. A committed run supersedes the previous one for its version and stage."""

    spark: SparkSession
    root: str

    @contextmanager
    def new_run(
        self, version: str, stage: str, single_file: bool = False
    ) -> Iterator[Run]:
        """Yield an empty run, which becomes the current one if the block succeeds.

        With ``single_file``, each text export is written as one file.
        """
        with new_commit(
            self.spark, self._folder(version, stage), "run", version
        ) as path:
            yield Run(self.spark, path, single_file)

    def current(self, version: str, stage: str) -> Run:
        """Return the latest committed run."""
        commits = list_commits(self.spark, self._folder(version, stage))
        if not commits:
            raise MissingInputError(
                f"No {stage} of version {version!r} is stored in {self.root}"
            )
        return Run(self.spark, commits[-1].path)

    def has_full_run(self, version: str, stage: str) -> bool:
        """Return whether a current run exists and has all of its job's outputs."""
        commits = list_commits(self.spark, self._folder(version, stage))
        return bool(commits) and Run(self.spark, commits[-1].path).has_exports()

    def versions(self, stage: str) -> list[str]:
        """List the versions that have a committed run for a stage."""
        return sorted(self.current_runs(stage))

    def current_runs(self, stage: str) -> dict[str, Run]:
        """Map each version to its latest committed run for a stage, using a single file listing."""
        runs = {}
        for marker in filesystem.glob(
            self.spark, f"{self.root}/*/{stage}/*/{COMMIT_MARKER}"
        ):
            name = marker.split("/")[-2]
            runs[parse_commit_label(name)] = Run(
                self.spark, f"{self._folder(parse_commit_label(name), stage)}/{name}"
            )
        return runs

    def save_introns(self, version: str, introns_df: DataFrame) -> None:
        """Write only a version's introns table, for annotations that need no text exports."""
        if self.has_full_run(version, ANNOTATION):
            raise SpliceMillError(
                f"Introns alone may not replace the annotation of {version!r}"
            )
        with self.new_run(version, ANNOTATION) as run:
            run.save_report({"introns": run.save("introns", introns_df)["n_rows"]})

    def introns(self, version: str) -> DataFrame:
        """Read the introns table used by the scoring jobs."""
        return self.current(version, ANNOTATION).table("introns")

    def across_versions(self, stage: str, name: str) -> DataFrame:
        """Read a table across all versions, with a leading ``annotation_version`` column.

        Uses a single scan, so filters on the version benefit from partition pruning.
        """
        schema = TABLE_SCHEMAS[name]
        if not (
            paths := [run.table_path(name) for run in self.current_runs(stage).values()]
        ):
            return parquet.load(
                self.spark, f"{schemas.VERSION_COLUMN} string, {schema}"
            )
        # Each run's partition has a different parent directory, which Spark rejects by default.
        reader = self.spark.read.options(
            basePath=self.root, ignoreInvalidPartitionPaths=True
        )
        version_expr = f"{filesystem.decode_folder_name_sql(_PARTITION_COLUMN)} AS {schemas.VERSION_COLUMN}"
        rows = reader.schema(f"{schema}, {_PARTITION_COLUMN} string").parquet(*paths)
        return rows.selectExpr(version_expr, *schemas.column_names(schema))

    def _folder(self, version: str, stage: str) -> str:
        return f"{self.root}/{filesystem.encode_folder_name(version)}/{stage}"
