"""Publish annotations pruned of unsupported transcripts, and export indexed peaks."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.jobs.annotate import read_annotation
from splicemill.jobs.releases import score_all_releases
from splicemill.jobs.score import read_cohort
from splicemill.operators.peaks import tissue_peaks
from splicemill.operators.pruning import (
    OUTCOMES,
    format_published_lines,
    assign_pruning_outcomes,
)
from splicemill.plans.concurrency import run_concurrently
from splicemill.plans.sizing import spread
from splicemill.schemas import (
    RECORD_OUTCOMES,
    TISSUE_PEAKS,
    VERSION_COLUMN,
    column_names,
)
from splicemill.sources.gff3 import parse_records
from splicemill.sources.star import naming_invalid_lines
from splicemill.storage.exports import write_gff3
from splicemill.storage.parquet import materialize_text
from splicemill.storage.regions import IndexedExport
from splicemill.storage.releases import GFF3, PUBLISHED, SCORES, ReleaseStore, Run
from splicemill.storage.scratch import scratch_scope


def publish_release(
    spark: SparkSession, path: str, version: str, output: str, single_file: bool = False
) -> Run:
    """Publish the GFF3 at ``path`` with the scores stored under ``output`` for its version.

    The run contains the ``gff3`` export (kept records in their original order), the ``removed``
    export (the rest, with text and outcome), the ``outcomes`` table (all records), and a report of
    counts per outcome. Only this version's previous published run is replaced.
    """
    store = ReleaseStore(spark, output)
    scores_run = store.current(version, SCORES)
    scores = scores_run.table("transcript_scores").withColumn(
        VERSION_COLUMN, F.lit(version)
    )
    with scratch_scope(spark), store.new_run(version, PUBLISHED, single_file) as run:
        records = parse_records(spread(read_annotation(spark, path, version)))
        # A sorted export evaluates its plan twice, so materialize the formatted lines first,
        # split by outcome so that each export scans only its own rows.
        lines = format_published_lines(
            assign_pruning_outcomes(records, scores), in_place=True
        )
        materialized_lines = materialize_text(lines, split_by="outcome")
        kept_df = materialized_lines.filter("outcome = 'kept'").select(
            "line_id", "line_text"
        )
        removed_df = materialized_lines.filter("outcome <> 'kept'").select(
            "line_id", "outcome", "line_text"
        )
        metrics = {outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES}
        outcomes_df = materialized_lines.select(column_names(RECORD_OUTCOMES))
        counts, *_ = run_concurrently(
            spark,
            partial(run.save, "outcomes", outcomes_df, **metrics),
            partial(
                write_gff3, kept_df, run.export_path(GFF3), ["line_id"], single_file
            ),
            partial(run.export, "removed", removed_df, ["line_id"]),
        )
        counts["records"] = counts.pop("n_rows")
        run.save_report(
            {VERSION_COLUMN: version, "scores_run": scores_run.name} | counts
        )
    return run


def publish_all_releases(
    spark: SparkSession,
    annotations: Mapping[str, str],
    observations: DataFrame,
    output: str,
    redo: Collection[str] = (),
) -> DataFrame:
    """Score the versions with ``score_all_releases``, publish them and return all outcomes.

    Versions already published with their current scores are skipped, so an interrupted job resumes
    where it stopped.
    """
    score_all_releases(spark, annotations, observations, output, redo)
    store = ReleaseStore(spark, output)
    published_scores_runs = {
        name: run.report()["scores_run"]
        for name, run in store.current_runs(PUBLISHED).items()
    }
    scores_runs = store.current_runs(SCORES)
    pending_versions = [
        name
        for name in annotations
        if name in scores_runs
        and published_scores_runs.get(name) != scores_runs[name].name
    ]
    run_concurrently(
        spark,
        *(
            partial(publish_release, spark, annotations[v], v, output)
            for v in pending_versions
        ),
    )
    return store.across_versions(PUBLISHED, "outcomes")


def export_tissue_peaks(
    spark: SparkSession, samples: str, sheet: str, output: str, strict: bool = True
) -> IndexedExport:
    """Export a cohort's tissue peaks with a position index, replacing any export at ``output``.

    The cohort is read the same way as for scoring: if ``strict`` is false, unlisted samples and
    malformed lines are skipped.
    """
    export = IndexedExport(spark, output, TISSUE_PEAKS)
    with scratch_scope(spark), naming_invalid_lines():
        export.write(
            tissue_peaks(read_cohort(spark, samples, sheet, strict).observations)
        )
    return export


def lookup_peaks(export: str, regions: DataFrame) -> DataFrame:
    """Return the peaks that overlap each region, reading only from the ``export`` folder."""
    return IndexedExport(regions.sparkSession, export, TISSUE_PEAKS).lookup(regions)
