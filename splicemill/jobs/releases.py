"""Annotate and score multiple annotation versions against one cohort."""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from splicemill.errors import EmptyAnnotationError
from splicemill.jobs.annotate import (
    annotate_release,
    derive_exons_from_lines,
    read_annotation,
)
from splicemill.jobs.score import store_scores
from splicemill.operators.annotation import derive_introns
from splicemill.operators.peaks import junction_peaks, tissue_peaks
from splicemill.operators.scoring import score_junctions, score_transcripts
from splicemill.plans.bucketing import materialize_bucketed
from splicemill.plans.concurrency import run_concurrently
from splicemill.schemas import JUNCTION_COLUMNS, VERSION_COLUMN
from splicemill.storage.releases import ANNOTATION, SCORES, ReleaseStore, Run
from splicemill.storage.scratch import scratch_scope
from splicemill.storage.tables import materialize_fingerprinted

log = logging.getLogger(__name__)


def store_all_introns(
    spark: SparkSession,
    annotations: Mapping[str, str],
    output: str,
    redo: Collection[str] = (),
) -> DataFrame:
    """Store the introns of each version in ``annotations``, a mapping of version to GFF3 path.

    Versions already stored are skipped unless listed in ``redo``, in which case a full annotation
    run is replaced by another full run. A version with no records is skipped with a warning, or
    raises if it would replace a stored one. Returns the stored introns of all versions.
    """
    store = ReleaseStore(spark, output)
    stored_versions = set(store.versions(ANNOTATION))

    def annotate_version(version: str) -> None:
        try:
            if store.has_full_run(version, ANNOTATION):
                annotate_release(spark, annotations[version], version, output)
            else:
                lines = read_annotation(spark, annotations[version], version)
                store.save_introns(
                    version, derive_introns(derive_exons_from_lines(lines, version))
                )
        except EmptyAnnotationError as error:
            if version in stored_versions:
                raise
            log.warning("%s; left out", error)

    pending_versions = [
        version
        for version in annotations
        if version not in stored_versions or version in redo
    ]
    with scratch_scope(spark):
        run_concurrently(
            spark, *(partial(annotate_version, version) for version in pending_versions)
        )
    return store.across_versions(ANNOTATION, "introns")


def score_all_releases(
    spark: SparkSession,
    annotations: Mapping[str, str],
    observations: DataFrame,
    output: str,
    redo: Collection[str] = (),
) -> DataFrame:
    """Store each version's introns and transcript scores; return all scores for this cohort.

    A version is skipped if its scores were computed from its current introns and identical peaks,
    so an interrupted job resumes where it stopped and a different cohort triggers rescoring. A full
    scoring run is replaced by another full run. The peaks are computed and bucketed once for all
    versions, so each additional version shuffles only its own introns.
    """
    store = ReleaseStore(spark, output)

    def compute_cohort_peaks() -> tuple[DataFrame, DataFrame, str]:
        by_tissue, cohort = materialize_fingerprinted(tissue_peaks(observations))
        return (
            by_tissue,
            materialize_bucketed(by_tissue, JUNCTION_COLUMNS, junction_peaks),
            cohort,
        )

    with scratch_scope(spark):
        _, (by_tissue, peaks, cohort) = run_concurrently(
            spark,
            partial(store_all_introns, spark, annotations, output, redo),
            compute_cohort_peaks,
        )
        annotated_versions = annotations.keys() & store.versions(ANNOTATION)
        pending_versions = annotated_versions.difference(
            _get_up_to_date_versions(store, cohort)
        )
        run_concurrently(
            spark,
            *(
                partial(_score_release, store, v, by_tissue, peaks, cohort)
                for v in pending_versions
            )
        )
    scores = store.across_versions(SCORES, "transcript_scores")
    return scores.filter(
        scores[VERSION_COLUMN].isin(_get_up_to_date_versions(store, cohort))
    )


def _get_up_to_date_versions(store: ReleaseStore, cohort: str) -> list[str]:
    annotation_runs = store.current_runs(ANNOTATION)

    def is_up_to_date(version: str, scores_run: Run) -> bool:
        report = scores_run.report()
        if report.get("cohort") != cohort:
            return False
        return report["annotation_run"] == annotation_runs[version].name

    return [
        name
        for name, run in store.current_runs(SCORES).items()
        if is_up_to_date(name, run)
    ]


def _score_release(
    store: ReleaseStore,
    version: str,
    by_tissue: DataFrame,
    peaks: DataFrame,
    cohort: str,
) -> None:
    annotation_run = store.current(version, ANNOTATION)
    introns = annotation_run.table("introns")
    has_full_run = store.has_full_run(version, SCORES)
    with store.new_run(version, SCORES) as run:
        if has_full_run:
            counts = store_scores(run, introns, by_tissue, best=peaks)
        else:
            scores = score_transcripts(
                score_junctions(introns, peaks), keep_junction=True
            )
            counts = {"transcripts": run.save("transcript_scores", scores)["n_rows"]}
        run.save_report(
            {"annotation_run": annotation_run.name, "cohort": cohort} | counts
        )
