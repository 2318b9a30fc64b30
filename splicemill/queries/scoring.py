"""Queries that aggregate a cohort into peak read counts and score junctions and transcripts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from splicemill.jobs import score
from splicemill.operators import comparison, peaks, scoring, summaries
from splicemill.plans.concurrency import run_concurrently
from splicemill.queries.study import PARSED_VERSION, Study
from splicemill.schemas import TRANSCRIPT_SCORES, column_names
from splicemill.sources.labelled import read_labelled_export
from splicemill.storage.scratch import new_scratch_path


def score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on all samples' counts and return the stored transcript scores."""
    study = Study(spark, data_dir)
    run = score.score_cohort(
        spark,
        PARSED_VERSION,
        samples=study.path("star_junctions"),
        sheet=study.path("sample_sheet"),
        output=study.store_introns().root,
        strict=False,
    )
    return run.table("transcript_scores").selectExpr(*column_names(TRANSCRIPT_SCORES))


def score_labelled_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the pre-labelled file and return the stored transcript scores."""
    study = Study(spark, data_dir)
    run = score.score_labelled_file(
        spark,
        PARSED_VERSION,
        path=study.path("labelled_lines"),
        output=study.store_introns().root,
        strict=False,
    )
    return run.table("transcript_scores").selectExpr(*column_names(TRANSCRIPT_SCORES))


def score_with_legacy_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transcript scores under the legacy coordinate-only peak key and the current key."""
    study = Study(spark, data_dir)
    job_paths = (
        study.path("star_junctions"),
        study.path("sample_sheet"),
        study.store_introns().root,
    )

    def compute_scores(key_on_seqname: bool) -> DataFrame:
        run = score.score_cohort(
            spark,
            PARSED_VERSION,
            *job_paths,
            strict=False,
            key_on_seqname=key_on_seqname
        )
        return run.table("transcript_scores").selectExpr(
            *column_names(TRANSCRIPT_SCORES)
        )

    legacy_df, current_df = run_concurrently(
        spark, partial(compute_scores, False), partial(compute_scores, True)
    )
    return comparison.reconcile_scores(legacy_df, current_df)


def build_labelled_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohort's annotated junction rows to a single six-column file and read it back."""
    study = Study(spark, data_dir)
    output_path = new_scratch_path(spark, "labelled")
    cohort_paths = study.path("star_junctions"), study.path("sample_sheet")
    score.build_labelled_file(
        spark, *cohort_paths, output_path, strict=False, single_file=True
    )
    return read_labelled_export(spark, output_path)


def tissue_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's maximum read count per tissue."""
    return Study(spark, data_dir).tissue_peaks


def junction_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's maximum read count in the cohort and the tissue where it occurs."""
    return Study(spark, data_dir).junction_peaks


def coordinate_only_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak tables keyed without sequence name, and junctions lost to key collisions."""
    return peaks.compute_coordinate_only_peaks(Study(spark, data_dir).tissue_peaks)


def pool_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sample and pre-labelled cohorts' peaks, recording which cohorts support each."""
    study = Study(spark, data_dir)
    labelled_peaks_df = peaks.junction_peaks(
        peaks.tissue_peaks(study.labelled.filter("problem IS NULL"))
    )
    return peaks.pool_cohorts(study.junction_peaks, labelled_peaks_df)


def junction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intron's peak read count and its ratios to the gene means."""
    return Study(spark, data_dir).junction_scores


def weakest_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript's score-limiting intron and the read count of its second weakest."""
    return scoring.report_weakest_junctions(Study(spark, data_dir).junction_scores)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of a scoring run's counts and mean peaks."""
    study = Study(spark, data_dir)
    return summaries.summarize_run(
        study.features, study.complete, study.junctions, study.tissue_peaks
    )
