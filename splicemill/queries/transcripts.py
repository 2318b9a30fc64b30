"""Queries that analyze transcript read support and compare the isoforms of a gene."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.operators import (
    abundance,
    annotation,
    isoforms,
    paths,
    scoring,
    support,
)
from splicemill.queries.study import Study
from splicemill.storage.parquet import materialize


def transcript_scores_by_tissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transcript in each tissue."""
    study = Study(spark, data_dir)
    return support.score_transcripts_by_tissue(study.introns, study.tissue_peaks)


def depth_normalized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transcripts using reads per million instead of raw read counts."""
    study = Study(spark, data_dir)
    return support.compute_depth_normalized_scores(study.introns, study.observations)


def full_chain_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples that each cover all of a transcript's eligible introns; report the best."""
    study = Study(spark, data_dir)
    return support.compute_full_chain_support(study.introns, study.observations)


def leave_one_sample_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each transcript's drop in read support when one sample is excluded, and the sample."""
    study = Study(spark, data_dir)
    return support.leave_one_sample_out(study.introns, study.observations)


def bootstrap_transcript_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each transcript stays supported in a resampled cohort."""
    study = Study(spark, data_dir)
    return support.estimate_bootstrap_support(study.introns, study.observations)


def minimal_sample_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten samples that together support the most coding introns."""
    study = Study(spark, data_dir)
    return support.select_minimal_sample_panel(study.introns, study.observations)


def best_isoform_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gene's best-supported coding transcript and the runner-up."""
    candidates = isoforms.select_coding_candidates(
        Study(spark, data_dir).junction_scores
    )
    return isoforms.select_best_isoform_per_gene(candidates)


def isoform_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tissues where another transcript clearly outscores the gene's overall best isoform."""
    study = Study(spark, data_dir)
    return isoforms.isoform_switches(study.introns, study.tissue_peaks)


def gene_support_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each gene's transcripts and coding introns that have no read support."""
    return isoforms.summarize_gene_support(
        *_exons_and_intron_reads(Study(spark, data_dir))
    )


def isoform_specific_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transcript's read support on introns not shared with other isoforms."""
    return isoforms.compute_isoform_specific_support(
        Study(spark, data_dir).intron_reads
    )


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coding score percentiles, both overall and per coding exon count."""
    return isoforms.compute_score_percentiles(Study(spark, data_dir).transcript_scores)


def isoform_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each transcript's abundance and its fraction of the gene total."""
    return abundance.estimate_isoform_abundance(Study(spark, data_dir).intron_reads)


def strongest_splice_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-supported splice path between each transcript's first and last exon."""
    return paths.find_strongest_splice_paths(
        *_exons_and_intron_reads(Study(spark, data_dir))
    )


def _exons_and_intron_reads(study: Study) -> tuple[DataFrame, DataFrame]:
    exons = materialize(study.exons)
    return exons, scoring.join_peak_reads(
        annotation.derive_introns(exons), study.junction_peaks
    )
