"""Quality control queries for checking a cohort's samples before analysis."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.operators import audits, quality, sketches
from splicemill.queries.study import Study
from splicemill.storage import parquet
from splicemill.storage.scratch import new_scratch_path


def audit_sample_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sample sheet with the delivered data and return each sample's status."""
    study = Study(spark, data_dir)
    return audits.reconcile_sample_sheet(study.junctions, study.table("sample_sheet"))


def audit_sequence_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's sequence names missing from the annotation, and suggest corrections."""
    study = Study(spark, data_dir)
    return audits.find_unknown_sequence_names(study.junctions, study.features)


def audit_annotated_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find introns that lose read support because the aligner flagged them as unannotated."""
    study = Study(spark, data_dir)
    return audits.find_misflagged_introns(study.introns, study.junctions, study.tissues)


def audit_intron_strands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find introns whose peak comes from reads on the opposite strand."""
    study = Study(spark, data_dir)
    return audits.find_antisense_introns(study.introns, study.observations)


def sample_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sample depth, median count and annotated, atypical and ambiguous read rates."""
    return quality.sample_quality_metrics(Study(spark, data_dir).junctions)


def splice_motif_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate junctions by motif, annotation status and recurrence, with subtotals."""
    return quality.profile_splice_motifs(Study(spark, data_dir).junctions)


def sample_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sample correlations over the annotated junctions."""
    correlations_df = quality.compute_sample_correlations(
        Study(spark, data_dir).junctions
    )
    return correlations_df.filter("sample_a < sample_b")


def suspect_sample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample in the sheet against its labelled tissue and the closest other tissue."""
    study = Study(spark, data_dir)
    return quality.suspect_sample_labels(study.junctions, study.tissues)


def discovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new junctions and annotated introns contributed by each additional sample."""
    study = Study(spark, data_dir)
    return quality.compute_discovery_curve(study.junctions, study.introns)


def approx_distinct_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct junctions per sample, tissue and cohort from stored per-sample sketches."""
    study = Study(spark, data_dir)
    sketches_df = parquet.save(
        sketches.build_junction_sketches(study.junctions, study.tissues),
        new_scratch_path(spark, "sketches"),
    )
    return sketches.estimate_distinct_junctions(sketches_df)


def approx_read_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each sample's read counts."""
    return sketches.estimate_read_quantiles(Study(spark, data_dir).junctions)


def approx_heavy_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: junctions that account for at least 0.1% of a tissue's reads."""
    study = Study(spark, data_dir)
    return sketches.find_heavy_hitter_junctions(study.junctions, study.tissues)


def approx_sample_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise junction overlap between samples to detect duplicate libraries."""
    return sketches.estimate_sample_overlap(Study(spark, data_dir).junctions)
