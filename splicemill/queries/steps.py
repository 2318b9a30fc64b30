"""Queries that expose intermediate tables of the scoring pipeline, to debug unexpected values."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.operators import (
    annotation,
    features,
    hierarchy,
    peaks,
    samples,
    scoring,
    summaries,
)
from splicemill.queries.study import Study
from splicemill.schemas import (
    GENE_COLUMNS,
    INTRONS,
    JUNCTION_COLUMNS,
    JUNCTION_PEAKS,
    JUNCTION_SCORES,
    TRANSCRIPT_COLUMNS,
    column_names,
)
from splicemill.sources.tsv import read_tsv, read_tsv_records
from splicemill.storage.exports import write_tsv
from splicemill.storage.scratch import new_scratch_path

_OBSERVATION_COLUMNS = ["sample_id", *JUNCTION_COLUMNS, "unique_reads", "tissue"]


def refseq_exon_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the exon id and number of each RefSeq exon or CDS from its ``ID`` attribute."""
    refseq_df = Study(spark, data_dir).gff_records.filter(features.IS_REFSEQ)
    with_parents_df = hierarchy.with_id_and_parents(
        refseq_df.filter(features.IS_EXON_OR_CDS)
    )
    return features.with_refseq_exon_ids(with_parents_df).select(
        "line_id", "id", "exon_id", "exon_number"
    )


def coding_gene_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exon and CDS rows of protein-coding genes."""
    return annotation.select_gene_types(Study(spark, data_dir).features)


def cds_matched_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the exons of protein-coding genes to the CDS rows that reference them by id."""
    return annotation.match_cds_by_id(coding_gene_features(spark, data_dir))


def cds_matched_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join CDS rows that reference no exon to the exons that contain them."""
    return annotation.match_cds_by_position(coding_gene_features(spark, data_dir))


def distinct_exons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transcript and exon, before missing CDS bounds are filled in."""
    return annotation.deduplicate_exons(coding_gene_features(spark, data_dir))


def classed_exons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct exon a coding class, defaulting missing CDS bounds to exon bounds."""
    return annotation.classify_exons(distinct_exons(spark, data_dir))


def exons_and_introns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed annotation's classified exons and introns as one table."""
    return Study(spark, data_dir).complete


def reloaded_introns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the introns to gzipped TSV and read them back."""
    output_path = new_scratch_path(spark, "export")
    write_tsv(
        Study(spark, data_dir).introns, output_path, annotation.annotation_sort_order()
    )
    return read_tsv(spark, output_path, INTRONS)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every junction row with its tissue, which is null for samples not in the sheet."""
    study = Study(spark, data_dir)
    return samples.with_tissue(study.junctions, study.tissues).selectExpr(
        *_OBSERVATION_COLUMNS
    )


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows used for scoring: annotated junctions from samples in the sample sheet."""
    return Study(spark, data_dir).observations.selectExpr(*_OBSERVATION_COLUMNS)


def observations_with_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded cohort's observations with the valid observations from the new batch."""
    study = Study(spark, data_dir)
    batch_df = samples.filter_valid_observations(
        samples.validate_sample_lines(study.new_batch, study.tissues)
    )
    return observations(spark, data_dir).union(
        batch_df.selectExpr(*_OBSERVATION_COLUMNS)
    )


def exported_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tissue peaks to sorted TSV and return the records with their row positions."""
    output_path = new_scratch_path(spark, "export")
    tissue_peaks_df = Study(spark, data_dir).tissue_peaks.selectExpr(
        *column_names(JUNCTION_PEAKS)
    )
    write_tsv(tissue_peaks_df, output_path, peaks.peak_sort_order())
    return read_tsv_records(spark, output_path)


def mean_peak_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean read count of the tissue and junction peak tables."""
    return summaries.summarize_peaks(Study(spark, data_dir).tissue_peaks)


def intron_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intron with its junction's peak read count, or 0 if it was never observed."""
    return Study(spark, data_dir).intron_reads


def unrounded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the junction scores before rounding."""
    return scoring.compute_unrounded_scores(intron_reads(spark, data_dir))


def gene_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gene's mean read count over all its introns and over its coding introns."""
    return (
        unrounded_scores(spark, data_dir)
        .select(*GENE_COLUMNS, "gene_mean", "gene_mean_cds")
        .distinct()
    )


def eligible_introns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the introns considered when selecting each transcript's weakest junction."""
    return scoring.filter_eligible_introns(Study(spark, data_dir).introns)


def noncoding_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spliced transcripts with no coding intron, for which all introns are eligible."""
    noncoding_df = eligible_introns(spark, data_dir).filter(f"NOT {scoring.IS_CODING}")
    return noncoding_df.select(*TRANSCRIPT_COLUMNS, "n_eligible").distinct()


def located_transcript_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript's score with the number and position of its limiting intron."""
    return scoring.score_transcripts(
        Study(spark, data_dir).junction_scores, keep_junction=True
    )


def transcript_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcript scores as one lazy plan, without the scoring job's stored outputs."""
    return Study(spark, data_dir).transcript_scores


def reloaded_junction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the junction scores to a single gzipped TSV file and read them back."""
    output_path = new_scratch_path(spark, "export")
    sort_columns = [*TRANSCRIPT_COLUMNS, "start_pos"]
    write_tsv(
        Study(spark, data_dir).junction_scores,
        output_path,
        sort_columns,
        single_file=True,
    )
    return read_tsv(spark, output_path, JUNCTION_SCORES)
