"""Queries that build, export and validate exon and intron tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.jobs import annotate
from splicemill.operators import annotation, summaries, validation
from splicemill.operators.features import normalize_features
from splicemill.plans.concurrency import run_concurrently
from splicemill.queries.study import (
    CURRENT_GENCODE,
    CURRENT_REFSEQ,
    PARSED_VERSION,
    Study,
)
from splicemill.schemas import VERSION_COLUMN
from splicemill.sources.text import read_lines
from splicemill.sources.tsv import read_tsv_records
from splicemill.storage import exports, parquet
from splicemill.storage.scratch import new_scratch_path


def annotate_gencode_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the annotation job on the current GENCODE version and return its exons and introns."""
    return _run_annotation_job(Study(spark, data_dir), CURRENT_GENCODE)


def annotate_refseq_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the annotation job on the current RefSeq version and return its exons and introns."""
    return _run_annotation_job(Study(spark, data_dir), CURRENT_REFSEQ)


def exon_cds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exons of protein-coding genes, classified as fully, partially or non-coding."""
    return Study(spark, data_dir).exons


def intron_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered, classified introns of protein-coding genes, as stored for scoring."""
    return Study(spark, data_dir).store_introns().introns(PARSED_VERSION)


def export_gff3_with_introns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every version to GFF3 with introns added and return the written feature lines."""
    output_path = new_scratch_path(spark, "releases")

    def export_release(version: str, path: str) -> DataFrame:
        export_dir = annotate.export_gff3_with_introns(
            spark, path, version, output_path
        )
        lines_df = read_lines(spark, export_dir, only_line_feeds=True)
        feature_lines_df = lines_df.filter(F.col("line_text") != exports.GFF3_HEADER)
        return feature_lines_df.select(F.lit(version), "line_text")

    release_paths = Study(spark, data_dir).releases()
    exported_dfs = run_concurrently(
        spark, *(partial(export_release, *release) for release in release_paths.items())
    )
    empty_df = parquet.load(spark, f"{VERSION_COLUMN} string, line_text string")
    return reduce(DataFrame.union, exported_dfs, empty_df)


def export_annotation_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export exons and introns to sorted TSV and return the records with their row positions."""
    output_path = new_scratch_path(spark, "export")
    exports.write_tsv(
        Study(spark, data_dir).complete, output_path, annotation.annotation_sort_order()
    )
    return read_tsv_records(spark, output_path)


def coverage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exons and introns per coding class in every raw annotation version."""
    features_df = parquet.materialize(
        normalize_features(Study(spark, data_dir).gff_records)
    )
    exons_and_introns_df = annotation.exons_and_introns(
        annotation.build_exon_table(features_df)
    )
    return summaries.compute_coverage_histogram(exons_and_introns_df)


def validate_gff3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed, duplicate and incorrectly linked lines in the raw annotations."""
    lines_df = Study(spark, data_dir).gff_lines
    errors_df = annotate.write_gff3_errors(lines_df, new_scratch_path(spark, "faults"))
    return errors_df.select("line_id", "problem", VERSION_COLUMN)


def validate_transcript_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcripts whose exons or CDS would produce unreliable introns or scores."""
    return validation.find_transcript_errors(Study(spark, data_dir).features)


def _run_annotation_job(study: Study, version: str) -> DataFrame:
    output_path = new_scratch_path(study.spark, "releases")
    run = annotate.annotate_release(
        study.spark, study.path("gff_lines"), version, output_path
    )
    return run.table("complete")
