"""Queries on junction and gene expression across samples and tissues."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.jobs import matrices
from splicemill.operators import differential, expression
from splicemill.queries.study import Study
from splicemill.storage import parquet
from splicemill.storage.scratch import new_scratch_path


def sample_junction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored junction-by-sample count matrix in long format, with reads per million."""
    study = Study(spark, data_dir)
    matrix_df = expression.build_count_matrix(study.junctions, study.tissues)
    return parquet.save(matrix_df, new_scratch_path(spark, "counts"))


def tissue_peak_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored junction-by-tissue peak matrix, with tissues in code point order."""
    output_path = new_scratch_path(spark, "matrix")
    matrices.write_peak_matrix(Study(spark, data_dir).tissue_peaks, output_path)
    matrix_df, _tissues = matrices.read_peak_matrix(spark, output_path)
    return matrix_df


def gene_expression_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gene's expression per sample from the read counts of its introns."""
    study = Study(spark, data_dir)
    return expression.estimate_gene_expression(study.introns, study.junctions)


def tissue_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tissue specificity of each junction's reads."""
    return expression.compute_tissue_specificity(Study(spark, data_dir).tissue_peaks)


def top_junctions_per_tissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 junctions per tissue by read count, with their genes."""
    study = Study(spark, data_dir)
    return expression.rank_top_junctions(study.tissue_peaks, study.introns)


def differential_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-vs-rest tests for each common junction and tissue, and report q-values."""
    study = Study(spark, data_dir)
    return differential.compute_differential_junctions(study.junctions, study.tissues)


def downsample_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples' counts after downsampling high-depth samples to the median depth."""
    return expression.downsample_reads(Study(spark, data_dir).junctions)
