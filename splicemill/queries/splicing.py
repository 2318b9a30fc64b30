"""Queries on novel junctions and alternative splicing."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.operators import assembly, clusters, novelty, splicing
from splicemill.queries.study import Study


def novel_junction_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurrent unannotated junctions, classified by which splice sites are known."""
    study = Study(spark, data_dir)
    return novelty.find_novel_junctions(study.junctions, study.introns)


def assign_junctions_to_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate every observed junction relative to genes, including those that span two genes."""
    study = Study(spark, data_dir)
    return novelty.assign_junctions_to_genes(study.junctions, study.features)


def nearest_splice_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each unannotated junction to the nearest known splice sites."""
    study = Study(spark, data_dir)
    return novelty.nearest_splice_sites(study.junctions, study.introns)


def suggest_intron_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest nearby junctions with much higher read counts for poorly supported introns."""
    study = Study(spark, data_dir)
    return novelty.intron_corrections(study.junctions, study.introns)


def assemble_novel_isoforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble transcript models for well-supported novel junctions, scored like annotated ones."""
    study = Study(spark, data_dir)
    models_df, _ = assembly.assemble_novel_isoforms(
        study.exons, study.junctions, study.tissues
    )
    return models_df


def unmodelled_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-supported novel junctions that no assembled model explains, with the reason."""
    study = Study(spark, data_dir)
    _, unmodelled_df = assembly.assemble_novel_isoforms(
        study.exons, study.junctions, study.tissues
    )
    return unmodelled_df


def classify_alternative_introns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify annotated introns by event: exon skipping, intron retention or alternative sites."""
    return splicing.classify_alternative_introns(Study(spark, data_dir).complete)


def splice_site_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each junction's fraction of the reads at its two splice sites, per tissue."""
    study = Study(spark, data_dir)
    return splicing.compute_splice_site_usage(
        splicing.sum_reads_by_tissue(study.junctions, study.tissues)
    )


def exon_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inclusion rate of each cassette exon, per tissue."""
    study = Study(spark, data_dir)
    tissue_totals_df = splicing.sum_reads_by_tissue(study.junctions, study.tissues)
    return splicing.exon_inclusion(study.introns, tissue_totals_df)


def intron_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster junctions that are connected by shared splice sites."""
    return clusters.cluster_introns(Study(spark, data_dir).junctions)


def transcript_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transcripts connected by shared introns into loci, which may span multiple genes."""
    return clusters.group_transcripts_into_loci(Study(spark, data_dir).introns)
