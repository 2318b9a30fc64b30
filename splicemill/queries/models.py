"""Queries that fit statistical and machine learning models to the cohort."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.learning import classifiers, outliers, profiles, samples
from splicemill.operators.samples import with_tissue
from splicemill.queries.study import Study


def predict_sample_tissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's tissue from the other samples' labels."""
    study = Study(spark, data_dir)
    return samples.predict_tissues(study.junctions, study.tissues)


def sample_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each sample onto the first three principal components of the junction counts."""
    study = Study(spark, data_dir)
    return samples.compute_principal_components(study.junctions, study.tissues)


def junction_credibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each junction by how closely it resembles annotated junctions."""
    return classifiers.junction_credibility(Study(spark, data_dir).junctions)


def predict_functional_isoforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each transcript is functional, training on curated labels."""
    study = Study(spark, data_dir)
    return classifiers.functional_isoforms(
        study.transcript_scores, study.table("isoform_labels")
    )


def cluster_tissue_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster well-supported junctions by their read distribution across tissues."""
    return profiles.cluster_tissue_profiles(Study(spark, data_dir).tissue_peaks)


def splicing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's aberrant junction count, most aberrant junction and outlier flag."""
    study = Study(spark, data_dir)
    delivered_samples_df = with_tissue(
        study.junctions.select("sample_id").distinct(), study.tissues
    )
    return outliers.flag_outlier_samples(
        outliers.run_usage_tests(study.junctions, study.tissues), delivered_samples_df
    )


def junction_usage_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected usage per sample and competing junction, with q-values."""
    study = Study(spark, data_dir)
    return outliers.run_usage_tests(study.junctions, study.tissues)


def patient_splicing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find junctions with aberrant usage in a patient, controlling for tissue and batch."""
    return outliers.screen_patients(Study(spark, data_dir).table("patient_junctions"))
