"""Queries that run the publishing jobs and return the results seen by downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.jobs import publish
from splicemill.operators.features import compute_gene_regions
from splicemill.queries.study import Study
from splicemill.storage.scratch import new_scratch_path


def publish_supported_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version without unsupported transcripts and return each record's outcome."""
    study = Study(spark, data_dir)
    output_path = new_scratch_path(spark, "releases")
    outcomes_df = publish.publish_all_releases(
        spark, study.releases(), study.observations, output_path
    )
    return outcomes_df.select("line_id", *outcomes_df.drop("line_id").columns)


def lookup_peaks_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tissue peaks and use the export's index to look up those overlapping each gene."""
    study = Study(spark, data_dir)
    output_path = new_scratch_path(spark, "peaks")
    cohort_paths = study.path("star_junctions"), study.path("sample_sheet")
    publish.export_tissue_peaks(spark, *cohort_paths, output_path, strict=False)
    return publish.lookup_peaks(output_path, compute_gene_regions(study.features))
