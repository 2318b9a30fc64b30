"""Queries that parse raw annotation, junction and sample sheet text."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.jobs import ingest
from splicemill.operators import features, hierarchy
from splicemill.queries.study import NEW_BATCH_FOLDER, Study
from splicemill.sources.gff3 import explode_attributes
from splicemill.sources.labelled import rejected_lines
from splicemill.sources.star import parse_star_lines
from splicemill.storage.scratch import new_scratch_path


def scan_gff3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every well-formed GFF3 line into a typed record."""
    return Study(spark, data_dir).gff_records.drop("file_path", "line_text")


def gff_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's attributes into decoded keys, values and lists."""
    return explode_attributes(Study(spark, data_dir).gff_records)


def gencode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exons and CDS of the GENCODE-dialect versions."""
    return features.gencode_features(Study(spark, data_dir).gff_records)


def refseq_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exons and CDS of RefSeq-dialect versions, with fields inherited from parents."""
    return features.refseq_features(Study(spark, data_dir).gff_records)


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the exons and CDS of all versions to a common schema, regardless of dialect."""
    return features.normalize_features(Study(spark, data_dir).gff_records)


def gff_feature_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's root ancestor and depth, or report a broken or cyclic parent link."""
    return hierarchy.find_feature_roots(Study(spark, data_dir).gff_records)


def scan_star_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the new junction files, naming each sample after its directory."""
    parsed_df = parse_star_lines(Study(spark, data_dir).new_batch)
    return parsed_df.filter("problem IS NULL").drop("file_path", "line_text", "problem")


def ingest_sample_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the new junction files and return every line, parsed and labelled or quarantined."""
    study = Study(spark, data_dir)
    archive = ingest.ingest_sample_folders(
        spark,
        NEW_BATCH_FOLDER,
        sheet=study.path("sample_sheet"),
        output=new_scratch_path(spark, "archive"),
        landing_table=study.path("star_lines"),
    )
    quarantined_df = archive.quarantine().drop("file_path", "line_text")
    return archive.junctions().unionByName(quarantined_df, allowMissingColumns=True)


def scan_labelled_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the pre-labelled file, either parsed or with its quarantine reason."""
    parsed_df = Study(spark, data_dir).labelled
    rejected_lines(parsed_df).write.parquet(new_scratch_path(spark, "quarantine"))
    return parsed_df.drop("line_text")


def sample_tissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source name and tissue of every sample in the sample sheet."""
    return Study(spark, data_dir).tissues
