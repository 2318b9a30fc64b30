"""Key columns and schemas of the input and output tables.

Positions are 1-based and inclusive. Sequence names are strings, so ``0412`` differs from ``412``.
Gene and transcript keys include the sequence name because some IDs occur on both chrX and chrY.
"""

from pyspark.sql import DataFrame

VERSION_COLUMN = "annotation_version"
JUNCTION_COLUMNS = ["seqname", "start_pos", "end_pos"]
GENE_COLUMNS = ["seqname", "gene_id"]
TRANSCRIPT_COLUMNS = ["seqname", "gene_id", "transcript_id"]

MAX_BIGINT = 2**63 - 1

STAR_FIELDS = (
    "seqname string, start_pos bigint, end_pos bigint, nstrand int, intron_motif int, "
    "annotated int, unique_reads bigint, multimapping_reads bigint, overhang int"
)
ALIGNED_JUNCTIONS = f"sample_id string, {STAR_FIELDS}, aligned_at timestamp"
STAR_JUNCTIONS = f"{ALIGNED_JUNCTIONS}, arrived_at timestamp"
LABELLED_FIELDS = (
    "seqname string, start_pos bigint, end_pos bigint, nstrand int, unique_reads bigint, "
    "tissue string"
)
PATIENT_JUNCTIONS = (
    "sample_id string, tissue string, seqname string, start_pos bigint, end_pos bigint, "
    "unique_reads bigint"
)
SAMPLE_SHEET = "row_id bigint, source_name string, ena_run string, listed_at timestamp"
ISOFORM_LABELS = (
    "label_id bigint, transcript_id string, functional int, labelled_at timestamp"
)

GFF_LINES = (
    "line_id bigint, annotation_version string, file_path string, line_text string"
)
STAR_LINES = "line_id bigint, file_path string, line_text string"
LABELLED_LINES = "line_id bigint, line_text string"
QUARANTINED_LINES = f"{STAR_LINES}, sample_id string, tissue string, problem string"

_FEATURE_BASE_FIELDS = (
    "seqname string, feature_type string, start_pos bigint, end_pos bigint, strand string, "
    "gene_id string, gene_name string, gene_type string, transcript_id string"
)
_CDS_FIELDS = "start_cds bigint, end_cds bigint, cds_coverage string"
_EXON_COUNT_FIELDS = "nexons bigint, ncds bigint"

FEATURES = f"{_FEATURE_BASE_FIELDS}, exon_id string, exon_number int"
EXONS = f"{FEATURES}, {_CDS_FIELDS}, {_EXON_COUNT_FIELDS}"
INTRONS = f"{_FEATURE_BASE_FIELDS}, cds_coverage string, intron_number int, {_EXON_COUNT_FIELDS}"
COMPLETE = f"{FEATURES}, {_CDS_FIELDS}, intron_number int, {_EXON_COUNT_FIELDS}"

JUNCTION_KEY_FIELDS = "seqname string, start_pos bigint, end_pos bigint"
TISSUE_PEAKS = f"{JUNCTION_KEY_FIELDS}, tissue string, unique_reads bigint"
JUNCTION_PEAKS = f"{JUNCTION_KEY_FIELDS}, unique_reads bigint, tissue string"

_SCORE_FIELDS = (
    "unique_reads bigint, tissue string, gene_mean double, gene_mean_cds double, rna2sj double, "
    "rna2sj_cds double, norm_rna2sj double, norm_rna2sj_cds double"
)
_TRANSCRIPT_FIELDS = "seqname string, gene_id string, gene_name string, gene_type string, transcript_id string"

JUNCTION_SCORES = f"{INTRONS}, {_SCORE_FIELDS}"
TRANSCRIPT_SCORES = f"{_TRANSCRIPT_FIELDS}, {_EXON_COUNT_FIELDS}, {_SCORE_FIELDS}"
LOCATED_TRANSCRIPT_SCORES = (
    f"{_TRANSCRIPT_FIELDS}, intron_number int, start_pos bigint, end_pos bigint, "
    f"{_EXON_COUNT_FIELDS}, {_SCORE_FIELDS}"
)
RECORD_OUTCOMES = "line_id bigint, outcome string, unique_reads bigint, rna2sj_cds double, parents array<string>"


def column_types(schema: str) -> dict[str, str]:
    """Map column names to SQL types, in order, for a schema defined in this module."""
    return dict(field.split() for field in schema.split(","))


def column_names(schema: str) -> list[str]:
    """Return the column names, in order, of a schema defined in this module."""
    return list(column_types(schema))


def with_version_column(df: DataFrame, columns: list[str]) -> list[str]:
    """Prepend the annotation version to ``columns`` if ``df`` has it, to keep versions separate."""
    return [VERSION_COLUMN, *columns] if VERSION_COLUMN in df.columns else columns
