"""Access to a study's landing tables and the intermediate DataFrames shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from splicemill import schemas
from splicemill.jobs.annotate import release_exons
from splicemill.operators import annotation, peaks, samples, scoring
from splicemill.plans.sizing import spread
from splicemill.sources.gff3 import parse_records
from splicemill.sources.labelled import parse_labelled_lines
from splicemill.sources.star import select_sample_files
from splicemill.storage import parquet
from splicemill.storage.releases import ReleaseStore
from splicemill.storage.scratch import new_scratch_path

TABLE_SCHEMAS = {
    "star_junctions": schemas.STAR_JUNCTIONS,
    "sample_sheet": schemas.SAMPLE_SHEET,
    "gene_features": schemas.FEATURES,
    "gff_lines": schemas.GFF_LINES,
    "star_lines": schemas.STAR_LINES,
    "labelled_lines": schemas.LABELLED_LINES,
    "isoform_labels": schemas.ISOFORM_LABELS,
    "patient_junctions": schemas.PATIENT_JUNCTIONS,
}

# The annotation version in ``gene_features``, then the ``gff_lines`` versions that queries use.
PARSED_VERSION = "g60"
PREVIOUS_GENCODE = "g61"
CURRENT_GENCODE = "g62"
CURRENT_REFSEQ = "r214"

# Directory prefix of the file paths in ``star_lines``.
NEW_BATCH_FOLDER = "incoming"


class Study:
    """Landing tables at ``<folder>/<name>.parquet`` and derived DataFrames, built on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table_name: str) -> str:
        """Return the path of a landing table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a landing table with its declared schema."""
        return parquet.load(
            self.spark, TABLE_SCHEMAS[table_name], self.path(table_name)
        )

    @cached_property
    def junctions(self) -> DataFrame:
        """All junction rows in the cohort, unfiltered."""
        return self.table("star_junctions")

    @cached_property
    def features(self) -> DataFrame:
        """The parsed annotation."""
        return self.table("gene_features")

    @cached_property
    def tissues(self) -> DataFrame:
        """One tissue per sample in the sample sheet."""
        return samples.get_sample_tissues(self.table("sample_sheet"))

    @cached_property
    def observations(self) -> DataFrame:
        """Annotated junction rows from samples in the sample sheet."""
        return samples.observations(self.junctions, self.tissues)

    @cached_property
    def tissue_peaks(self) -> DataFrame:
        """Each junction's maximum read count per tissue."""
        return peaks.tissue_peaks(self.observations)

    @cached_property
    def junction_peaks(self) -> DataFrame:
        """Each junction's maximum read count across all tissues."""
        return peaks.junction_peaks(self.tissue_peaks)

    @cached_property
    def exons(self) -> DataFrame:
        """Classified exons of the protein-coding genes in the parsed annotation."""
        return annotation.build_exon_table(self.features)

    @cached_property
    def introns(self) -> DataFrame:
        """Introns derived from ``exons``."""
        return annotation.derive_introns(self.exons)

    @cached_property
    def complete(self) -> DataFrame:
        """Exons and introns combined into one table."""
        return annotation.exons_and_introns(self.exons)

    @cached_property
    def intron_reads(self) -> DataFrame:
        """Introns joined to their junction's peak read count."""
        return scoring.join_peak_reads(self.introns, self.junction_peaks)

    @cached_property
    def junction_scores(self) -> DataFrame:
        """Introns scored relative to their gene's mean read counts."""
        return scoring.score_junctions(self.introns, self.junction_peaks)

    @cached_property
    def transcript_scores(self) -> DataFrame:
        """Transcripts scored by their weakest eligible intron."""
        return scoring.score_transcripts(self.junction_scores)

    @cached_property
    def gff_lines(self) -> DataFrame:
        """Raw GFF3 lines of all annotation versions."""
        return spread(self.table("gff_lines"))

    @cached_property
    def gff_records(self) -> DataFrame:
        """Well-formed records parsed from ``gff_lines``."""
        return parse_records(self.gff_lines)

    @cached_property
    def new_batch(self) -> DataFrame:
        """Raw lines of the incoming batch of junction files."""
        return select_sample_files(self.table("star_lines"), NEW_BATCH_FOLDER)

    @cached_property
    def labelled(self) -> DataFrame:
        """Parsed lines of the pre-labelled cohort, including invalid ones."""
        return parse_labelled_lines(self.table("labelled_lines"))

    def releases(self) -> dict[str, str]:
        """Map each raw annotation version to its path; each version runs as a separate job."""
        version_rows = (
            self.table("gff_lines").select(schemas.VERSION_COLUMN).distinct().collect()
        )
        return {version: self.path("gff_lines") for (version,) in sorted(version_rows)}

    def release_exons(self, version: str) -> DataFrame:
        """Return the classified exons of one raw annotation version."""
        return release_exons(self.spark, self.path("gff_lines"), version)

    def store_introns(self) -> ReleaseStore:
        """Save the parsed annotation's introns to a new release store in scratch space."""
        store = ReleaseStore(self.spark, new_scratch_path(self.spark, "releases"))
        store.save_introns(PARSED_VERSION, self.introns)
        return store
