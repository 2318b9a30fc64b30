"""Summary statistics for annotations and scoring runs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.operators.features import IS_EXON_OR_CDS
from splicemill.operators.peaks import MEAN_PEAK
from splicemill.schemas import JUNCTION_COLUMNS, TRANSCRIPT_COLUMNS, with_version_column


def compute_coverage_histogram(exons_and_introns: DataFrame) -> DataFrame:
    """Count exons and introns per CDS coverage class, both in total and by distinct position."""
    return exons_and_introns.groupBy(
        *with_version_column(exons_and_introns, ["feature_type", "cds_coverage"])
    ).agg(
        F.expr("count(*) AS n_features"),
        F.expr(f"count(DISTINCT {', '.join(JUNCTION_COLUMNS)}) AS n_distinct"),
    )


def summarize_peaks(peaks_by_tissue: DataFrame) -> DataFrame:
    """Return one row with the row counts and mean reads of the junction and tissue peak tables."""
    peaks_by_junction = peaks_by_tissue.groupBy(*JUNCTION_COLUMNS).agg(
        F.expr("max(unique_reads) AS unique_reads")
    )
    return _merge_single_row_tables(
        *(
            peaks.selectExpr(
                f"count(*) AS n_{level}_peaks", f"{MEAN_PEAK} AS mean_{level}_peak"
            )
            for level, peaks in {
                "junction": peaks_by_junction,
                "tissue": peaks_by_tissue,
            }.items()
        )
    )


def summarize_run(
    features: DataFrame,
    exons_and_introns: DataFrame,
    junctions: DataFrame,
    peaks_by_tissue: DataFrame,
) -> DataFrame:
    """Return one row with a scoring run's input and output counts and its mean peak reads."""
    per_transcript = exons_and_introns.groupBy(*TRANSCRIPT_COLUMNS).agg(
        F.expr("count_if(feature_type = 'exon') AS exons"),
        F.expr("count_if(feature_type = 'intron') AS introns"),
    )
    summary = _merge_single_row_tables(
        features.filter(IS_EXON_OR_CDS).selectExpr("count(*) AS n_features"),
        junctions.selectExpr("count(DISTINCT sample_id) AS n_samples"),
        per_transcript.selectExpr(
            "ifnull(sum(exons), 0) AS n_exons",
            "ifnull(sum(introns), 0) AS n_introns",
            "count_if(introns > 0) AS n_transcripts",
        ),
        summarize_peaks(peaks_by_tissue),
    )
    return summary.selectExpr(
        "n_features",
        "n_samples",
        "n_exons",
        "n_introns",
        "n_junction_peaks",
        "n_tissue_peaks",
        "n_transcripts",
        "mean_junction_peak",
        "mean_tissue_peak",
    )


def _merge_single_row_tables(*dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
