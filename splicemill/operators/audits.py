"""Detect mismatches between samples, sample sheet and annotation that silently distort scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.functions.text import strip_chr_prefix
from splicemill.operators.samples import (
    filter_listed_samples,
    aggregate_sample_counts,
    parse_sheet_entries,
)
from splicemill.plans.scanning import materialize_with_small_splits
from splicemill.plans.sizing import materialize_lookup
from splicemill.schemas import GENE_COLUMNS, JUNCTION_COLUMNS


def reconcile_sample_sheet(junctions: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Return each sample's ``status``: 'unlisted', 'undelivered', 'conflict' or 'ok'."""
    entries = parse_sheet_entries(sample_sheet)
    listed_samples = entries.groupBy("sample_id").agg(
        F.expr("count(*) AS sheet_rows"),
        F.expr("count(DISTINCT source_name) AS source_names"),
    )
    delivered_samples = junctions.groupBy("sample_id").agg(
        F.expr("count(*) AS junction_rows"),
        F.expr("count(DISTINCT aligned_at) AS alignments"),
    )
    count_columns = ["sheet_rows", "source_names", "junction_rows", "alignments"]
    return listed_samples.join(delivered_samples, "sample_id", "full").selectExpr(
        "sample_id",
        """CASE WHEN sheet_rows IS NULL THEN 'unlisted'
                WHEN junction_rows IS NULL THEN 'undelivered'
                WHEN source_names > 1 THEN 'conflict'
                ELSE 'ok' END AS status""",
        *(f"ifnull({name}, 0) AS {name}" for name in count_columns),
    )


def find_unknown_sequence_names(junctions: DataFrame, features: DataFrame) -> DataFrame:
    """Count each sample's junctions and reads on sequences missing from the annotation.

    An annotated sequence name is suggested if it matches after stripping the 'chr' prefix.
    """
    known_seqnames = materialize_lookup(features.select("seqname").distinct())
    normalized_name = F.expr(f"{strip_chr_prefix('seqname')} AS bare_name")
    suggestions = known_seqnames.groupBy(normalized_name).agg(
        F.expr("min(seqname) AS suggested_seqname")
    )
    unmatched_counts = materialize_with_small_splits(
        aggregate_sample_counts(junctions.join(known_seqnames, "seqname", "left_anti"))
        .groupBy("sample_id", "seqname")
        .agg(
            F.expr("count(*) AS n_junctions"), F.expr("sum(unique_reads) AS lost_reads")
        )
    )
    return (
        unmatched_counts.select("*", normalized_name)
        .join(suggestions, "bare_name", "left")
        .drop("bare_name")
    )


def find_misflagged_introns(
    introns: DataFrame, junctions: DataFrame, tissues: DataFrame
) -> DataFrame:
    """Return introns whose peak would be higher if the aligner's ``annotated`` flag were ignored.

    This happens when samples were aligned against a different annotation version.
    """
    transcript_counts = introns.groupBy(*JUNCTION_COLUMNS).agg(
        F.expr("count(*) AS n_transcripts")
    )
    sample_reads = (
        filter_listed_samples(junctions, tissues)
        .groupBy(*JUNCTION_COLUMNS, "sample_id")
        .agg(
            F.expr("max(unique_reads) AS reads"),
            F.expr("max(IF(annotated = 1, unique_reads, 0)) AS flagged_reads"),
        )
    )
    flagged_peak = (
        f"max(flagged_reads) OVER (PARTITION BY {', '.join(JUNCTION_COLUMNS)})"
    )
    return (
        sample_reads.join(transcript_counts, JUNCTION_COLUMNS)
        .selectExpr("*", f"{flagged_peak} AS flagged_peak")
        .filter("reads > flagged_peak")
        .groupBy(*JUNCTION_COLUMNS, "flagged_peak")
        .agg(
            F.expr("max(reads) AS unfiltered_peak"),
            F.expr("max(n_transcripts) AS n_transcripts"),
            F.expr("count(*) AS n_samples"),
        )
    )


def find_antisense_introns(introns: DataFrame, observations: DataFrame) -> DataFrame:
    """Return introns whose peak comes from reads aligned to the opposite strand.

    Peaks ignore strand, so either the intron's support is inflated or its transcript's strand is
    wrong. ``sense_peak`` is the peak over reads on the intron's own strand or an undefined strand.
    """
    peaks = observations.groupBy(*JUNCTION_COLUMNS).agg(
        F.expr("max(unique_reads) AS unique_reads"),
        F.expr("max(IF(nstrand <=> 2, 0, unique_reads)) AS plus_peak"),
        F.expr("max(IF(nstrand <=> 1, 0, unique_reads)) AS minus_peak"),
    )
    intron_key = [*GENE_COLUMNS, "start_pos", "end_pos", "strand"]
    return (
        introns.groupBy(*intron_key)
        .agg(F.expr("count(*) AS n_transcripts"))
        .join(peaks, JUNCTION_COLUMNS)
        .selectExpr(
            *intron_key,
            "n_transcripts",
            "unique_reads",
            "CASE strand WHEN '+' THEN plus_peak WHEN '-' THEN minus_peak END AS sense_peak",
        )
        .filter("sense_peak < unique_reads")
    )
