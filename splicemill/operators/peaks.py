"""Aggregate a cohort's observations into peak (maximum) read counts per junction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splicemill.functions.numeric import round_half_even
from splicemill.plans.sizing import partition_by
from splicemill.plans.windows import first_per_group
from splicemill.schemas import JUNCTION_COLUMNS

# Summary metric for a peak table in run reports.
MEAN_PEAK = round_half_even("avg(unique_reads)", 3)


def tissue_peaks(observations: DataFrame) -> DataFrame:
    """Return each junction's peak read count per tissue: the maximum over replicates, not the sum.

    A large cohort is repartitioned by junction, so each task holds a fixed share of the peaks and
    ``junction_peaks`` needs no second shuffle.
    """
    return (
        partition_by(observations, JUNCTION_COLUMNS)
        .groupBy(*JUNCTION_COLUMNS, "tissue")
        .agg(F.expr("max(unique_reads) AS unique_reads"))
    )


def junction_peaks(peaks_by_tissue: DataFrame) -> DataFrame:
    """Keep each junction's highest tissue peak, breaking ties by ascending tissue name."""
    top_peaks = first_per_group(
        peaks_by_tissue, JUNCTION_COLUMNS, "unique_reads DESC, tissue NULLS LAST"
    )
    return top_peaks.selectExpr(*JUNCTION_COLUMNS, "unique_reads", "tissue")


def peak_sort_order() -> list[str | Column]:
    """Return the sort order used to export both peak tables."""
    return ["start_pos", "end_pos", F.desc("unique_reads"), "seqname", "tissue"]


def unfiltered_peaks(junctions: DataFrame) -> DataFrame:
    """Return each junction's maximum read count as ``peak_reads``, regardless of sample or flag."""
    return junctions.groupBy(*JUNCTION_COLUMNS).agg(
        F.expr("max(unique_reads) AS peak_reads")
    )


def select_best_across_sequences(peaks: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the highest peak per coordinate pair, matching the legacy key without ``seqname``."""
    order_by = "unique_reads DESC, tissue NULLS LAST, seqname"
    return first_per_group(peaks, ["start_pos", "end_pos", *extra_keys], order_by)


def compute_coordinate_only_peaks(peaks_by_tissue: DataFrame) -> DataFrame:
    """Compute both peak tables using a key that omits the sequence name.

    Junctions on different sequences can then collide. ``lost_sequences`` counts the discarded ones,
    whose introns would score 0. Use this to reconcile tables that were built with that key.
    """
    group_keys = ["peak_kind", "key_tissue", "start_pos", "end_pos"]
    stacked = peaks_by_tissue.selectExpr(
        "*",
        "stack(2, 'position', string(NULL), 'tissue', tissue) AS (peak_kind, key_tissue)",
    )
    return (
        stacked.groupBy(*group_keys, "seqname")
        .agg(F.expr("min(struct(-unique_reads AS negated, tissue, seqname)) AS best"))
        .groupBy(*group_keys)
        .agg(F.expr("min(best) AS best"), F.expr("count(*) - 1 AS lost_sequences"))
        .selectExpr(
            "peak_kind",
            "best.seqname",
            "start_pos",
            "end_pos",
            "-best.negated AS unique_reads",
            "best.tissue",
            "lost_sequences",
        )
    )


def pool_cohorts(cohort_peaks: DataFrame, labelled_peaks: DataFrame) -> DataFrame:
    """Merge the junction peaks of the sample cohort and a pre-labelled cohort.

    ``confirmed_by`` indicates which cohorts have at least one read at the junction.
    """

    def prefix_columns(peaks: DataFrame, prefix: str) -> DataFrame:
        return peaks.selectExpr(
            *JUNCTION_COLUMNS,
            f"unique_reads AS {prefix}_reads",
            f"tissue AS {prefix}_tissue",
        )

    return (
        prefix_columns(cohort_peaks, "cohort")
        .join(prefix_columns(labelled_peaks, "labelled"), JUNCTION_COLUMNS, "full")
        .selectExpr("*", "greatest(cohort_reads, labelled_reads) AS unique_reads")
        .selectExpr(
            *JUNCTION_COLUMNS,
            "cohort_reads",
            "labelled_reads",
            "unique_reads",
            """least(IF(cohort_reads = unique_reads, cohort_tissue, NULL),
                     IF(labelled_reads = unique_reads, labelled_tissue, NULL)) AS tissue""",
            """CASE WHEN cohort_reads >= 1 AND labelled_reads >= 1 THEN 'both'
                    WHEN cohort_reads >= 1 THEN 'cohort'
                    WHEN labelled_reads >= 1 THEN 'labelled'
                    ELSE 'neither' END AS confirmed_by""",
        )
    )
