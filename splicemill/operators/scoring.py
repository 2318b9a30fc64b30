"""Score introns against their gene's mean reads, and transcripts by their weakest intron."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.functions.numeric import min_max_scale, round_half_even
from splicemill.plans.sizing import detect_hot_groups
from splicemill.plans.windows import (
    first_per_group,
    position_block_expr,
    top_per_group,
    with_group_totals,
)
from splicemill.schemas import (
    GENE_COLUMNS,
    JUNCTION_COLUMNS,
    JUNCTION_SCORES,
    LOCATED_TRANSCRIPT_SCORES,
    TRANSCRIPT_COLUMNS,
    TRANSCRIPT_SCORES,
    column_names,
    column_types,
    with_version_column,
)

IS_CODING = "cds_coverage = 'full'"
SCORE_DECIMALS = 4

# Maps each ratio column to the gene mean used as its denominator.
_RATIO_DENOMINATORS = {"rna2sj": "gene_mean", "rna2sj_cds": "gene_mean_cds"}


def join_peak_reads(introns: DataFrame, peaks: DataFrame) -> DataFrame:
    """Left join introns to junction peaks; unmatched introns get 0 reads and a null tissue."""
    introns = detect_hot_groups(introns, with_version_column(introns, GENE_COLUMNS))
    return introns.join(peaks, JUNCTION_COLUMNS, "left").selectExpr(
        *introns.columns, "ifnull(unique_reads, 0) AS unique_reads", "tissue"
    )


def compute_unrounded_scores(intron_reads: DataFrame) -> DataFrame:
    """Add both gene means, the read-to-mean ratios, and those ratios min-max scaled per gene.

    Means are over intron rows: zeros are included, and a shared junction counts once per
    transcript. ``gene_mean_cds`` uses coding introns only. A zero or null denominator yields null.
    """
    with_totals = with_group_totals(
        intron_reads,
        with_version_column(intron_reads, GENE_COLUMNS),
        salt_by=["transcript_id", position_block_expr("start_pos")],
        all_reads="sum(double(unique_reads))",
        all_introns="sum(1)",
        coding_reads=f"sum(IF({IS_CODING}, double(unique_reads), 0))",
        coding_introns=f"sum(int({IS_CODING}))",
        fewest_reads="min(unique_reads)",
        most_reads="max(unique_reads)",
    )
    with_means = with_totals.selectExpr(
        "*",
        "all_reads / all_introns AS gene_mean",
        "try_divide(coding_reads, coding_introns) AS gene_mean_cds",
    )
    ratio_exprs, scaled_exprs = [], []
    for name, mean_column in _RATIO_DENOMINATORS.items():
        ratio, min_ratio, max_ratio = (
            f"try_divide({reads_column}, {mean_column})"
            for reads_column in ("unique_reads", "fewest_reads", "most_reads")
        )
        ratio_exprs.append(f"{ratio} AS {name}")
        scaled_exprs.append(
            f"{min_max_scale(ratio, min_ratio, max_ratio)} AS norm_{name}"
        )
    return with_means.selectExpr(
        *intron_reads.columns,
        *_RATIO_DENOMINATORS.values(),
        *ratio_exprs,
        *scaled_exprs,
    )


def score_junctions(introns: DataFrame, peaks: DataFrame) -> DataFrame:
    """Score each intron from its junction's peak read count, rounding only as the last step."""
    columns = [
        (
            f"{round_half_even(name, SCORE_DECIMALS)} AS {name}"
            if sql_type == "double"
            else name
        )
        for name, sql_type in column_types(JUNCTION_SCORES).items()
    ]
    return compute_unrounded_scores(join_peak_reads(introns, peaks)).selectExpr(
        *with_version_column(introns, columns)
    )


def select_weakest_introns(intron_reads: DataFrame) -> DataFrame:
    """Select each transcript's intron with the fewest reads, among coding introns if it has any.

    Ties are broken by the lowest start position, regardless of strand.
    """
    order_by = f"{IS_CODING} DESC, unique_reads, start_pos"
    return first_per_group(
        intron_reads, with_version_column(intron_reads, TRANSCRIPT_COLUMNS), order_by
    )


def score_transcripts(
    junction_scores: DataFrame, keep_junction: bool = False
) -> DataFrame:
    """Return the scores of each transcript's weakest intron, optionally with its coordinates."""
    schema = LOCATED_TRANSCRIPT_SCORES if keep_junction else TRANSCRIPT_SCORES
    return select_weakest_introns(junction_scores).selectExpr(
        *with_version_column(junction_scores, column_names(schema))
    )


def filter_eligible_introns(introns: DataFrame) -> DataFrame:
    """Keep the introns eligible for scoring: a transcript's coding introns, or all if it has none.

    Adds ``n_eligible``, the number of eligible introns per transcript.
    """
    with_counts = with_group_totals(
        introns,
        with_version_column(introns, TRANSCRIPT_COLUMNS),
        salt_by=[position_block_expr("start_pos")],
        n_all="sum(1)",
        n_coding=f"sum(int({IS_CODING}))",
    )
    return with_counts.filter(f"{IS_CODING} OR n_coding = 0").selectExpr(
        "* EXCEPT (n_all, n_coding)", "IF(n_coding = 0, n_all, n_coding) AS n_eligible"
    )


def report_weakest_junctions(junction_scores: DataFrame) -> DataFrame:
    """Return each transcript's weakest eligible intron and the read count of the next weakest."""
    two_weakest = top_per_group(
        filter_eligible_introns(junction_scores),
        TRANSCRIPT_COLUMNS,
        "unique_reads, start_pos",
        2,
    )
    next_reads_expr = f"lead(unique_reads) OVER (PARTITION BY {', '.join(TRANSCRIPT_COLUMNS)} ORDER BY place)"
    intron_columns = ["intron_number", "start_pos", "end_pos", "cds_coverage"]
    support_columns = [
        "unique_reads",
        "tissue",
        "rna2sj",
        "rna2sj_cds",
        "n_eligible",
        "next_reads",
    ]
    return (
        two_weakest.withColumn("next_reads", F.expr(next_reads_expr))
        .filter("place = 1")
        .selectExpr(*TRANSCRIPT_COLUMNS, "gene_name", *intron_columns, *support_columns)
    )
