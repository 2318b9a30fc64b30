"""Compare scored transcripts within each gene and across all genes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.operators.peaks import junction_peaks
from splicemill.operators.scoring import (
    IS_CODING,
    join_peak_reads,
    filter_eligible_introns,
    select_weakest_introns,
)
from splicemill.operators.support import score_transcripts_by_tissue
from splicemill.plans.windows import (
    top_per_group,
    with_group_totals,
    with_running_aggregates,
)
from splicemill.schemas import GENE_COLUMNS, TRANSCRIPT_COLUMNS
from splicemill.storage.parquet import materialize

SWITCH_MIN_READS = 5
SWITCH_FACTOR = 2

_CANDIDATE_ORDER = "unique_reads DESC, n_eligible DESC, transcript_id"


def select_coding_candidates(intron_reads: DataFrame) -> DataFrame:
    """Return the weakest intron and ``n_eligible`` for each transcript with a coding intron."""
    return select_weakest_introns(
        filter_eligible_introns(intron_reads.filter(IS_CODING))
    )


def select_best_isoform_per_gene(candidates: DataFrame) -> DataFrame:
    """Select each gene's best-supported candidate and runner-up; longer intron chains win ties."""
    with_counts = with_group_totals(
        candidates, GENE_COLUMNS, ["transcript_id"], n_candidates="sum(1)"
    )
    output_columns = {
        "transcript_id": (1, "transcript_id"),
        "unique_reads": (1, "unique_reads"),
        "rna2sj_cds": (1, "rna2sj_cds"),
        "runner_up_id": (2, "transcript_id"),
        "runner_up_reads": (2, "unique_reads"),
        "n_candidates": (1, "n_candidates"),
    }
    return (
        top_per_group(with_counts, GENE_COLUMNS, _CANDIDATE_ORDER, 2)
        .groupBy(*GENE_COLUMNS)
        .agg(
            *(
                F.expr(f"max({column}) FILTER (WHERE place = {rank}) AS {alias}")
                for alias, (rank, column) in output_columns.items()
            )
        )
    )


def isoform_switches(introns: DataFrame, peaks_by_tissue: DataFrame) -> DataFrame:
    """Find tissues where an alternative isoform clearly outscores the gene's overall best one."""
    coding_introns = materialize(introns.filter(IS_CODING))
    peaks_by_tissue = materialize(peaks_by_tissue)
    candidates = select_coding_candidates(
        join_peak_reads(coding_introns, junction_peaks(peaks_by_tissue))
    )
    sort_key = "struct(-unique_reads, -n_eligible, transcript_id)"
    with_best = with_group_totals(
        candidates, GENE_COLUMNS, ["transcript_id"], best=f"min({sort_key})"
    )
    return (
        score_transcripts_by_tissue(coding_introns, peaks_by_tissue)
        .join(
            with_best.selectExpr(*TRANSCRIPT_COLUMNS, "best.transcript_id AS usual_id"),
            TRANSCRIPT_COLUMNS,
        )
        .groupBy(*GENE_COLUMNS, "tissue", "usual_id")
        .agg(
            F.expr(
                "max(unique_reads) FILTER (WHERE transcript_id = usual_id) AS usual_reads"
            ),
            F.expr(
                "min(struct(-unique_reads AS negated, transcript_id)) "
                "FILTER (WHERE transcript_id <> usual_id) AS rival"
            ),
        )
        .selectExpr(
            "* EXCEPT (rival)",
            "rival.transcript_id AS rival_id",
            "-rival.negated AS rival_reads",
        )
        .filter(f"rival_reads >= {SWITCH_MIN_READS}")
        .filter(f"rival_reads div {SWITCH_FACTOR} >= usual_reads")
    )


def summarize_gene_support(exons: DataFrame, intron_reads: DataFrame) -> DataFrame:
    """Count each gene's transcripts and coding introns, and summarize their read support."""
    intron_reads = materialize(intron_reads)
    genes = exons.groupBy(*GENE_COLUMNS).agg(
        F.expr("count(DISTINCT transcript_id) AS n_transcripts")
    )
    scored_counts = (
        select_weakest_introns(intron_reads)
        .groupBy(*GENE_COLUMNS)
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("count_if(unique_reads >= 1) AS n_supported"),
        )
    )
    coding_intron_counts = (
        intron_reads.filter(IS_CODING)
        .selectExpr(*GENE_COLUMNS, "start_pos", "end_pos", "unique_reads")
        .distinct()
        .groupBy(*GENE_COLUMNS)
        .agg(
            F.expr("count(*) AS n_coding_introns"),
            F.expr("count_if(unique_reads = 0) AS n_unsupported_introns"),
        )
    )
    return (
        genes.join(scored_counts, GENE_COLUMNS, "left")
        .join(coding_intron_counts, GENE_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE WHEN n_scored = 0 THEN 'unscored' WHEN n_supported = 0 THEN 'none'
                    WHEN n_supported = n_scored THEN 'all' ELSE 'some' END AS status""",
        )
    )


def compute_isoform_specific_support(intron_reads: DataFrame) -> DataFrame:
    """Summarize each transcript's reads on introns that no other isoform of its gene shares."""
    with_counts = with_group_totals(
        intron_reads,
        [*GENE_COLUMNS, "start_pos", "end_pos"],
        ["transcript_id"],
        users="sum(1)",
    )
    return (
        with_counts.selectExpr(
            *TRANSCRIPT_COLUMNS, "IF(users = 1, unique_reads, NULL) AS private_reads"
        )
        .groupBy(*TRANSCRIPT_COLUMNS)
        .agg(
            F.expr("count(*) AS n_introns"),
            F.expr("count(private_reads) AS n_private"),
            F.expr("count_if(private_reads >= 1) AS n_private_seen"),
            F.expr("min(private_reads) AS min_private_reads"),
            F.expr("max(private_reads) AS max_private_reads"),
        )
    )


def compute_score_percentiles(transcript_scores: DataFrame) -> DataFrame:
    """Compute exact coding score percentiles, overall and among transcripts with equal ``ncds``.

    Ranks come from histograms of the rounded scores, so no task sorts all transcripts.
    """
    columns = [*TRANSCRIPT_COLUMNS, "ncds", "rna2sj_cds"]
    scored = materialize(
        transcript_scores.filter("rna2sj_cds IS NOT NULL").selectExpr(*columns)
    )
    # Count each transcript twice: in its own ncds group and in the overall group (ncds = -1).
    histograms = (
        scored.selectExpr("rna2sj_cds", "explode(array(-1L, ncds)) AS ncds")
        .groupBy("ncds", "rna2sj_cds")
        .agg(F.expr("count(*) AS equal"))
    )
    cumulative_counts = with_running_aggregates(
        histograms,
        ["ncds"],
        ["rna2sj_cds"],
        "floor(rna2sj_cds)",
        large_groups=True,
        before={"lower": "sum(equal)"},
        overall={"total": "sum(equal)"},
    )
    percentiles = materialize(
        cumulative_counts.selectExpr("*", "(lower + equal) / total AS fraction")
    )
    overall_percentiles = percentiles.filter("ncds = -1").selectExpr(
        "rna2sj_cds",
        "total - lower - equal + 1 AS score_rank",
        "fraction AS overall_fraction",
    )
    peer_percentiles = percentiles.selectExpr(
        "ncds", "rna2sj_cds", "fraction AS peer_fraction"
    )
    return (
        scored.join(overall_percentiles, "rna2sj_cds")
        .join(peer_percentiles, ["ncds", "rna2sj_cds"])
        .selectExpr(*columns, "score_rank", "overall_fraction", "peer_fraction")
    )
