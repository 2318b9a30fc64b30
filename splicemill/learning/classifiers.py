"""Classifiers for junction credibility and transcript functionality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.learning.crossfit import assign_fold, with_out_of_fold_probability
from splicemill.plans.sizing import partition_by
from splicemill.plans.windows import first_per_group, with_group_totals
from splicemill.schemas import GENE_COLUMNS, JUNCTION_COLUMNS, TRANSCRIPT_COLUMNS

JUNCTION_FOLDS = 3
JUNCTION_REG_PARAM = 0.001
JUNCTION_FEATURES = {
    "length": "ln(end_pos - start_pos + 1)",
    "unusual_length": "pow(ln((end_pos - start_pos + 1) / 1500), 2)",
    "samples": "ln(n_samples)",
    "one_off": "n_samples = 1",
    "peak_reads": "log1p(peak_reads)",
    "mean_reads": "log1p(mean_reads)",
    "ambiguous_reads": "log1p(mean_multimapping)",
    "longest_overhang": "longest_overhang",
    "mean_overhang": "mean_overhang",
    "overhang_unknown": "longest_overhang IS NULL",
    "major_motif": "motif IN (1, 2)",
    "noncanonical": "motif = 0",
}

ISOFORM_FOLDS = 5
ISOFORM_REG_PARAM = 0.1
ISOFORM_FEATURES = {
    "reads": "log1p(unique_reads)",
    "unsupported": "unique_reads = 0",
    "score": "sqrt(least(coalesce(rna2sj_cds, rna2sj, 0), 2))",
    "scaled_score": "norm_rna2sj",
    "share_of_best_reads": "try_divide(log1p(unique_reads), log1p(best_reads))",
    "coding": "ncds > 0",
    "coding_share": "ncds / nexons",
    "share_of_longest_cds": "try_divide(ncds, most_cds)",
    "exons": "ln(nexons)",
}


def junction_credibility(junctions_df: DataFrame) -> DataFrame:
    """Predict the probability that each distinct junction is annotated, given its features."""
    features_df = (
        partition_by(junctions_df, JUNCTION_COLUMNS)
        .groupBy(*JUNCTION_COLUMNS, "sample_id")
        .agg(
            F.expr("bool_or(annotated = 1) AS is_annotated"),
            *(
                F.expr(f"max({name}) AS {name}")
                for name in (
                    "unique_reads",
                    "multimapping_reads",
                    "overhang",
                    "intron_motif",
                )
            ),
        )
        .groupBy(*JUNCTION_COLUMNS)
        .agg(
            F.expr("bool_or(is_annotated) AS is_annotated"),
            F.expr("count(*) AS n_samples"),
            F.expr("max(unique_reads) AS peak_reads"),
            F.expr("avg(unique_reads) AS mean_reads"),
            F.expr("avg(multimapping_reads) AS mean_multimapping"),
            F.expr("max(overhang) AS longest_overhang"),
            F.expr("avg(overhang) AS mean_overhang"),
            F.expr("max(intron_motif) AS motif"),
        )
        .selectExpr(
            "*",
            "int(is_annotated) AS label",
            f"{assign_fold(JUNCTION_COLUMNS, JUNCTION_FOLDS)} AS fold",
        )
    )
    return with_out_of_fold_probability(
        features_df, JUNCTION_FEATURES, JUNCTION_FOLDS, JUNCTION_REG_PARAM
    ).selectExpr(*JUNCTION_COLUMNS, "is_annotated", "probability AS credibility")


def functional_isoforms(
    transcript_scores_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return each scored transcript's latest label and predicted probability of being functional.

    Folds are grouped by gene to prevent label leakage between isoforms. For the same reason, a
    transcript ID shared by genes in different folds is excluded from training.
    """
    latest_labels_df = first_per_group(
        labels_df.filter("functional IN (0, 1)"),
        ["transcript_id"],
        "labelled_at DESC, label_id DESC",
    ).select("transcript_id", "functional")
    with_gene_stats_df = with_group_totals(
        transcript_scores_df,
        GENE_COLUMNS,
        ["transcript_id"],
        best_reads="max(unique_reads)",
        most_cds="max(ncds)",
    ).selectExpr("*", f"{assign_fold(['gene_id'], ISOFORM_FOLDS)} AS fold")
    features_df = (
        with_group_totals(
            with_gene_stats_df,
            ["transcript_id"],
            GENE_COLUMNS,
            low="min(fold)",
            high="max(fold)",
        )
        .join(latest_labels_df, "transcript_id", "left")
        .selectExpr("*", "IF(low = high, functional, NULL) AS label")
    )
    return with_out_of_fold_probability(
        features_df, ISOFORM_FEATURES, ISOFORM_FOLDS, ISOFORM_REG_PARAM
    ).selectExpr(*TRANSCRIPT_COLUMNS, "functional", "probability")
