"""Classify annotated alternative splicing events and quantify their usage per tissue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.operators.samples import (
    filter_listed_samples,
    aggregate_positive_counts,
)
from splicemill.plans.scanning import materialize_with_small_splits
from splicemill.plans.windows import (
    position_block_expr,
    with_group_totals,
    with_running_aggregates,
)
from splicemill.schemas import (
    GENE_COLUMNS,
    JUNCTION_COLUMNS,
    MAX_BIGINT,
    TRANSCRIPT_COLUMNS,
)
from splicemill.storage.parquet import materialize


def sum_reads_by_tissue(junctions: DataFrame, tissues: DataFrame) -> DataFrame:
    """Sum the samples' counts per tissue and junction, annotated or not, as ``total_reads``."""
    return materialize_with_small_splits(
        filter_listed_samples(aggregate_positive_counts(junctions), tissues)
        .groupBy("tissue", *JUNCTION_COLUMNS)
        .agg(F.expr("sum(unique_reads) AS total_reads"))
    )


def compute_splice_site_usage(tissue_totals: DataFrame) -> DataFrame:
    """Compute each junction's fraction of the reads at its start and end sites, per tissue."""
    usage = tissue_totals
    for side, other_side in (("start", "end"), ("end", "start")):
        site_aggs = {f"{side}_reads": "sum(total_reads)", f"{side}_choices": "sum(1)"}
        site_key = ["tissue", "seqname", f"{side}_pos"]
        usage = with_group_totals(
            usage, site_key, [position_block_expr(f"{other_side}_pos")], **site_aggs
        )
    return usage.selectExpr(
        *tissue_totals.columns,
        "total_reads / start_reads AS start_share",
        "total_reads / end_reads AS end_share",
        "start_choices",
        "end_choices",
    )


def exon_inclusion(introns: DataFrame, tissue_totals: DataFrame) -> DataFrame:
    """Compute the per-tissue inclusion ratio (PSI) of each exon between two consecutive introns.

    Only exons with skipping reads are returned. Inclusion produces reads on two junctions and
    skipping on only one, so skipping reads are counted twice.
    """
    tissue_totals = materialize(tissue_totals)
    event_key = ["seqname", "left_start", "left_end", "right_start", "right_end"]
    intron_pairs = with_running_aggregates(
        introns,
        TRANSCRIPT_COLUMNS,
        ["start_pos"],
        position_block_expr("start_pos"),
        before={"left_start": "max(start_pos)", "left_end": "max(end_pos)"},
    )
    skip_junctions = tissue_totals.selectExpr(
        "seqname", "start_pos AS left_start", "end_pos AS right_end"
    )
    events = (
        intron_pairs.selectExpr("*", "start_pos AS right_start", "end_pos AS right_end")
        .join(skip_junctions, skip_junctions.columns, "left_semi")
        .selectExpr(*event_key)
        .distinct()
    )
    unpivot_junctions_expr = """stack(3, 'left', left_start, left_end,
                                        'right', right_start, right_end,
                                        'skip', left_start, right_end)"""
    return (
        events.selectExpr(
            "*", f"{unpivot_junctions_expr} AS (role, start_pos, end_pos)"
        )
        .join(tissue_totals, JUNCTION_COLUMNS)
        .groupBy(*event_key, "tissue")
        .agg(
            *(
                F.expr(f"sum(IF(role = '{role}', total_reads, 0)) AS {role}_reads")
                for role in ("left", "right", "skip")
            )
        )
        .selectExpr(
            "*",
            "(left_reads + right_reads) / (left_reads + right_reads + 2 * skip_reads) AS inclusion",
        )
    )


def classify_alternative_introns(exons_and_introns: DataFrame) -> DataFrame:
    """Flag each gene's distinct introns as constitutive or by alternative splicing event type.

    Each flag depends only on the nearest exon or intron, so running aggregates replace an all-pairs
    self-join. Each feature appears in both its original and mirrored orientation, with coordinates
    ``near`` and ``far``, so the same logic detects alternative starts and alternative ends.
    """
    exons_and_introns = materialize(
        exons_and_introns.selectExpr(
            *TRANSCRIPT_COLUMNS, "start_pos", "end_pos", "feature_type"
        )
    )
    oriented_features = (
        exons_and_introns.groupBy(
            *GENE_COLUMNS,
            "start_pos",
            "end_pos",
            F.expr("feature_type = 'exon' AS is_exon"),
        )
        .agg(F.expr("count(*) AS n_transcripts"))
        .selectExpr(
            "*",
            "stack(2, false, start_pos, end_pos, true, -end_pos, -start_pos) "
            "AS (mirrored, near, far)",
        )
    )
    block_expr = position_block_expr("near")
    introns = (
        with_running_aggregates(
            oriented_features,
            [*GENE_COLUMNS, "mirrored"],
            ["near", "is_exon", "far"],
            block_expr,
            before={"exon_reach": "max(IF(is_exon, far, NULL))"},
            after={"next_exon_end": "min(IF(is_exon, far, NULL))"},
        )
        .filter("NOT is_exon")
        .withColumn("next_exon_end", F.expr(f"ifnull(next_exon_end, {MAX_BIGINT})"))
    )
    with_alt_site_flag = with_running_aggregates(
        introns,
        [*GENE_COLUMNS, "mirrored", "far"],
        ["near"],
        block_expr,
        before={"earlier_next_exon_end": "max(next_exon_end)"},
        after={"later_near": "min(near)"},
    ).selectExpr(
        "*",
        "(near < earlier_next_exon_end OR later_near < next_exon_end) IS TRUE AS has_rival",
    )
    flags = {
        "skips_exon": "next_exon_end <= far",
        "retained": "(exon_reach > far) IS TRUE",
        "alt_start": "has_rival AND NOT mirrored",
        "alt_end": "has_rival AND mirrored",
    }
    spliced_transcript_counts = (
        exons_and_introns.filter("feature_type = 'intron'")
        .groupBy(*GENE_COLUMNS)
        .agg(F.expr("count(DISTINCT transcript_id) AS n_spliced"))
    )
    intron_columns = [*GENE_COLUMNS, "start_pos", "end_pos", "n_transcripts"]
    return (
        with_alt_site_flag.groupBy(*intron_columns)
        .agg(
            *(
                F.expr(f"bool_or({condition}) AS {name}")
                for name, condition in flags.items()
            )
        )
        .join(materialize(spliced_transcript_counts), GENE_COLUMNS)
        .selectExpr(
            *intron_columns, "n_transcripts = n_spliced AS constitutive", *flags
        )
    )
