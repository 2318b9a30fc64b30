"""Detect unannotated junctions and relate them to annotated genes and splice sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.operators.peaks import unfiltered_peaks
from splicemill.plans.intervals import min_over_containing_intervals
from splicemill.plans.windows import (
    first_per_group,
    position_block_expr,
    with_running_aggregates,
)
from splicemill.schemas import GENE_COLUMNS, JUNCTION_COLUMNS
from splicemill.storage.parquet import materialize

MIN_NOVEL_SAMPLES = 3

MAX_CORRECTION_SHIFT = 30
MIN_CORRECTION_READS = 5
CORRECTION_FACTOR = 10

_ENDS = ("start", "end")


def find_novel_junctions(junctions: DataFrame, introns: DataFrame) -> DataFrame:
    """Find recurrent junctions absent from the annotation and not flagged as known by the aligner.

    ``novelty`` indicates which splice sites are new: 'new_start', 'new_end', 'new_both', or
    'new_pairing' if both are annotated in other introns.
    """
    annotated = materialize(introns.selectExpr(*JUNCTION_COLUMNS).distinct())
    novel = (
        junctions.groupBy(*JUNCTION_COLUMNS, "sample_id")
        .agg(
            F.expr("max(unique_reads) AS reads"),
            F.expr("bool_or(annotated <=> 1) AS flagged"),
        )
        .groupBy(*JUNCTION_COLUMNS)
        .agg(
            F.expr("bool_or(flagged) AS flagged"),
            F.expr("count_if(reads >= 1) AS n_samples"),
            F.expr("sum(reads) AS total_reads"),
            F.expr("max(reads) AS peak_reads"),
        )
        .filter(f"NOT flagged AND n_samples >= {MIN_NOVEL_SAMPLES}")
        .join(annotated, JUNCTION_COLUMNS, "left_anti")
    )
    for end in _ENDS:
        join_keys = ["seqname", f"{end}_pos"]
        novel = novel.join(
            annotated.selectExpr(*join_keys, f"true AS known_{end}").distinct(),
            join_keys,
            "left",
        )
    return novel.selectExpr(
        *JUNCTION_COLUMNS,
        """CASE WHEN known_start AND known_end THEN 'new_pairing' WHEN known_start THEN 'new_end'
                WHEN known_end THEN 'new_start' ELSE 'new_both' END AS novelty""",
        "n_samples",
        "total_reads",
        "peak_reads",
    )


def assign_junctions_to_genes(junctions: DataFrame, features: DataFrame) -> DataFrame:
    """Classify each distinct junction as 'inside', 'bridging', 'overlapping' or 'intergenic'.

    ``gene_id`` is the shortest gene containing the junction. Overlapping genes are counted rather
    than listed: genes starting at or before the junction's end, minus those ending before its
    start. A junction spanning a whole chromosome therefore costs no more than a short one.
    """
    observed = materialize(junctions.selectExpr(*JUNCTION_COLUMNS).distinct())
    genes = materialize(
        features.filter("gene_id IS NOT NULL")
        .groupBy(*GENE_COLUMNS)
        .agg(F.expr("min(start_pos) AS start_pos"), F.expr("max(end_pos) AS end_pos"))
    )
    intervals = genes.selectExpr(
        *JUNCTION_COLUMNS, "struct(end_pos - start_pos, gene_id) AS gene"
    )
    shortest_genes = min_over_containing_intervals(
        observed, intervals, "gene"
    ).selectExpr(*JUNCTION_COLUMNS, "gene.gene_id")

    gene_counts = materialize(_compute_cumulative_gene_counts(observed, genes))
    with_counts = observed
    for end in _ENDS:
        site_counts = gene_counts.toDF(
            "seqname", f"{end}_pos", f"opened_by_{end}", f"closed_before_{end}"
        )
        with_counts = with_counts.join(site_counts, ["seqname", f"{end}_pos"])
    return with_counts.join(shortest_genes, JUNCTION_COLUMNS, "left").selectExpr(
        *JUNCTION_COLUMNS,
        """CASE WHEN gene_id IS NOT NULL THEN 'inside'
                WHEN opened_by_start > closed_before_start AND opened_by_end > closed_before_end
                    THEN 'bridging'
                WHEN opened_by_end > closed_before_start THEN 'overlapping'
                ELSE 'intergenic' END AS placement""",
        "gene_id",
        "opened_by_end - closed_before_start AS n_genes",
    )


def nearest_splice_sites(junctions: DataFrame, introns: DataFrame) -> DataFrame:
    """Compute each unannotated junction's offsets from the nearest annotated start and end sites.

    Ties go to the lower position. Offsets are null on a sequence without introns.
    """
    annotated = materialize(introns.selectExpr(*JUNCTION_COLUMNS).distinct())
    unannotated = materialize(
        unfiltered_peaks(junctions).join(annotated, JUNCTION_COLUMNS, "left_anti")
    )
    unpivot_expr = "stack(2, 'start', start_pos, 'end', end_pos) AS (side, position)"
    sites = (
        annotated.selectExpr("seqname", unpivot_expr, "true AS is_known")
        .union(unannotated.selectExpr("seqname", unpivot_expr, "false"))
        .groupBy("seqname", "side", "position")
        .agg(F.expr("IF(bool_or(is_known), position, NULL) AS site"))
    )
    with_neighbors = with_running_aggregates(
        sites,
        ["seqname", "side"],
        ["position"],
        position_block_expr("position"),
        large_groups=True,
        before={"below": "max(site)"},
        after={"above": "min(site)"},
    )
    nearest_expr = (
        "coalesce(site, IF(position - below <= above - position, below, above), below)"
    )
    offsets = materialize(
        with_neighbors.selectExpr(
            "seqname", "side", "position", f"position - {nearest_expr} AS offset"
        )
    )
    for end in _ENDS:
        site_offsets = offsets.filter(f"side = '{end}'").selectExpr(
            "seqname", f"position AS {end}_pos", f"offset AS {end}_offset"
        )
        unannotated = unannotated.join(site_offsets, ["seqname", f"{end}_pos"])
    return unannotated.selectExpr(
        *JUNCTION_COLUMNS, "start_offset", "end_offset", "peak_reads"
    )


def intron_corrections(junctions: DataFrame, introns: DataFrame) -> DataFrame:
    """Suggest a nearby junction with far more reads for each weakly supported intron.

    The range join bins both ends, so each intron probes at most four cells of bounded size.
    """
    read_counts = materialize(
        unfiltered_peaks(junctions)
        .join(
            introns.selectExpr(*JUNCTION_COLUMNS, "true AS known").distinct(),
            JUNCTION_COLUMNS,
            "full",
        )
        .filter(f"known OR peak_reads >= {MIN_CORRECTION_READS}")
        .selectExpr(
            *JUNCTION_COLUMNS,
            "ifnull(peak_reads, 0) AS reads",
            "known IS NOT NULL AS known",
        )
    )
    max_shift = MAX_CORRECTION_SHIFT
    bin_width = 2 * MAX_CORRECTION_SHIFT + 1
    candidates = read_counts.filter(f"reads >= {MIN_CORRECTION_READS}").selectExpr(
        "seqname",
        *(f"{end}_pos div {bin_width} AS {end}_cell" for end in _ENDS),
        *(f"{end}_pos AS suggested_{end}" for end in _ENDS),
        "reads AS suggested_reads",
        "known AS already_annotated",
    )
    probes = read_counts.filter("known").selectExpr(
        *JUNCTION_COLUMNS, "reads AS own_reads"
    )
    for end in _ENDS:
        cells_expr = f"sequence(({end}_pos - {max_shift}) div {bin_width}, ({end}_pos + {max_shift}) div {bin_width})"
        probes = probes.selectExpr("*", f"explode({cells_expr}) AS {end}_cell")
    distance_expr = (
        "greatest(abs(suggested_start - start_pos), abs(suggested_end - end_pos))"
    )
    corrections = (
        probes.join(candidates, ["seqname", "start_cell", "end_cell"])
        .filter(f"{distance_expr} BETWEEN 1 AND {max_shift}")
        .filter(f"suggested_reads div {CORRECTION_FACTOR} >= own_reads")
        .drop("start_cell", "end_cell")
    )
    return first_per_group(
        corrections,
        JUNCTION_COLUMNS,
        "suggested_reads DESC, suggested_start, suggested_end",
    )


def _compute_cumulative_gene_counts(
    junctions: DataFrame, genes: DataFrame
) -> DataFrame:
    """Count the genes starting at or before each junction endpoint, and those ending before it."""
    events = (
        genes.selectExpr(
            "seqname",
            "stack(2, start_pos, 1, 0, end_pos, 0, 1) AS (position, opens, closes)",
        )
        .union(
            junctions.selectExpr(
                "seqname", "explode(array(start_pos, end_pos))", "0", "0"
            )
        )
        .groupBy("seqname", "position")
        .agg(F.expr("sum(opens) AS opens"), F.expr("sum(closes) AS closes"))
    )
    return with_running_aggregates(
        events,
        ["seqname"],
        ["position"],
        position_block_expr("position"),
        large_groups=True,
        before={"opened": "sum(opens)", "closed": "sum(closes)"},
    ).selectExpr("seqname", "position", "opened + opens AS opened", "closed")
