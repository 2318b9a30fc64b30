"""Assemble transcript models for well-supported junctions absent from the annotation.

A model is an annotated transcript (its template) with a single edit. Either one junction joins a
splice site of the template to another of its exons, possibly extending or truncating that exon, or
two junctions insert a novel exon into one of its introns. All other introns are annotated.

Upstream and downstream totals and weakest introns are precomputed for each template exon, so a
model is scored from just the two exons flanking its edit, regardless of the template's length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splicemill.functions.numeric import round_half_even
from splicemill.operators.annotation import derive_introns
from splicemill.operators.peaks import junction_peaks, tissue_peaks
from splicemill.operators.samples import filter_listed_samples, observations
from splicemill.operators.scoring import (
    IS_CODING,
    SCORE_DECIMALS,
    join_peak_reads,
    compute_unrounded_scores,
)
from splicemill.plans.concurrency import run_concurrently
from splicemill.plans.intervals import join_contained
from splicemill.plans.salting import join_lookup
from splicemill.plans.sizing import materialize_lookup, partition_by
from splicemill.plans.windows import (
    first_per_group,
    position_block_expr,
    with_running_aggregates,
)
from splicemill.schemas import GENE_COLUMNS, JUNCTION_COLUMNS, TRANSCRIPT_COLUMNS
from splicemill.storage.parquet import materialize

MIN_SAMPLES = 3
MIN_PEAK_READS = 5

_NOVEL_JUNCTION_KEY = ["seqname", "novel_start", "novel_end"]
_GENE_NOVEL_JUNCTION_KEY = [*GENE_COLUMNS, "novel_start", "novel_end"]
_EVIDENCE_STRUCT = (
    "struct(novel_start, novel_end, novel_samples, novel_reads, novel_tissue)"
)
_CODING_BASES = "IF(cds_coverage = 'none', 0, least(end_cds, end_pos) - greatest(start_cds, start_pos) + 1)"


def assemble_novel_isoforms(
    exons: DataFrame, junctions: DataFrame, tissues: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return scored models for recurrent unannotated junctions, and the unassembled junctions.

    A model's ``event`` is 'exon_skipping', 'alternative_start', 'alternative_end' or 'new_exon';
    only the last has a second junction. ``keeps_frame`` is true if the edit changes the coding
    length by a multiple of three. A model is scored by its weakest eligible intron against its
    gene's annotated means, so its scores are comparable to those of its template, ``template_id``.

    An unassembled junction's ``reason`` is 'no_known_site' if it shares no splice site with an
    annotated intron, 'no_sound_template' if it shares one only with transcripts whose exons abut
    or overlap, and otherwise 'leaves_transcript': its other end lies outside the templates' exons.
    """

    def prepare_annotation() -> tuple[DataFrame, DataFrame, DataFrame]:
        materialized_exons = materialize(exons)
        peaks = junction_peaks(tissue_peaks(observations(junctions, tissues)))
        introns = materialize(
            compute_unrounded_scores(
                join_peak_reads(derive_introns(materialized_exons), peaks)
            )
        )
        templates = materialize(_build_templates(materialized_exons, introns))
        return (
            introns,
            templates,
            materialize(_build_flanking_exons(materialized_exons, introns, templates)),
        )

    (introns, templates, flanks), supported = run_concurrently(
        exons.sparkSession,
        prepare_annotation,
        lambda: materialize(
            _find_supported_junctions(filter_listed_samples(junctions, tissues))
        ),
    )
    novel_junctions = supported.join(
        introns.select(*JUNCTION_COLUMNS).toDF(*_NOVEL_JUNCTION_KEY),
        _NOVEL_JUNCTION_KEY,
        "left_anti",
    )
    splice_sites = _aggregate_splice_sites(flanks)
    single_junction_edits, novel_exon_edits = run_concurrently(
        exons.sparkSession,
        lambda: materialize(_find_single_junction_edits(novel_junctions, splice_sites)),
        lambda: materialize(
            _find_novel_exon_edits(novel_junctions, introns, templates)
        ),
    )
    paired_junctions = novel_exon_edits.selectExpr(
        *GENE_COLUMNS, "explode(array(first, last)) AS first"
    )
    candidate_edits = single_junction_edits.join(
        paired_junctions, [*GENE_COLUMNS, "first"], "left_anti"
    ).unionByName(novel_exon_edits)
    edits = materialize(_select_best_templates(candidate_edits, flanks))
    assembled = edits.selectExpr("seqname", "inline(array(first, last))").select(
        *_NOVEL_JUNCTION_KEY
    )
    unassembled = novel_junctions.join(assembled, _NOVEL_JUNCTION_KEY, "left_anti")
    return _build_transcript_models(edits, templates), _with_unassembled_reasons(
        unassembled, introns, splice_sites
    )


def _find_supported_junctions(junctions_with_tissue: DataFrame) -> DataFrame:
    return (
        partition_by(
            junctions_with_tissue.filter("unique_reads >= 1"), JUNCTION_COLUMNS
        )
        .groupBy(*JUNCTION_COLUMNS, "sample_id", "tissue")
        .agg(F.expr("max(unique_reads) AS reads"))
        .groupBy(*JUNCTION_COLUMNS)
        .agg(
            F.expr("count(*) AS novel_samples"),
            F.expr("max(reads) AS novel_reads"),
            F.expr("min(struct(-reads, tissue)).tissue AS novel_tissue"),
        )
        .filter(f"novel_samples >= {MIN_SAMPLES} AND novel_reads >= {MIN_PEAK_READS}")
        .withColumnsRenamed({"start_pos": "novel_start", "end_pos": "novel_end"})
    )


def _intron_struct_expr(is_coding: str, reads: str, start: str, tissue: str) -> str:
    """Return SQL for an intron struct whose minimum is the intron that sets a transcript's score."""
    fields = f"NOT ({is_coding}) AS noncoding, {reads} AS reads, {start} AS start, {tissue} AS tissue"
    return f"IF({start} IS NULL, NULL, struct({fields}))"


def _build_templates(exons: DataFrame, introns: DataFrame) -> DataFrame:
    """Return each eligible transcript's exons, reads, coding length and gene means.

    Transcripts with abutting or overlapping exons are excluded, as edits would be ambiguous.
    """
    weakest_intron = (
        f"min({_intron_struct_expr(IS_CODING, 'unique_reads', 'start_pos', 'tissue')})"
    )
    intron_stats = introns.groupBy(*TRANSCRIPT_COLUMNS).agg(
        F.expr("count(*) AS n_introns"),
        F.expr(f"{weakest_intron}.reads AS template_reads"),
        *(
            F.min(name).alias(name)
            for name in ("gene_name", "gene_mean", "gene_mean_cds")
        ),
    )
    exon_structures = exons.groupBy(*TRANSCRIPT_COLUMNS).agg(
        F.expr("sort_array(collect_list(struct(start_pos, end_pos))) AS exons"),
        F.expr(f"sum({_CODING_BASES}) AS template_length"),
    )
    return intron_stats.join(exon_structures, TRANSCRIPT_COLUMNS).filter(
        "n_introns = size(exons) - 1"
    )


def _build_flanking_exons(
    exons: DataFrame, introns: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return a row per template exon and ``side`` ('left' or 'right') of an edit it can flank.

    ``site`` is the exon boundary facing the edit. It may shift between ``low`` and ``high``, a
    range covering the exon and the adjacent intron. ``flank`` holds the exon plus aggregates over
    the part of the transcript on its far side from the edit.
    """
    intron_struct = _intron_struct_expr(
        IS_CODING, "unique_reads", "start_pos", "tissue"
    )
    left_introns = introns.selectExpr(
        *TRANSCRIPT_COLUMNS,
        "end_pos + 1 AS start_pos",
        f"{intron_struct} AS left_intron",
    )
    right_introns = introns.selectExpr(
        *TRANSCRIPT_COLUMNS,
        "start_pos - 1 AS end_pos",
        f"{intron_struct} AS right_intron",
    )
    exons_with_introns = (
        exons.join(
            templates.select(*TRANSCRIPT_COLUMNS, "template_reads"), TRANSCRIPT_COLUMNS
        )
        .join(left_introns, [*TRANSCRIPT_COLUMNS, "start_pos"], "left")
        .join(right_introns, [*TRANSCRIPT_COLUMNS, "end_pos"], "left")
        .selectExpr("*", "cds_coverage <> 'none' AS is_coding")
    )

    def side_aggregate_exprs(side: str, neighbour_agg: str) -> dict[str, str]:
        return {
            f"{side}_exons": "sum(1)",
            f"{side}_coding": "sum(int(is_coding))",
            f"{side}_bases": f"sum({_CODING_BASES})",
            f"{side}_weakest": f"min({side}_intron)",
            f"{side}_neighbour": f"{neighbour_agg}(struct(start_pos, end_pos, is_coding))",
        }

    def flank_struct_expr(side: str) -> str:
        names = [*side_aggregate_exprs(side, "min"), f"{side}_intron"]
        fields = ", ".join(
            f"{name} AS {name.removeprefix(f'{side}_')}" for name in names
        )
        return f"struct(start_pos, end_pos, start_cds, end_cds, is_coding, {fields})"

    exons_with_aggregates = with_running_aggregates(
        exons_with_introns,
        TRANSCRIPT_COLUMNS,
        ["start_pos"],
        position_block_expr("start_pos"),
        before=side_aggregate_exprs("left", "max"),
        after=side_aggregate_exprs("right", "min"),
    )
    sides = f"""stack(2, 'left', end_pos, start_pos, right_neighbour.start_pos - 1, {flank_struct_expr("left")},
                      'right', start_pos, left_neighbour.end_pos + 1, end_pos, {flank_struct_expr("right")})"""
    return exons_with_aggregates.selectExpr(
        *TRANSCRIPT_COLUMNS,
        "template_reads",
        f"{sides} AS (side, site, low, high, flank)",
    ).filter("low <= high")


def _aggregate_splice_sites(flanks: DataFrame) -> DataFrame:
    return flanks.groupBy(*GENE_COLUMNS, "side", "site").agg(
        F.expr("count(*) AS users"),
        F.expr("min(low) AS low"),
        F.expr("max(high) AS high"),
    )


def _find_single_junction_edits(
    novel_junctions: DataFrame, splice_sites: DataFrame
) -> DataFrame:
    """Pair each annotated site a junction uses with the sites that can shift to its other end."""

    def match_sites(side: str, flanking_base: str, *extra_columns: str) -> DataFrame:
        bases = novel_junctions.selectExpr("*", f"{flanking_base} AS base")
        candidate_sites = splice_sites.filter(f"side = '{side}'")
        matches = join_contained(
            bases, ("base", "base"), candidate_sites, ("low", "high"), ["seqname"]
        )
        site_columns = (
            f"site AS {side}_site",
            f"base - site AS {side}_shift",
            f"users AS {side}_users",
        )
        return matches.selectExpr(
            *_GENE_NOVEL_JUNCTION_KEY, *site_columns, *extra_columns
        )

    return (
        match_sites("left", "novel_start - 1", f"{_EVIDENCE_STRUCT} AS first")
        .join(match_sites("right", "novel_end + 1"), _GENE_NOVEL_JUNCTION_KEY)
        .filter("(left_shift = 0 OR right_shift = 0) AND left_site < right_site")
        .selectExpr(
            *GENE_COLUMNS,
            "first",
            "first AS last",
            "left_site",
            "right_site",
            "left_users <= right_users AS left_is_rarer",
        )
    )


def _find_novel_exon_edits(
    novel_junctions: DataFrame, introns: DataFrame, templates: DataFrame
) -> DataFrame:
    """Pair junctions from opposite ends of an intron that leave room for an exon between them.

    Each junction is paired only with the nearest one from the opposite end, which bounds an
    intron's pair count by its junction count.
    """
    host_intron_key = [*GENE_COLUMNS, "start_pos", "end_pos"]
    host_introns = (
        introns.join(templates, TRANSCRIPT_COLUMNS, "left_semi")
        .select(*host_intron_key)
        .distinct()
    )

    def join_on_boundary(boundary: str, exon_edge: str, opens_exon: bool) -> DataFrame:
        return (
            novel_junctions.selectExpr("*", f"novel_{boundary} AS {boundary}_pos")
            .join(host_introns, ["seqname", f"{boundary}_pos"])
            .filter("start_pos <= novel_start AND novel_end <= end_pos")
            .selectExpr(
                *host_intron_key,
                f"{_EVIDENCE_STRUCT} AS own",
                f"{exon_edge} AS edge",
                f"{not opens_exon} AS closes",
            )
        )

    nearest_matches = with_running_aggregates(
        join_on_boundary("start", "novel_end + 1", True).union(
            join_on_boundary("end", "novel_start - 1", False)
        ),
        host_intron_key,
        ["edge", "closes"],
        position_block_expr("edge"),
        before={"opening": "max(IF(closes, NULL, own))"},
        after={"closing": "min(IF(closes, own, NULL))"},
    )
    pairs = nearest_matches.selectExpr(
        *GENE_COLUMNS,
        "IF(closes, opening, own) AS first",
        "IF(closes, own, closing) AS last",
        "start_pos - 1 AS left_site",
        "end_pos + 1 AS right_site",
        "true AS left_is_rarer",
    )
    return pairs.dropna().distinct()


def _select_best_templates(candidate_edits: DataFrame, flanks: DataFrame) -> DataFrame:
    """Select a template with both sites for each edit, by smallest shift and then most reads.

    Transcripts are joined on the rarer of the two sites first, then on the other. Flank rows are
    wide, so they are prefiltered to the sites of candidate edits before these joins.
    """

    def site_key_columns(use_left: str) -> dict[str, Column]:
        return {
            "side": F.expr(f"IF({use_left}, 'left', 'right')"),
            "site": F.expr(f"IF({use_left}, left_site, right_site)"),
        }

    both_sites = "stack(2, 'left', left_site, 'right', right_site) AS (side, site)"
    edit_sites = materialize_lookup(
        candidate_edits.selectExpr(*GENE_COLUMNS, both_sites).distinct()
    )
    flanks = materialize(flanks.join(edit_sites, edit_sites.columns, "left_semi"))
    opposite_flanks = flanks.selectExpr(
        *TRANSCRIPT_COLUMNS, "side", "site", "flank AS other"
    )
    candidate_templates = (
        candidate_edits.withColumns(site_key_columns(use_left="left_is_rarer"))
        .join(flanks, [*GENE_COLUMNS, "side", "site"])
        .withColumns(site_key_columns(use_left="NOT left_is_rarer"))
        .join(opposite_flanks, [*TRANSCRIPT_COLUMNS, "side", "site"])
        .selectExpr(
            *TRANSCRIPT_COLUMNS,
            "template_reads",
            "first",
            "last",
            "IF(left_is_rarer, flank, other) AS head",
            "IF(left_is_rarer, other, flank) AS tail",
        )
        .filter("head.start_pos < first.novel_start AND last.novel_end < tail.end_pos")
    )
    shift = "abs(first.novel_start - head.end_pos + last.novel_end - tail.start_pos)"
    order_by = (
        f"{shift}, template_reads DESC, head.end_pos, tail.start_pos, transcript_id"
    )
    return first_per_group(
        candidate_templates, [*GENE_COLUMNS, "first", "last"], order_by
    ).drop("template_reads")


def _build_transcript_models(edits: DataFrame, templates: DataFrame) -> DataFrame:
    """Apply each edit to its template and score the resulting model.

    The flanking exons, ``head`` and ``tail``, are resized to meet the junctions, and the exons
    between them are dropped. A CDS that reached a shifted boundary shifts with it, and a CDS
    entirely outside the resized exon is removed. A novel exon is coding if the CDS reaches both
    of its junctions.
    """
    head_cds_end = (
        "IF(head.end_cds = head.end_pos, head_end, least(head.end_cds, head_end))"
    )
    tail_cds_start = "IF(tail.start_cds = tail.start_pos, tail_start, greatest(tail.start_cds, tail_start))"
    head_bases = f"{head_cds_end} - greatest(head.start_cds, head.start_pos) + 1"
    tail_bases = f"least(tail.end_cds, tail.end_pos) - {tail_cds_start} + 1"
    new_exon_is_coding = """has_new_exon AND head_codes AND head.end_cds >= head_end
                   AND tail_codes AND tail.start_cds <= tail_start"""
    edited = edits.selectExpr(
        "*",
        "first <> last AS has_new_exon",
        "first.novel_start - 1 AS head_end",
        "last.novel_end + 1 AS tail_start",
        f"IF(head.is_coding, greatest({head_bases}, 0), 0) AS head_bases",
        f"IF(tail.is_coding, greatest({tail_bases}, 0), 0) AS tail_bases",
    ).selectExpr(
        "*",
        "head_bases > 0 AS head_codes",
        "tail_bases > 0 AS tail_codes",
        f"IF({new_exon_is_coding}, last.novel_start - first.novel_end - 1, 0) AS new_bases",
    )

    edit_is_coding = "IF(has_new_exon, new_bases > 0, head_codes AND tail_codes)"
    intron_exprs = []
    for exon, junction in [("head", "first.novel"), ("tail", "last.novel")]:
        outer_intron_fields = [
            f"{exon}.intron.{field}" for field in ("reads", "start", "tissue")
        ]
        intron_exprs += [
            f"{exon}.weakest",
            _intron_struct_expr(
                f"{exon}_codes AND {exon}.neighbour.is_coding", *outer_intron_fields
            ),
            _intron_struct_expr(
                edit_is_coding,
                f"{junction}_reads",
                f"{junction}_start",
                f"{junction}_tissue",
            ),
        ]
    scored = edited.selectExpr("*", f"least({', '.join(intron_exprs)}) AS weakest")

    def exon_bounds_expr(
        field: str, head_pos: str, new_exon_pos: str, tail_pos: str
    ) -> str:
        before = f"slice(exons.{field}, 1, int(head.exons))"
        after = (
            f"slice(exons.{field}, int(size(exons) - tail.exons + 1), int(tail.exons))"
        )
        between = f"IF(has_new_exon, array({head_pos}, {new_exon_pos}, {tail_pos}), array({head_pos}, {tail_pos}))"
        return f"concat({before}, {between}, {after})"

    exon_starts = exon_bounds_expr(
        "start_pos", "head.start_pos", "first.novel_end + 1", "tail_start"
    )
    exon_ends = exon_bounds_expr(
        "end_pos", "head_end", "last.novel_start - 1", "tail.end_pos"
    )
    n_edit_coding_exons = "int(head_codes) + int(new_bases > 0) + int(tail_codes)"
    return join_lookup(scored, templates, TRANSCRIPT_COLUMNS, ["first"]).selectExpr(
        *GENE_COLUMNS,
        "gene_name",
        """concat_ws(':', transcript_id, transform(array_distinct(array(first, last)),
                     it -> concat(it.novel_start, '-', it.novel_end))) AS transcript_id""",
        "transcript_id AS template_id",
        """CASE WHEN has_new_exon THEN 'new_exon'
                WHEN head_end <> head.end_pos THEN 'alternative_start'
                WHEN tail_start <> tail.start_pos THEN 'alternative_end'
                ELSE 'exon_skipping' END AS event""",
        "first.novel_start",
        "first.novel_end",
        "IF(has_new_exon, last.novel_start, NULL) AS second_start",
        "IF(has_new_exon, last.novel_end, NULL) AS second_end",
        "least(first.novel_samples, last.novel_samples) AS novel_samples",
        "least(first.novel_reads, last.novel_reads) AS novel_reads",
        f"{exon_starts} AS exon_starts",
        f"{exon_ends} AS exon_ends",
        "head.exons + 2 + int(has_new_exon) + tail.exons AS nexons",
        f"head.coding + {n_edit_coding_exons} + tail.coding AS ncds",
        "(head.bases + head_bases + new_bases + tail_bases + tail.bases - template_length) % 3 = 0"
        " AS keeps_frame",
        "weakest.reads AS unique_reads",
        "weakest.tissue",
        f"{round_half_even('try_divide(weakest.reads, gene_mean)', SCORE_DECIMALS)} AS rna2sj",
        f"{round_half_even('try_divide(weakest.reads, gene_mean_cds)', SCORE_DECIMALS)} AS rna2sj_cds",
        "template_reads",
    )


def _with_unassembled_reasons(
    unassembled: DataFrame, introns: DataFrame, splice_sites: DataFrame
) -> DataFrame:
    site_key = ["seqname", "side", "site"]
    both_sites_expr = "stack(2, 'left', {} - 1, 'right', {} + 1) AS (side, site)".format
    known_sites = (
        introns.selectExpr(
            "seqname", both_sites_expr("start_pos", "end_pos"), "false AS is_sound"
        )
        .union(splice_sites.selectExpr(*site_key, "true"))
        .groupBy(*site_key)
        .agg(F.expr("bool_or(is_sound) AS is_sound"))
    )
    reason = """CASE bool_or(is_sound) WHEN true THEN 'leaves_transcript'
                WHEN false THEN 'no_sound_template' ELSE 'no_known_site' END AS reason"""
    return (
        unassembled.selectExpr("*", both_sites_expr("novel_start", "novel_end"))
        .join(known_sites, site_key, "left")
        .groupBy(*_NOVEL_JUNCTION_KEY, "novel_samples", "novel_reads")
        .agg(F.expr(reason))
    )
