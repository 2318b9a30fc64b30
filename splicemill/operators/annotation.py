"""Build exon and intron tables, classified by CDS coverage, from exon and CDS features.

If present, ``annotation_version`` is preserved and each version is processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splicemill.functions.attributes import split_raw_items
from splicemill.operators.features import IS_EXON_OR_CDS
from splicemill.plans.intervals import join_contained
from splicemill.plans.sizing import colocate, detect_hot_groups
from splicemill.plans.windows import (
    first_per_group,
    position_block_expr,
    with_group_totals,
    with_running_aggregates,
)
from splicemill.schemas import (
    COMPLETE,
    EXONS,
    GENE_COLUMNS,
    INTRONS,
    TRANSCRIPT_COLUMNS,
    VERSION_COLUMN,
    column_names,
    with_version_column,
)
from splicemill.sources.gff3 import with_raw_attributes

PROTEIN_CODING = ("protein_coding",)

# Sort order that decides which row to keep among an exon's duplicates and CDS matches.
_PAIR_ORDER = ["start_cds", "end_cds", "exon_number", "exon_id", "strand", "gene_name"]

# Expressions for the gap before an exon, where ``reach`` is the maximum end of all preceding exons.
_HAS_GAP = "start_pos - reach > 1"
_INTRON_BEFORE_EXON = {
    "feature_type": "'intron'",
    "start_pos": "reach + 1",
    "end_pos": "start_pos - 1",
    "strand": "earlier.strand",
    "gene_name": "earlier.gene_name",
    "gene_type": "earlier.gene_type",
    "exon_id": "NULL",
    "exon_number": "NULL",
    "start_cds": "NULL",
    "end_cds": "NULL",
    "cds_coverage": "IF('none' IN (earlier.cds_coverage, cds_coverage), 'none', 'full')",
    "intron_number": (
        "CASE earlier.strand WHEN '+' THEN earlier.exon_number WHEN '-' THEN exon_number END"
    ),
}


def select_gene_types(
    features: DataFrame, gene_types: Sequence[str] = PROTEIN_CODING
) -> DataFrame:
    """Filter to the exons and CDS of the given gene types, including non-coding transcripts."""
    return features.filter(F.col("gene_type").isin(*gene_types)).filter(
        f"{IS_EXON_OR_CDS} AND gene_id IS NOT NULL AND transcript_id IS NOT NULL"
    )


def match_cds_by_id(features: DataFrame) -> DataFrame:
    """Left-join each exon to the first CDS, by start and end, with the same exon id and number."""
    join_keys = [
        *with_version_column(features, TRANSCRIPT_COLUMNS),
        "context",
        "exon_id",
        "exon_number",
    ]
    first_cds = (
        _select_with_context_key(features, "CDS")
        .filter("exon_id IS NOT NULL AND exon_number IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.expr("min(struct(start_pos, end_pos)) AS cds"))
    )
    return (
        _select_with_context_key(features, "exon")
        .join(first_cds, join_keys, "left")
        .selectExpr(
            *features.columns, "cds.start_pos AS start_cds", "cds.end_pos AS end_cds"
        )
    )


def match_cds_by_position(features: DataFrame) -> DataFrame:
    """Join exons to the CDS they contain, for CDS that lack an exon id or number.

    Among CDS with the same start, only the shortest can be an exon's first match, so the rest are
    dropped before the join.
    """
    join_keys = [*with_version_column(features, TRANSCRIPT_COLUMNS), "context"]
    unkeyed_cds = (
        _select_with_context_key(features, "CDS")
        .filter("exon_id IS NULL OR exon_number IS NULL")
        .groupBy(*join_keys, F.expr("start_pos AS start_cds"))
        .agg(F.expr("min(end_pos) AS end_cds"))
    )
    exons = _select_with_context_key(features, "exon")
    exon_cds_pairs = join_contained(
        unkeyed_cds,
        ("start_cds", "end_cds"),
        exons,
        ("start_pos", "end_pos"),
        join_keys,
    )
    return exon_cds_pairs.selectExpr(*features.columns, "start_cds", "end_cds")


def deduplicate_exons(features: DataFrame) -> DataFrame:
    """Return one row per transcript and exon interval, with its first CDS's bounds or nulls."""
    exon_cds_pairs = match_cds_by_id(features).union(match_cds_by_position(features))
    return first_per_group(
        colocate(exon_cds_pairs, with_version_column(features, GENE_COLUMNS)),
        [*with_version_column(features, TRANSCRIPT_COLUMNS), "start_pos", "end_pos"],
        ", ".join(f"{column} NULLS LAST" for column in _PAIR_ORDER),
    )


def classify_exons(exons: DataFrame) -> DataFrame:
    """Classify the CDS coverage of deduplicated exons as 'full', 'partial' or 'none'.

    For an exon without a CDS, the coding bounds default to the exon's own bounds.
    """
    return exons.selectExpr(
        "* EXCEPT (start_cds, end_cds)",
        "ifnull(start_cds, start_pos) AS start_cds",
        "ifnull(end_cds, end_pos) AS end_cds",
        """CASE WHEN start_cds IS NULL THEN 'none'
                WHEN start_cds = start_pos AND end_cds = end_pos THEN 'full'
                ELSE 'partial' END AS cds_coverage""",
    )


def with_exon_counts(exons: DataFrame) -> DataFrame:
    """Add each transcript's exon count (``nexons``) and coding exon count (``ncds``)."""
    return with_group_totals(
        exons,
        with_version_column(exons, TRANSCRIPT_COLUMNS),
        salt_by=[position_block_expr("start_pos")],
        nexons="sum(1)",
        ncds="sum(int(cds_coverage <> 'none'))",
    )


def build_exon_table(
    features: DataFrame, gene_types: Sequence[str] = PROTEIN_CODING
) -> DataFrame:
    """Return deduplicated, classified exons with per-transcript counts for the given gene types."""
    selected_features = detect_hot_groups(
        select_gene_types(features, gene_types),
        with_version_column(features, GENE_COLUMNS),
    )
    exons = classify_exons(deduplicate_exons(selected_features))
    return with_exon_counts(exons).selectExpr(
        *with_version_column(features, column_names(EXONS))
    )


def derive_introns(exons: DataFrame) -> DataFrame:
    """Return one intron per gap between a transcript's exons.

    An intron takes the number of the exon transcribed before it. Its CDS coverage is 'full' if both
    flanking exons have coding bases, otherwise 'none'. Adjacent, overlapping and nested exons
    produce no intron.
    """
    columns = with_version_column(exons, column_names(INTRONS))
    return (
        _with_previous_exon(exons)
        .filter(_HAS_GAP)
        .selectExpr(
            *(f"{_INTRON_BEFORE_EXON.get(name, name)} AS {name}" for name in columns)
        )
    )


def exons_and_introns(exons: DataFrame) -> DataFrame:
    """Return the exons and their introns as one table, in a single pass over the exons."""
    exploded = _with_previous_exon(exons).selectExpr(
        "*",
        "int(NULL) AS intron_number",
        f"explode(IF({_HAS_GAP}, array(false, true), array(false))) AS is_intron",
    )
    column_exprs = {
        name: f"IF(is_intron, {expr}, {name}) AS {name}"
        for name, expr in _INTRON_BEFORE_EXON.items()
    }
    columns = with_version_column(exons, column_names(COMPLETE))
    return exploded.selectExpr(*(column_exprs.get(name, name) for name in columns))


def annotation_sort_order() -> list[str | Column]:
    """Return the sort order for exported exon and intron tables."""
    return [F.desc("gene_id"), "transcript_id", "start_pos", "end_pos", "seqname"]


def add_introns_to_gff3(records: DataFrame) -> DataFrame:
    """Return the records' GFF3 lines, with derived intron lines replacing any existing ones.

    Exons of all gene types are grouped by parent. An intron shares its ``line_id`` with the
    preceding exon, so sorting by ``line_id`` and ``is_intron`` places it directly after that exon.
    """
    parent_keys = [VERSION_COLUMN, "seqname", "parent"]
    exons = with_raw_attributes(
        records.filter("feature_type = 'exon'"), parents="Parent"
    )
    exons_by_parent = exons.selectExpr(
        "*", f"explode(array_distinct({split_raw_items('parents')})) AS parent"
    )
    # Among exons with equal bounds, only the last line can precede a gap.
    distinct_exons = first_per_group(
        exons_by_parent.select(
            *parent_keys, "start_pos", "end_pos", "line_id", "strand"
        ),
        [*parent_keys, "start_pos", "end_pos"],
        "line_id DESC",
    )
    gaps = _with_previous_exon_in_group(
        distinct_exons, parent_keys, ["line_id", "strand"]
    ).filter(_HAS_GAP)
    introns = gaps.selectExpr(
        VERSION_COLUMN,
        "earlier.line_id",
        "true AS is_intron",
        r"concat_ws('\t', seqname, '.', 'intron', reach + 1, start_pos - 1, '.', "
        "ifnull(earlier.strand, '.'), '.', concat('Parent=', parent)) AS line_text",
    )
    non_introns = records.filter("feature_type <> 'intron'")
    return non_introns.selectExpr(
        VERSION_COLUMN, "line_id", "false AS is_intron", "line_text"
    ).union(introns)


def _select_with_context_key(features: DataFrame, feature_type: str) -> DataFrame:
    """Filter to one feature type and add a struct of strand and gene name as a null-safe join key."""
    return features.filter(f"feature_type = '{feature_type}'").selectExpr(
        "*", "struct(strand, gene_name) AS context"
    )


def _with_previous_exon(exons: DataFrame) -> DataFrame:
    lag_columns = ["strand", "gene_name", "gene_type", "exon_number", "cds_coverage"]
    return _with_previous_exon_in_group(
        exons, with_version_column(exons, TRANSCRIPT_COLUMNS), lag_columns
    )


def _with_previous_exon_in_group(
    exons: DataFrame, group_keys: list[str], lag_columns: list[str]
) -> DataFrame:
    """Add the group's previous exon (``earlier``) and the maximum preceding end (``reach``)."""
    return with_running_aggregates(
        exons,
        group_keys,
        ["start_pos", "end_pos"],
        position_block_expr("start_pos"),
        before={
            "reach": "max(end_pos)",
            "earlier": f"max(struct(start_pos, end_pos, {', '.join(lag_columns)}))",
        },
    )
