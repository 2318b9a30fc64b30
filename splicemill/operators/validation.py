"""Detect annotation errors that would produce unreliable introns or scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.operators.features import IS_EXON_OR_CDS
from splicemill.operators.hierarchy import (
    ID_SCOPE,
    deduplicate_by_id,
    with_id_and_parents,
)
from splicemill.plans.salting import join_lookup
from splicemill.plans.windows import (
    position_block_expr,
    with_group_totals,
    with_running_aggregates,
)
from splicemill.schemas import TRANSCRIPT_COLUMNS, VERSION_COLUMN
from splicemill.sources.gff3 import malformed_lines, parse_records
from splicemill.storage.parquet import materialize


def find_gff3_errors(lines: DataFrame) -> DataFrame:
    """Return one row per GFF3 line and ``problem``. Valid lines produce no rows.

    Lines that cannot be parsed are 'malformed'. Parsed records are checked for 'repeated',
    'bad_strand', 'bad_phase', 'orphan' (unknown parent) and 'outside_parent'.
    """
    records = materialize(
        with_id_and_parents(parse_records(lines)).selectExpr(
            "* EXCEPT (file_path, line_text, feature_source, score, attributes)",
            "unhex(sha2(line_text, 256)) AS digest",
        )
    )
    with_first_copy = with_group_totals(
        records, [VERSION_COLUMN, "digest"], ["line_id"], first_copy="min(line_id)"
    )
    problems_expr = _explode_problems_expr(
        repeated="line_id > first_copy",
        bad_strand="strand NOT IN ('+', '-', '?')",
        bad_phase="feature_type = 'CDS' AND phase IS NULL",
    )
    return (
        malformed_lines(lines)
        .selectExpr("line_id", "'malformed' AS problem", VERSION_COLUMN)
        .union(with_first_copy.selectExpr("line_id", problems_expr, VERSION_COLUMN))
        .union(_find_parent_link_errors(records))
    )


def find_transcript_errors(features: DataFrame) -> DataFrame:
    """Return one row per transcript and ``problem``. Valid transcripts produce no rows.

    All gene types are checked. Exons may overlap or be adjacent ('touching'), lack a consistent
    strand ('strand') or be misnumbered ('numbering'). A CDS may not be contained in any exon
    ('stray_cds'), or the total CDS length may not be a multiple of three ('frame').
    """
    intervals = (
        features.filter(
            f"{IS_EXON_OR_CDS} AND gene_id IS NOT NULL AND transcript_id IS NOT NULL"
        )
        .groupBy(
            *TRANSCRIPT_COLUMNS,
            "start_pos",
            "end_pos",
            F.expr("feature_type = 'CDS' AS is_cds"),
        )
        .agg(
            F.expr("bool_and(strand <=> '+') AS is_plus"),
            F.expr("bool_and(strand <=> '-') AS is_minus"),
            F.expr(
                "IF(count(exon_number) = count(*) AND min(exon_number) = max(exon_number), "
                "min(exon_number), NULL) AS agreed_number"
            ),
        )
    )
    # Exons sort before a CDS with the same start, so ``reach`` covers every exon that could contain it.
    windowed = with_running_aggregates(
        intervals,
        TRANSCRIPT_COLUMNS,
        ["start_pos", "is_cds", "end_pos"],
        position_block_expr("start_pos"),
        before={
            "reach": "max(IF(is_cds, NULL, end_pos))",
            "exons_before": "sum(int(NOT is_cds))",
        },
    )
    implied_exon_count = "ifnull(agreed_number + exons_before, 0)"
    exon_aggregates = {
        "n_exons": "count(*)",
        "touching": "bool_or(start_pos - reach <= 1)",
        "all_plus": "bool_and(is_plus)",
        "all_minus": "bool_and(is_minus)",
        "counts_up": "bool_and(agreed_number <=> exons_before + 1)",
        "least_total": f"min({implied_exon_count})",
        "greatest_total": f"max({implied_exon_count})",
    }
    transcripts = windowed.groupBy(*TRANSCRIPT_COLUMNS).agg(
        *(
            F.expr(f"{sql} FILTER (WHERE NOT is_cds) AS {name}")
            for name, sql in exon_aggregates.items()
        ),
        F.expr("bool_or(is_cds AND ifnull(reach, 0) < end_pos) AS stray_cds"),
        F.expr(
            "sum((end_pos - start_pos + 1) % 3) FILTER (WHERE is_cds) AS spare_bases"
        ),
    )
    is_descending = "least_total = n_exons AND greatest_total = n_exons"
    problems_expr = _explode_problems_expr(
        touching="touching",
        strand="NOT (all_plus OR all_minus)",
        numbering=f"(all_plus AND NOT counts_up) OR (all_minus AND NOT ({is_descending}))",
        stray_cds="stray_cds",
        frame="spare_bases % 3 <> 0",
    )
    return transcripts.selectExpr(*TRANSCRIPT_COLUMNS, problems_expr)


def _find_parent_link_errors(records: DataFrame) -> DataFrame:
    parents = materialize(
        deduplicate_by_id(records).selectExpr(
            *ID_SCOPE,
            "id AS parent",
            "start_pos AS parent_start",
            "end_pos AS parent_end",
        )
    )
    problems_expr = _explode_problems_expr(
        orphan="parent_start IS NULL",
        outside_parent="start_pos < parent_start OR end_pos > parent_end",
    )
    children = records.selectExpr("*", "explode(parents) AS parent")
    return (
        join_lookup(children, parents, [*ID_SCOPE, "parent"], ["line_id"], "left")
        .selectExpr("line_id", problems_expr, VERSION_COLUMN)
        .distinct()
    )


def _explode_problems_expr(**conditions: str) -> str:
    """Build a SQL expression that emits one ``problem`` row per named condition that is true."""
    problem_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"explode(array_compact(array({problem_exprs}))) AS problem"
