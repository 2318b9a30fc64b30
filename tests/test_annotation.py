"""Edge case tests for exons, introns and GFF3 parent links. All input lines are synthetic."""

import pytest

from splicemill.operators import annotation, hierarchy
from splicemill.operators.features import extract_release_features
from splicemill.schemas import FEATURES, GFF_LINES
from splicemill.sources.gff3 import explode_attributes, malformed_lines, parse_records
from tests.comparing import collect_tuples
from tests.made_up import make_df, render_gff3_lines, make_transcript_rows


def make_exons_df(spark, rows, **options):
    return annotation.build_exon_table(make_df(spark, rows, FEATURES), **options)


def make_gff_lines_df(spark, lines, version="g1"):
    return make_df(
        spark,
        [(line_id, version, "file", line) for line_id, line in enumerate(lines)],
        GFF_LINES,
    )


def record(attributes: str, kind: str = "exon") -> str:
    return f"chr1\t.\t{kind}\t1\t9\t.\t+\t.\t{attributes}"


@pytest.mark.parametrize("session", ["spark", "cluster_spark"])
def test_adjacent_and_nested_exons_produce_no_introns(request, session):
    far_pos = 10**7
    exons = [
        (1, 10),
        (11, 20),
        (15, far_pos),
        (40, 50),
        (far_pos - 9, far_pos - 5),
        (far_pos + 2, far_pos + 3),
    ]
    rows = make_transcript_rows("1", "G", "T", exons)
    introns = annotation.derive_introns(
        make_exons_df(request.getfixturevalue(session), rows)
    )
    assert collect_tuples(introns, "start_pos", "end_pos", "nexons") == [
        (far_pos + 1, far_pos + 1, 6)
    ]


def test_introns_are_numbered_in_strand_order_per_sequence(spark):
    exons = [(1, 10), (21, 30), (41, 50)]
    rows = [
        row
        for seqname, strand in {"chrX": "+", "chrY": "-", "chrZ": None}.items()
        for row in make_transcript_rows(seqname, "G", "T", exons, strand=strand)
    ]
    introns = annotation.derive_introns(make_exons_df(spark, rows))
    actual = collect_tuples(introns, "seqname", "start_pos", "intron_number", "nexons")
    assert [row[2:] for row in actual] == [
        (1, 3),
        (2, 3),
        (2, 3),
        (1, 3),
        (None, 3),
        (None, 3),
    ]


def test_exon_with_two_cds_keeps_lowest_coordinates(spark):
    rows = make_transcript_rows(
        "1", "G", "T", [(1, 100), (201, 300)], [(60, 100), (10, 30)]
    )
    assert collect_tuples(
        make_exons_df(spark, rows), "start_cds", "end_cds", "cds_coverage", "ncds"
    ) == [
        (10, 30, "partial", 1),
        (201, 300, "none", 1),
    ]


def test_noncoding_gene_types_are_excluded_unless_requested(spark):
    rows = make_transcript_rows("1", "G", "T", [(1, 10)], gene_type="lncRNA")
    assert make_exons_df(spark, rows).isEmpty()
    assert make_exons_df(spark, rows, gene_types=["lncRNA"]).count() == 1


@pytest.mark.parametrize("strand", ["+", "-"])
def test_refseq_cds_matches_exon_regardless_of_line_order(spark, strand):
    rows = make_transcript_rows(
        "1", "G", "T", [(1, 100), (201, 300)], [(51, 100), (201, 300)], strand
    )
    records = parse_records(
        make_gff_lines_df(spark, render_gff3_lines(rows, "refseq")[::-1], "R1")
    )
    exons = annotation.build_exon_table(extract_release_features(records, "R1"))
    assert collect_tuples(
        exons, "start_pos", "gene_id", "transcript_id", "cds_coverage"
    ) == [
        (1, "G", "T", "partial"),
        (201, "G", "T", "full"),
    ]


def test_attributes_are_decoded_once_and_duplicate_keys_keep_first_value(spark):
    lines_df = make_gff_lines_df(
        spark, [record("a=1%3B2+%2525; a =other;b=x%2Cy,,5%;flag;=z;c=d=e")]
    )
    assert collect_tuples(
        explode_attributes(parse_records(lines_df)).drop("line_id")
    ) == [
        ("a", "1;2+%25", ["1;2+%25"]),
        ("b", "x%2Cy,,5%", ["x,y", "", "5%"]),
        ("c", "d=e", ["d=e"]),
    ]


def test_exon_without_transcript_id_belongs_to_each_parent(spark):
    lines_df = make_gff_lines_df(
        spark, [record("Parent=a,b,a,;old_transcript_id=x"), record("gene_id=G")]
    )
    assert collect_tuples(
        extract_release_features(parse_records(lines_df), "g1"), "transcript_id"
    ) == [("a",), ("b",)]


def test_only_invalid_lines_before_fasta_section_are_malformed(spark):
    valid_line = record("ID=x")
    lines = [
        "#note",
        "",
        valid_line,
        valid_line.replace("1\t9", "9\t1"),
        valid_line + "\t",
        "##FASTA",
        "ACGT",
    ]
    assert collect_tuples(
        malformed_lines(make_gff_lines_df(spark, lines)), "line_id"
    ) == [(3,), (4,)]


def test_find_feature_roots_handles_deep_chains_cycles_and_orphans(spark):
    depth = 70
    chain = [record(f"ID=n{n};Parent=n{n + 1}") for n in range(depth)]
    unrooted_attrs = [
        "ID=a;Parent=b",
        "ID=b;Parent=a",
        "Parent=a",
        "ID=lost;Parent=gone",
        "Parent=lost",
    ]
    lines = [*chain, record(f"ID=n{depth}", "gene"), *map(record, unrooted_attrs)]
    roots = hierarchy.find_feature_roots(parse_records(make_gff_lines_df(spark, lines)))
    assert [row[1:] for row in collect_tuples(roots)] == [
        *(("rooted", depth, "gene", depth - n) for n in range(depth + 1)),
        *[("cycle", None, None, None)] * 3,
        ("orphan", depth + 4, "exon", 0),
        ("orphan", depth + 4, "exon", 1),
    ]
