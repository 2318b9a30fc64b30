"""Test how queries handle ties, nulls and boundary values, using hand-computed expected results."""

from itertools import pairwise

from splicemill.queries.catalog import QUERIES
from tests.comparing import collect_tuples
from tests.made_up import (
    START_TIME,
    render_gff3_lines,
    make_junction_row,
    make_sheet_rows,
    make_transcript_rows,
    write_study,
)

A = (101, 200)
B = (301, 400)
C = (501, 600)
D = (701, 800)
SHEET = make_sheet_rows({"L": "liver_1", "M": "liver_2", "S": "skin_1"})


def run_query(spark, folder, query_name: str, **tables) -> list[tuple]:
    return collect_tuples(
        QUERIES[query_name](
            spark, write_study(folder, **{"sample_sheet": SHEET} | tables)
        )
    )


def make_coding_transcript(
    transcript: str, *exons: tuple, gene: str = "G", **overrides
) -> list[dict]:
    return make_transcript_rows(
        "1", gene, transcript, list(exons), list(exons), **overrides
    )


def make_read_rows(run: str, reads: int, *exons: tuple, **overrides) -> list[dict]:
    """Build one junction row per pair of consecutive exons, each with the same read count."""
    junctions = [("1", end + 1, start - 1) for (_, end), (start, _) in pairwise(exons)]
    return [
        make_junction_row(run, junction, reads, **overrides) for junction in junctions
    ]


def gff_lines(**features_by_version: list[dict]) -> list[tuple]:
    lines = [
        (version, f"{version}.gff3", text)
        for version, features in features_by_version.items()
        for text in render_gff3_lines(
            features, "refseq" if version[0] == "r" else "gencode"
        )
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def test_release_changes_ignore_id_versions_and_prioritize_intron_changes(
    spark, tmp_path
):
    old = (
        make_coding_transcript("same.1", A, B)
        + make_coding_transcript("gone", A, B, C)
        + make_coding_transcript("skips.1", A, B, C)
    )
    new = (
        make_coding_transcript("same.2", A, B)
        + make_coding_transcript("single.1", A)
        + make_coding_transcript("skips.1", A, C)
    )
    old += make_coding_transcript("trimmed.1", A, B)
    new += make_coding_transcript("trimmed.1", A, (301, 399))
    assert run_query(
        spark, tmp_path, "release_changes", gff_lines=gff_lines(g61=old, g62=new)
    ) == [
        ("1", "gone", "removed", 0, 2),
        ("1", "single", "added", 0, 0),
        ("1", "skips", "introns", 1, 2),
        ("1", "trimmed", "exons", 0, 0),
    ]


def test_score_drift_distinguishes_weakest_junction_and_gene_mean_changes(
    spark, tmp_path
):
    unexpressed = make_coding_transcript("unread.1", C, D, gene="H")
    old = (
        make_coding_transcript("T.1", A, B)
        + make_coding_transcript("U.1", A, B)
        + unexpressed
    )
    new = (
        make_coding_transcript("T.2", A, B)
        + make_coding_transcript("U.1", A, C)
        + unexpressed
    )
    actual = run_query(
        spark,
        tmp_path,
        "release_score_drift",
        gff_lines=gff_lines(g61=old, g62=new),
        star_junctions=make_read_rows("L", 10, A, B) + make_read_rows("L", 30, A, C),
    )
    assert actual == [
        ("1", "T", 10, 10, 1.0, 0.5, "gene_mean"),
        ("1", "U", 10, 30, 1.0, 1.5, "junction"),
    ]


def test_similar_transcripts_require_at_least_60_percent_similarity(spark, tmp_path):
    exons = [(200 * n + 1, 200 * n + 100) for n in range(7)]
    refseq = (
        make_coding_transcript("just", *exons[:4])
        + make_coding_transcript("half", *exons[2:])
        + make_coding_transcript("all", *exons[:6])
    )
    lines = gff_lines(g62=make_coding_transcript("T", *exons[:6]), r214=refseq)
    actual = run_query(spark, tmp_path, "similar_transcripts", gff_lines=lines)
    assert [row[4:] for row in actual] == [("all", 5, 5), ("just", 3, 5)]


def test_exon_inclusion_sums_reads_excluding_duplicates_and_unlisted_samples(
    spark, tmp_path
):
    rows = (
        make_read_rows("L", 4, A, B, C) * 2
        + make_read_rows("M", 2, A, B, C)
        + make_read_rows("S", 5, A, C)
    )
    rows += make_read_rows("S", 10, A, B) + make_read_rows("unlisted", 99, B, D)
    features = make_coding_transcript("T", A, B, C, D) + make_coding_transcript(
        "U", A, B, C, gene="H"
    )
    actual = run_query(
        spark, tmp_path, "exon_inclusion", gene_features=features, star_junctions=rows
    )
    assert actual == [
        ("1", 201, 300, 401, 500, "liver", 6, 6, 0, 1.0),
        ("1", 201, 300, 401, 500, "skin", 10, 0, 5, 0.5),
    ]


def test_isoform_switch_requires_five_reads_and_twice_the_baseline(spark, tmp_path):
    counts = {
        "top": (50, 0),
        "twice": (3, 6),
        "close": (3, 5),
        "five": (0, 5),
        "four": (0, 4),
    }
    rows = [
        row
        for run, (baseline_reads, alt_reads) in counts.items()
        for row in make_read_rows(run, baseline_reads, A, B)
        + make_read_rows(run, alt_reads, A, C)
        + make_read_rows(run, alt_reads, A, D)
    ]
    actual = run_query(
        spark,
        tmp_path,
        "isoform_switches",
        gene_features=make_coding_transcript("usual", A, B)
        + make_coding_transcript("b", A, C)
        + make_coding_transcript("Z", A, D),
        star_junctions=rows,
        sample_sheet=make_sheet_rows({run: run for run in counts}),
    )
    assert [row[2:] for row in actual] == [
        ("five", "usual", 0, "Z", 5),
        ("twice", "usual", 3, "Z", 6),
    ]


def test_nearest_splice_site_breaks_ties_by_lower_position(spark, tmp_path):
    junctions = [
        ("1", 301, 400),
        ("1", 302, 401),
        ("1", 201, 500),
        ("1", 201, 300),
        ("2", 5, 9),
    ]
    actual = run_query(
        spark,
        tmp_path,
        "nearest_splice_sites",
        gene_features=make_coding_transcript("T", A, B, C),
        star_junctions=[
            make_junction_row("any", junction, 0) for junction in junctions
        ],
    )
    assert [row[1:5] for row in actual] == [
        (201, 500, 0, 0),
        (301, 400, 100, 100),
        (302, 401, -99, -99),
        (5, 9, None, None),
    ]


def test_intron_corrections_are_within_30_bases_and_have_10x_read_support(
    spark, tmp_path
):
    counts = {
        (201, 300): 2,
        (171, 330): 20,
        (171, 329): 19,
        (172, 300): 20,
        (170, 300): 99,
    }
    counts |= {(402, 500): 4, (601, 701): 5}
    actual = run_query(
        spark,
        tmp_path,
        "suggest_intron_corrections",
        gene_features=make_coding_transcript("T", A, B, C, D),
        star_junctions=[
            make_junction_row("any", ("1", *bounds), reads)
            for bounds, reads in counts.items()
        ],
    )
    assert actual == [
        ("1", 201, 300, 2, 171, 330, 20, False),
        ("1", 601, 700, 0, 601, 701, 5, False),
    ]


def test_transcript_validation_reports_each_error_type(spark, tmp_path):
    features = [
        *make_coding_transcript("sound", (1, 3), (5, 7), strand="-") * 2,
        *make_coding_transcript("abutting", (1, 3), (4, 6)),
        *make_coding_transcript(
            "no strand", (1, 3), (5, 7), strand=None, exon_number=9
        ),
        *make_coding_transcript("unnumbered", (1, 3), exon_number=None),
        *make_transcript_rows("1", "G", "overhanging", [(1, 3)], [(1, 4)]),
    ]
    actual = run_query(
        spark, tmp_path, "validate_transcript_models", gene_features=features
    )
    assert [row[2:] for row in actual] == [
        ("abutting", "touching"),
        ("no strand", "strand"),
        ("overhanging", "frame"),
        ("overhanging", "stray_cds"),
        ("unnumbered", "numbering"),
    ]


def test_sheet_audit_preserves_whitespace_and_reports_first_matching_status(
    spark, tmp_path
):
    entries = [
        ("a", "A"),
        ("a", "A"),
        ("a", "B"),
        ("b", "B"),
        ("a", "C "),
        ("b", "C "),
        ("a", None),
    ]
    rows = make_read_rows("A", 1, A, B) * 2 + make_read_rows("A", 1, A, B, day=1)
    actual = run_query(
        spark,
        tmp_path,
        "audit_sample_sheet",
        sample_sheet=[
            (index, *entry, START_TIME) for index, entry in enumerate(entries)
        ],
        star_junctions=rows
        + make_read_rows("B", 1, A, B)
        + make_read_rows("C", 1, A, B),
    )
    assert actual == [
        ("A.1", "ok", 2, 1, 3, 2),
        ("B.1", "conflict", 2, 2, 1, 1),
        ("C .1", "undelivered", 2, 2, 0, 0),
        ("C.1", "unlisted", 0, 0, 1, 1),
    ]


def test_sequence_name_matching_strips_only_lowercase_chr_prefix(spark, tmp_path):
    counts = [("chr1", 3), ("chr1", 8), ("Chr1", 1), ("01", 0), ("1", 9)]
    actual = run_query(
        spark,
        tmp_path,
        "audit_sequence_names",
        gene_features=make_coding_transcript("T", A),
        star_junctions=[
            make_junction_row("X", (seqname, 5, 9), reads) for seqname, reads in counts
        ],
    )
    assert [row[1:] for row in actual] == [
        ("01", 1, 0, None),
        ("Chr1", 1, 1, None),
        ("chr1", 1, 8, "1"),
    ]


def test_flag_audit_counts_listed_samples_strictly_above_max_annotated_reads(
    spark, tmp_path
):
    rows = make_read_rows("L", 5, A, B, C) + make_read_rows(
        "M", 5, A, B, C, annotated=0
    )
    rows += make_read_rows("S", 6, A, B, annotated=None) + make_read_rows(
        "unlisted", 99, A, B, C, annotated=0
    )
    features = make_coding_transcript("T", A, B, C) + make_coding_transcript("U", A, B)
    actual = run_query(
        spark,
        tmp_path,
        "audit_annotated_flags",
        gene_features=features,
        star_junctions=rows,
    )
    assert actual == [("1", 201, 300, 5, 6, 2, 1)]


def test_strand_audit_accepts_undefined_strands_and_ties(spark, tmp_path):
    rows = make_read_rows("L", 9, A, B, C, D, nstrand=2) + make_read_rows(
        "M", 4, A, B, nstrand=0
    )
    rows += make_read_rows("M", 9, B, C, nstrand=1) + make_read_rows(
        "M", 9, C, D, nstrand=None
    )
    features = make_coding_transcript("T", A, B, C, D)
    actual = run_query(
        spark,
        tmp_path,
        "audit_intron_strands",
        gene_features=features,
        star_junctions=rows,
    )
    assert actual == [("1", "G", 201, 300, "+", 1, 9, 4)]
