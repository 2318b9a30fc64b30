"""Tests for indexed exports and annotation publishing, from synthetic inputs to output files."""

import gzip
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from splicemill import cli
from splicemill.errors import MalformedLinesError, MissingInputError
from splicemill.jobs import publish
from splicemill.operators import pruning
from splicemill.queries.catalog import QUERIES
from splicemill.schemas import GFF_LINES, JUNCTION_PEAKS, TISSUE_PEAKS
from splicemill.sources.bed import read_regions
from splicemill.sources.gff3 import parse_records
from splicemill.storage import exports, filesystem, parquet, ranges, regions
from splicemill.storage.releases import PUBLISHED, ReleaseStore
from tests import worked_example as example
from tests.comparing import sum_scan_metric, collect_tuples
from tests.made_up import make_df, render_gff3_lines
from tests.worked_example import read_exported_files

REGIONS_SCHEMA = "seqname string, region_start bigint, region_end bigint"
SCORES_SCHEMA = (
    "annotation_version string, seqname string, gene_id string, transcript_id string,"
    " unique_reads bigint, rna2sj_cds double"
)
GFF3_LINE_PREFIX = "1\t.\tx\t1\t9\t.\t+\t.\t"
SEQNAME_OFFSETS = {"chr1": 1, "0412": 2**33, "412": 1, "": 1, ' "a"\tb\n': 1}
TISSUES = ["liver", "", None, " pad ", '""', "two\nlines", "cr\r", "œs"]


def make_random_peaks() -> list[tuple]:
    rng = random.Random(1)
    peaks = [("chr1", 2, 10**12, "spanning", 0), ("412", 7, 9, "long" * 20_000, 1)]
    for seqname, offset in SEQNAME_OFFSETS.items():
        for start in rng.sample(range(offset, offset + 10**6), 600):
            end = start + rng.choice([0, 50, 3000])
            peaks.append((seqname, start, end, rng.choice(TISSUES), rng.randrange(9)))
    return peaks


PEAKS = make_random_peaks()


def brute_force_overlaps(query_regions: list[tuple]) -> list[tuple]:
    non_null_regions = [region for region in query_regions if None not in region]
    pairs = [
        (region, peak)
        for region in non_null_regions
        for peak in PEAKS
        if peak[0] == region[0]
    ]
    overlaps = [(*r, *p[1:]) for r, p in pairs if max(p[1], r[1]) <= min(p[2], r[2])]
    return sorted(overlaps, key=str)


def lookup_regions(
    export: regions.IndexedExport, query_regions: list[tuple]
) -> list[tuple]:
    return sorted(
        collect_tuples(
            export.lookup(make_df(export.spark, query_regions, REGIONS_SCHEMA))
        ),
        key=str,
    )


@pytest.fixture
def export(cluster_spark, tmp_path, monkeypatch) -> regions.IndexedExport:
    monkeypatch.setattr(regions, "CHUNK_BYTES", 1000)
    export = regions.IndexedExport(cluster_spark, str(tmp_path), TISSUE_PEAKS)
    export.write(make_df(cluster_spark, PEAKS, TISSUE_PEAKS))
    return export


def test_lookup_matches_brute_force_overlaps(export, monkeypatch):
    seqname, start, end, *_ = PEAKS[700]
    query_regions = [(seqname, pos, pos) for pos in (start - 1, start, end, end + 1)]
    query_regions += [
        (name, offset + 5000, offset + 90_000)
        for name, offset in SEQNAME_OFFSETS.items()
    ] * 2
    query_regions += [
        ("412", 1, 2**63 - 1),
        ("chrUn", 1, 9),
        ("chr1", 9, 5),
        ("chr1", None, 9),
    ]
    assert lookup_regions(export, query_regions) == brute_force_overlaps(query_regions)
    monkeypatch.setattr(ranges, "can_open", lambda *_: False)
    assert lookup_regions(export, query_regions) == brute_force_overlaps(query_regions)


def test_lookup_reads_only_overlapping_chunks(export):
    files = read_exported_files(f"{export.folder()}/data")
    assert len(files) > 1
    assert {lines[0] for lines in files} == {
        "seqname\tstart_pos\tend_pos\ttissue\tunique_reads"
    }
    starts = [
        int(line.split("\t")[1])
        for lines in files
        for line in lines
        if line[:4] == "chr1"
    ]
    assert starts == sorted(peak[1] for peak in PEAKS if peak[0] == "chr1")

    index = export.index().collect()
    query_regions = [("chr1", 500_000, 520_000)]
    chunks_in_range = [
        c for c in index if c.start_pos <= 520_000 and c.end_pos >= 500_000
    ]
    required_chunks = [chunk for chunk in chunks_in_range if chunk.seqname == "chr1"]
    assert sum(chunk.n_records for chunk in index) == len(PEAKS) and len(
        required_chunks
    ) * 20 < len(index)
    # Zero out all bytes outside the required chunks to verify that the lookup does not use them.
    for file in Path(export.folder()).glob("data/part-*"):
        content = file.read_bytes()
        masked_content = bytearray(len(content))
        for chunk in (
            chunk for chunk in required_chunks if chunk.file_name == file.name
        ):
            byte_range = slice(chunk.offset, chunk.offset + chunk.size)
            masked_content[byte_range] = content[byte_range]
        file.write_bytes(masked_content)
    assert lookup_regions(export, query_regions) == brute_force_overlaps(query_regions)
    assert "spanning" in [row[5] for row in brute_force_overlaps(query_regions)]


def test_rerun_replaces_export_and_index_atomically(spark, tmp_path, monkeypatch):
    export = regions.IndexedExport(spark, str(tmp_path), TISSUE_PEAKS)
    query_regions = [("chr1", 1, 9)]
    with pytest.raises(MissingInputError, match="No indexed export"):
        lookup_regions(export, query_regions)
    export.write(make_df(spark, PEAKS[:1], TISSUE_PEAKS))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(filesystem, "write_text")
        export.write(make_df(spark, [], TISSUE_PEAKS))
    assert lookup_regions(export, query_regions) == [(*query_regions[0], *PEAKS[0][1:])]
    export.write(make_df(spark, [], TISSUE_PEAKS))
    assert lookup_regions(export, query_regions) == []
    assert [len(lines) for lines in read_exported_files(f"{export.folder()}/data")] == [
        1
    ]


def test_cli_exports_peaks_and_looks_up_bed_regions(spark, tmp_path, capsys):
    samples_dir = example.write_sample_folders(tmp_path / "in")
    sheet_path = tmp_path / "sheet"
    cohort_args = ["--samples", samples_dir, "--sheet", example.write_sheet(sheet_path)]
    cli.main(["export-peaks", *cohort_args, "--output", f"{tmp_path}/peaks"])
    capsys.readouterr()
    bed_path = tmp_path / "regions.bed"
    bed_path.write_text(
        "track name=x\n#\n\nchr1\t299\t399\tinner\nchr2\t498\t499\nchr3\t0\t1099\n"
    )
    lookup_args = ["--export", f"{tmp_path}/peaks", "--regions", str(bed_path)]
    cli.main(["lookup", *lookup_args, "--output", f"{tmp_path}/out", "--single-file"])
    assert json.loads(capsys.readouterr().out)["rows"] == 2
    assert read_exported_files(f"{tmp_path}/out")[0][1:] == [
        "chr1\tinner\t300\t399\t200\t499\ttestis\t2",
        "chr2\t\t499\t499\t400\t499\tliver\t8",
    ]
    bed_path.write_text("chr1\t5\n")
    with pytest.raises(MalformedLinesError, match="invalid line"):
        read_regions(spark, str(bed_path))


def get_record_outcomes(spark, attributes: list[str], scores: list[tuple]):
    lines = [
        (n, "g1", "f", GFF3_LINE_PREFIX + text) for n, text in enumerate(attributes)
    ]
    scores_df = make_df(spark, [("g1", "1", *row) for row in scores], SCORES_SCHEMA)
    return pruning.assign_pruning_outcomes(
        parse_records(make_df(spark, lines, GFF_LINES)), scores_df
    )


def test_pruning_assigns_outcomes_and_rewrites_lines(spark):
    # Each case is (attributes, expected outcome), plus the rewritten attributes if they differ.
    cases = [
        ("ID=g1", "kept"),
        ("ID=g2;Parent=nowhere", "emptied"),
        ("ID=bad;Parent=g1;transcript_id=B", "unsupported"),
        ("ID=b%2C2;Parent=g2;transcript_id=%42", "unsupported"),
        ("ID=ok;Parent=g1;transcript_id=A;", "kept", "{}unique_reads=4;rna2sj_cds=0.5"),
        ("unique_reads=1; transcript_id=C", "kept", " transcript_id=C;unique_reads=2"),
        ("ID=e1;Parent=bad,b%2C2,nowhere", "descendant"),
        ("Parent=e1;transcript_id=A", "descendant"),
        (
            "a; Parent =bad,,%6Fk,x,ok;Parent=bad",
            "kept",
            "a; Parent =%6Fk,x,ok;Parent=bad",
        ),
        ("Parent=ok,,x", "kept"),
        ("Parent=ok;transcript_id=B", "unsupported"),
        ("ID=c1;Parent=c2,bad", "kept", "ID=c1;Parent=c2"),
        ("ID=c2;Parent=c1", "kept"),
        ("ID=d1;Parent=d2;transcript_id=B", "unsupported"),
        ("ID=d2;Parent=d1", "descendant"),
        ("ID=twice;Parent=bad", "descendant"),
        ("ID=twice;Parent=ok", "kept"),
        ("Parent=twice", "kept"),
        (".", "kept"),
    ]
    scores = [
        ("G", "A", 4, 0.5),
        ("H", "A", 0, 0.0),
        ("G", "B", 0, 0.0),
        ("G", "C", 2, None),
    ]
    outcomes_df = parquet.materialize(
        get_record_outcomes(spark, [case[0] for case in cases], scores)
    )
    actual = collect_tuples(outcomes_df, "line_id", "outcome", "parents")
    assert [row[1] for row in actual] == [case[1] for case in cases]
    assert (actual[0][2], actual[1][2], actual[8][2]) == ([], None, ["ok", "x", "ok"])
    expected_attrs = [
        case[-1].format(case[0]) if case[2:] else case[0] for case in cases
    ]
    kept_lines = [
        (n, GFF3_LINE_PREFIX + text)
        for n, text in enumerate(expected_attrs)
        if "kept" in cases[n]
    ]
    assert collect_tuples(pruning.format_published_lines(outcomes_df)) == kept_lines
    rewritten_df = pruning.format_published_lines(outcomes_df, in_place=True)
    assert collect_tuples(rewritten_df.drop("line_text")) == collect_tuples(
        outcomes_df.drop("line_text")
    )
    all_lines = [(n, GFF3_LINE_PREFIX + text) for n, text in enumerate(expected_attrs)]
    assert collect_tuples(rewritten_df, "line_id", "line_text") == all_lines


def test_malformed_and_duplicate_lines_are_published_unchanged(spark):
    # Deliberately malformed attribute lists.
    attributes = [
        "",
        ";;",
        "=;a",
        "Parent=",
        "Parent=,",
        "Parent=x,x",
        "note=unique_reads",
        "ID=a",
    ] * 2
    lines_df = pruning.format_published_lines(
        get_record_outcomes(spark, attributes, [("G", None, 0, None)])
    )
    assert collect_tuples(lines_df) == [
        (n, GFF3_LINE_PREFIX + text) for n, text in enumerate(attributes)
    ]


def test_each_export_scans_only_its_own_preformatted_lines(
    splitting_spark, tmp_path, monkeypatch
):
    rows_scanned = {}

    def record_rows_scanned(df, path, *_):
        assert "Generate" not in df._jdf.queryExecution().optimizedPlan().toString()
        rows_scanned[Path(path).name] = sum_scan_metric(df, "numOutputRows")

    monkeypatch.setattr(publish, "write_gff3", record_rows_scanned)
    monkeypatch.setattr(exports, "write_tsv", record_rows_scanned)
    paths = {"r1": example.write_gff3(tmp_path / "r1.gz", "refseq")}
    peaks_df = make_df(
        splitting_spark, [("chr1", 200, 499, 7, "liver")], JUNCTION_PEAKS
    )
    publish.publish_all_releases(splitting_spark, paths, peaks_df, f"{tmp_path}/out")
    assert rows_scanned == {"gff3": 11, "removed": 23}


@pytest.mark.parametrize(
    "rows", [[], [("x", "a"), ("x", "a"), (None, "b"), ("y", None)]]
)
def test_partitioned_write_preserves_rows_and_restores_session_config(
    spark, monkeypatch, rows
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        writer_limits.append(int(spark.conf.get(parquet.MAX_FILE_WRITERS_KEY)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    df = make_df(spark, rows, "text string, label string")
    assert collect_tuples(
        parquet.materialize_text(df, split_by="label")
    ) == collect_tuples(df)
    # Allowing more concurrent file writers than outcomes avoids a sort in each write task.
    assert writer_limits[0] > len(pruning.OUTCOMES)
    assert spark.conf.get(parquet.MAX_FILE_WRITERS_KEY) == "0"


@pytest.mark.parametrize("session", ["spark", "cluster_spark"])
def test_pruning_converges_in_one_iteration_if_only_leaves_lose_a_parent(
    request, session, monkeypatch
):
    iterations = []
    original_advance = parquet.IterationState.advance

    def spy_advance(state, df, **metrics):
        iterations.append(df)
        return original_advance(state, df, **metrics)

    monkeypatch.setattr(parquet.IterationState, "advance", spy_advance)
    # Synthetic records covering a duplicate ID, unknown and duplicate parents, and no attributes.
    cases = [
        ("ID=g", "kept"),
        ("ID=ok;Parent=g,nowhere,g", "kept"),
        ("ID=ok;Parent=g;transcript_id=B", "unsupported"),
        ("ID=bad;Parent=g;transcript_id=B", "unsupported"),
        ("ID=stray;Parent=nowhere", "kept"),
        ("Parent=ok,bad", "kept"),
        ("Parent=bad,bad", "descendant"),
        ("Parent=stray", "kept"),
        (".", "kept"),
    ]
    attributes, expected = zip(*cases)
    outcomes_df = get_record_outcomes(
        request.getfixturevalue(session), attributes, [("G", "B", 0, 0.0)]
    )
    assert collect_tuples(outcomes_df, "line_id", "outcome") == list(
        enumerate(expected)
    )
    assert len(iterations) == 1


def test_deep_hierarchy_is_pruned_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_advance = parquet.IterationState.advance

    def spy_advance(*args, **metrics):
        iterations.append(1)
        return original_advance(*args, **metrics)

    monkeypatch.setattr(parquet.IterationState, "advance", spy_advance)
    chain = ["ID=n0;transcript_id=B", *(f"ID=n{n + 1};Parent=n{n}" for n in range(120))]
    outcomes_df = get_record_outcomes(spark, chain, [("G", "B", 0, None)])
    assert collect_tuples(outcomes_df.groupBy("outcome").count()) == [
        ("descendant", 120),
        ("unsupported", 1),
    ]
    assert len(iterations) <= 10


def test_versions_are_published_independently_with_exports_and_counts(
    spark, tmp_path, capsys
):
    paths = {
        version: example.write_gff3(tmp_path / f"{version}.gz", dialect)
        for version, dialect in {"g1": "gencode", "r1": "refseq"}.items()
    }
    peaks_df = make_df(spark, [("chr1", 200, 499, 7, "liver")], JUNCTION_PEAKS)
    store = ReleaseStore(spark, f"{tmp_path}/out")
    publish.publish_all_releases(spark, paths, peaks_df, store.root)
    runs_before = store.current_runs(PUBLISHED)

    run = runs_before["r1"]
    lines = render_gff3_lines(example.FEATURES, "refseq")
    expected_counts = {
        "records": 34,
        "kept": 11,
        "unsupported": 3,
        "descendant": 18,
        "emptied": 2,
    }
    assert run.report() | expected_counts == run.report()
    pruned_lines = [
        line
        for line in lines
        if any(n in line for n in ("TA1", "TB1", "TC1", "GB", "GC"))
    ]
    kept_lines = [
        line + ";unique_reads=7" * line.endswith("=TA2")
        for line in lines
        if line not in pruned_lines
    ]
    assert read_exported_files(run.export_path("gff3")) == [kept_lines]
    ((header, *removed_records),) = read_exported_files(run.export_path("removed"))
    assert header == "line_id\toutcome\tline_text"
    assert [record.split("\t", 2)[2] for record in removed_records] == [
        f'"{line}"' for line in pruned_lines
    ]

    publish_args = ["--version", "r1", "--gff3", paths["r1"], "--output", store.root]
    cli.main(["publish", *publish_args, "--single-file"])
    (file,) = Path(json.loads(capsys.readouterr().out)["folder"]).glob(
        "exports/gff3/*.gff3.gz"
    )
    assert gzip.decompress(file.read_bytes()).decode().splitlines() == kept_lines
    runs_after = store.current_runs(PUBLISHED)
    assert (
        runs_after["g1"] == runs_before["g1"] and runs_after["r1"] != runs_before["r1"]
    )


@pytest.mark.parametrize(
    "name",
    [
        "publish_supported_annotation",
        "lookup_peaks_by_region",
        "build_labelled_file",
        "exported_peaks",
    ],
)
def test_exports_of_an_empty_study_are_empty(spark, empty_study, name):
    assert QUERIES[name](spark, empty_study).isEmpty()
