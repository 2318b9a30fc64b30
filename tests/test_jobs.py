"""End-to-end tests for the batch jobs, including reruns and failure recovery."""

import gzip
import json
from types import SimpleNamespace

import pytest

from splicemill import cli
from splicemill.errors import (
    EmptyAnnotationError,
    MalformedLinesError,
    MissingInputError,
    UnlistedSamplesError,
)
from splicemill.jobs import annotate, matrices, releases, score
from splicemill.jobs.ingest import MAX_LINES_PER_FILE, ingest_sample_folders
from splicemill.schemas import JUNCTION_PEAKS, TISSUE_PEAKS
from splicemill.sources.gff3 import read_gff3_lines
from splicemill.storage.releases import ANNOTATION, SCORES, ReleaseStore, Run
from tests import worked_example as example
from tests.comparing import collect_tuples
from tests.made_up import make_df, render_gff3_lines, make_junction_row
from tests.worked_example import read_exported_files

UNLISTED_SAMPLE_ROW = make_junction_row("RUN9", ("chr1", 600, 699), 900)


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    """Write the worked example to disk and annotate it as a GENCODE and a RefSeq release."""
    base_dir = tmp_path_factory.mktemp("example")
    output = str(base_dir / "out")
    for version, dialect in {"g1": "gencode", "r1": "refseq"}.items():
        # The last line is intentionally truncated.
        text = "\n".join(
            [*render_gff3_lines(example.FEATURES, dialect), "chr1\ttest\texon\t5"]
        )
        (base_dir / f"{version}.gff3.gz").write_bytes(gzip.compress(text.encode()))
        annotate.annotate_release(
            spark, str(base_dir / f"{version}.gff3.gz"), version, output
        )
    return SimpleNamespace(
        gff3=str(base_dir / "g1.gff3.gz"),
        samples=example.write_sample_folders(base_dir / "samples"),
        sheet=example.write_sheet(base_dir / "sheet.txt"),
        output=output,
        store=ReleaseStore(spark, output),
    )


def read_exported_rows(run: Run, name: str, *columns: str) -> list[tuple]:
    rows = []
    for header, *lines in read_exported_files(run.export_path(name)):
        records = [
            dict(zip(header.split("\t"), line.split("\t"), strict=True))
            for line in lines
        ]
        rows += [tuple(record[column] for column in columns) for record in records]
    return rows


def assert_example_scores(run: Run) -> None:
    scores = collect_tuples(run.table("transcript_scores"), *example.SCORE_COLUMNS)
    assert scores == example.TRANSCRIPT_SCORES


@pytest.mark.parametrize("version", ["g1", "r1"])
def test_annotation_run_writes_exports_and_report(files, version):
    run = files.store.current(version, ANNOTATION)
    assert run.report() == {
        "malformed_lines": 1,
        "features": 24,
        "exons": 13,
        "exons_full": 4,
        "exons_partial": 5,
        "exons_none": 4,
        "introns": 8,
        "introns_full": 5,
        "introns_none": 3,
    }
    assert collect_tuples(run.table("malformed"), "line_text") == [
        ("chr1\ttest\texon\t5",)
    ]
    starts = [
        int(start) for (start,) in read_exported_rows(run, "introns", "start_pos")
    ]
    assert starts == [1100, 1300, 400, 600, 200, 400, 600, 200]
    assert read_exported_rows(run, "exons_cds", "feature_type") == [("exon",)] * 13
    assert read_exported_rows(run, "complete", "feature_type")[:3] == [
        ("exon",),
        ("intron",),
        ("exon",),
    ]

    (lines,) = read_exported_files(run.export_path("gff3"))
    intron_index = lines.index(
        "chr4\t.\tintron\t20\t29\t.\t+\t.\tParent=transcript-TD1"
    )
    assert lines[0] == "##gff-version 3"
    assert lines[intron_index - 1].startswith("chr4\ttest\texon\t10\t19")


@pytest.mark.parametrize("version", ["g1", "r1"])
def test_score_cohort_matches_worked_example(spark, files, version):
    run = score.score_cohort(spark, version, files.samples, files.sheet, files.output)
    assert_example_scores(run)
    expected = {"samples": 3, "junctions": 8, "transcripts": 4, "unlisted_samples": []}
    expected |= {"mean_junction_peak": 11.375, "mean_tissue_peak": 14.1}
    assert run.report() | expected == run.report()

    peaks = read_exported_rows(run, "junction_peaks", "start_pos", "unique_reads")
    assert [int(start) for start, _ in peaks] == [
        20,
        200,
        200,
        400,
        400,
        600,
        600,
        1100,
    ]
    assert [reads for _, reads in peaks[3:5]] == ["40", "8"]
    assert len(read_exported_rows(run, "tissue_peaks", "tissue")) == 10
    assert read_exported_rows(run, "junction_scores", "transcript_id", "start_pos") == [
        (row[0], str(row[1])) for row in example.JUNCTION_SCORES
    ]
    assert read_exported_rows(
        run, "transcript_scores", "transcript_id", "rna2sj_cds"
    ) == [
        ("TA1", "0.6667"),
        ("TA2", "0.0667"),
        ("TB1", "1.0"),
        ("TC1", ""),
    ]


def test_invalid_input_raises_in_strict_mode_and_is_quarantined_otherwise(
    spark, files, tmp_path
):
    samples_dir = example.write_sample_folders(tmp_path)
    with open(tmp_path / "RUN1.1" / "SJ.out.tab", "a") as file:
        print("chr1\t600", file=file)
    with pytest.raises(MalformedLinesError, match="RUN1.1/SJ.out.tab: chr1\t600$"):
        score.score_cohort(spark, "g1", samples_dir, files.sheet, files.output)
    with pytest.raises(MalformedLinesError):
        score.build_labelled_file(
            spark, samples_dir, files.sheet, f"{tmp_path}/labelled"
        )
    example.write_sample_folders(tmp_path, [UNLISTED_SAMPLE_ROW])
    with pytest.raises(UnlistedSamplesError, match="RUN9.1"):
        score.score_cohort(spark, "g1", samples_dir, files.sheet, files.output)

    run = score.score_cohort(
        spark, "g1", samples_dir, files.sheet, files.output, strict=False
    )
    assert_example_scores(run)
    assert run.report()["unlisted_samples"] == ["RUN9.1"]
    assert collect_tuples(run.table("unlisted_samples")) == [("RUN9.1",)]
    assert (run.report()["samples"], run.report()["rejected_lines"]) == (4, 1)
    assert read_exported_files(run.export_path("rejected"))[0][1].endswith(
        '"chr1\t600"\twidth'
    )
    assert files.store.current("g1", SCORES) == run


def test_score_labelled_file_matches_worked_example(spark, files, tmp_path):
    path = str(tmp_path / "labelled")
    assert score.build_labelled_file(spark, files.samples, files.sheet, path) == []
    assert_example_scores(score.score_labelled_file(spark, "g1", path, files.output))


def test_score_labelled_file_rejects_nine_column_input(spark, files):
    with pytest.raises(MalformedLinesError, match="4 invalid"):
        score.score_labelled_file(
            spark, "g1", f"{files.samples}/RUN1.1/SJ.out.tab", files.output
        )


def test_cli_runs_jobs_and_reports_errors(files, small_study, tmp_path, capsys):
    common_args = [
        "--samples",
        files.samples,
        "--sheet",
        files.sheet,
        "--output",
        files.output,
    ]
    cli.main(["score", "--version", "r1", "--single-file", *common_args])
    assert json.loads(capsys.readouterr().out)["transcripts"] == 4
    with pytest.raises(SystemExit, match="No annotation of version 'g9'"):
        cli.main(["score", "--version", "g9", *common_args])

    cli.main(["list"])
    assert all(json.loads(capsys.readouterr().out).values())
    output = tmp_path / "peaks"
    cli.main(
        [
            "query",
            "--name",
            "tissue_peaks",
            "--tables",
            small_study,
            "--output",
            str(output),
        ]
    )
    assert list(output.glob("*.parquet"))


def test_gff3_errors_are_written_with_path_and_text(spark, files, tmp_path):
    lines_df = read_gff3_lines(spark, files.gff3, "g1")
    annotate.write_gff3_errors(lines_df, f"{tmp_path}/faults")
    error_rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/faults"), "file_path", "line_text", "problem"
    )
    assert error_rows == [(f"file:{files.gff3}", "chr1\ttest\texon\t5", "malformed")]


def test_reannotation_overwrites_only_target_version(spark, files, tmp_path):
    other_runs = [files.store.current(version, ANNOTATION) for version in ("g1", "r1")]
    subset_gff3 = example.write_gff3(
        tmp_path / "one.gff3.gz", "gencode", example.FEATURES[:7]
    )
    for gff3 in (files.gff3, subset_gff3):
        annotate.annotate_release(spark, gff3, "g2", files.output, single_file=True)

    run = files.store.current("g2", ANNOTATION)
    assert read_exported_rows(run, "introns", "transcript_id") == [("TA1",)] * 3
    assert (
        sum(
            "\tintron\t" in line
            for line in read_exported_files(run.export_path("gff3"))[0]
        )
        == 3
    )
    assert [
        files.store.current(version, ANNOTATION) for version in ("g1", "r1")
    ] == other_runs


def test_releases_resume_after_failure_and_are_replaced_independently(
    spark, tmp_path, monkeypatch
):
    gff3 = example.write_gff3(tmp_path / "all.gff3.gz", "gencode")
    peaks_df = make_df(spark, [("chr1", 200, 499, 7, "liver")], JUNCTION_PEAKS)
    store = ReleaseStore(spark, str(tmp_path / "out"))
    original_save_report = Run.save_report

    def fail_on_g2_report(run, report):
        if "/g2/scores/" in run.path:
            raise InterruptedError
        original_save_report(run, report)

    def score_releases(annotations, interrupt=False, **options):
        with monkeypatch.context() as patch:
            if interrupt:
                patch.setattr(Run, "save_report", fail_on_g2_report)
            scores_df = releases.score_all_releases(
                spark, annotations, peaks_df, store.root, **options
            )
        return collect_tuples(scores_df.groupBy("annotation_version").count())

    with pytest.raises(InterruptedError):
        score_releases({"g1": gff3, "g2": gff3}, interrupt=True)
    assert store.versions(SCORES) == ["g1"]
    g1_run = store.current("g1", SCORES)
    assert score_releases({"g1": gff3, "g2": gff3}) == [("g1", 4), ("g2", 4)]

    subset_annotations = {
        "g2": example.write_gff3(
            tmp_path / "one.gff3.gz", "gencode", example.FEATURES[:7]
        )
    }
    with pytest.raises(InterruptedError):
        score_releases(subset_annotations, interrupt=True, redo=["g2"])
    assert score_releases(subset_annotations) == [("g1", 4), ("g2", 1)]
    assert store.current("g1", SCORES) == g1_run


def test_reused_store_rescores_changed_cohort_and_preserves_full_outputs(
    spark, files, tmp_path
):
    store = ReleaseStore(spark, str(tmp_path))
    annotate.annotate_release(spark, files.gff3, "g1", store.root)
    score.score_cohort(spark, "g1", files.samples, files.sheet, store.root)

    def score_and_sum_reads(read_count, **options):
        peaks_df = make_df(
            spark, [("chr1", 200, 499, read_count, "liver")], JUNCTION_PEAKS
        )
        scores_df = releases.score_all_releases(
            spark, {"g1": files.gff3}, peaks_df, store.root, **options
        )
        return sum(reads for (reads,) in collect_tuples(scores_df, "unique_reads"))

    assert score_and_sum_reads(7, redo=["g1"]) == 7
    assert score_and_sum_reads(70) == 70
    assert store.current("g1", ANNOTATION).table("complete").count() == 21
    assert read_exported_rows(
        store.current("g1", SCORES), "junction_peaks", "unique_reads"
    ) == [("70",)]


def test_empty_annotation_does_not_overwrite_current_run(spark, files, tmp_path):
    original_run = files.store.current("g1", ANNOTATION)
    invalid_path = tmp_path / "prose.txt"
    invalid_path.write_text("Not found.\nTry again later.\n")
    with pytest.raises(EmptyAnnotationError, match="prose.txt"):
        annotate.annotate_release(spark, str(invalid_path), "g1", files.output)
    with pytest.raises(EmptyAnnotationError):
        releases.store_all_introns(
            spark, {"g1": str(invalid_path)}, files.output, redo=["g1"]
        )
    assert files.store.current("g1", ANNOTATION) == original_run


def test_legacy_key_run_drops_junction_and_is_stored_separately(spark, files):
    job_args = spark, "g1", files.samples, files.sheet, files.output
    current_run = score.score_cohort(*job_args)
    legacy_run = score.score_cohort(*job_args, key_on_seqname=False)
    affected_df = legacy_run.table("transcript_scores").filter("transcript_id = 'TB1'")
    assert collect_tuples(affected_df, "unique_reads", "tissue", "gene_mean") == [
        (0, None, 4.0)
    ]
    assert (
        legacy_run.report()["junction_peaks"],
        legacy_run.report()["tissue_peaks"],
    ) == (7, 9)
    assert files.store.current("g1", SCORES) == current_run


def test_intron_files_are_scored_without_an_annotation_run(spark, files, tmp_path):
    export_path = files.store.current("g1", ANNOTATION).export_path("introns")
    job_args = spark, "g7", files.samples, files.sheet, f"{tmp_path}/out"
    assert_example_scores(score.score_cohort(*job_args, intron_file=export_path))

    header = "seqname type start end strand gene_id gene_name gene_type transcript_id cds_coverage"
    header = [*header.split(), "intron_number", "nexons", "ncds"]
    record = [
        "0412",
        "intron",
        "5.0",
        "9",
        "",
        "",
        '" a""\tb"',
        "x",
        "T",
        "full",
        "1.0",
        "2",
        "-",
    ]
    labelled_path = tmp_path / "labelled.tsv"
    introns_path = tmp_path / "introns.tsv"
    labelled_path.write_text("0412\t5\t9\t0\t3\tfat%25\n")

    def score_intron_lines(*lines):
        introns_path.write_text("".join("\t".join(fields) + "\n" for fields in lines))
        run = score.score_labelled_file(
            *job_args[:2],
            str(labelled_path),
            job_args[-1],
            intron_file=str(introns_path),
        )
        return collect_tuples(run.table("transcript_scores"))[0][:12]

    expected = "0412", "", ' a"\tb', "x", "T", 1, 5, 9, 2, None, 3, "fat%25"
    assert score_intron_lines(header, record) == expected
    with pytest.raises(MissingInputError, match="no column ncds"):
        score_intron_lines(header[:-1], record[:-1])
    with pytest.raises(MalformedLinesError, match="ncds 1.5"):
        score_intron_lines(header, [*record[:-1], "1.5"])
    with pytest.raises(MissingInputError, match="absent"):
        score.score_cohort(*job_args, intron_file=f"{tmp_path}/absent")


def test_ingest_is_idempotent_and_quarantines_samples_until_listed(
    spark, files, tmp_path
):
    samples_dir = example.write_sample_folders(
        tmp_path / "in", [*example.JUNCTIONS, UNLISTED_SAMPLE_ROW]
    )
    for _ in range(2):
        archive = ingest_sample_folders(
            spark, samples_dir, files.sheet, f"{tmp_path}/archive"
        )
        assert archive.junctions().count() == 12
        assert collect_tuples(archive.quarantine(), "file_path", "problem") == [
            (f"file:{samples_dir}/RUN9.1/SJ.out.tab", "unlisted")
        ]

    updated_sheet = example.write_sheet(
        tmp_path / "sheet.txt", example.SOURCE_NAMES | {"RUN9": "skin"}
    )
    archive = ingest_sample_folders(
        spark, samples_dir, updated_sheet, f"{tmp_path}/archive"
    )
    counts = collect_tuples(archive.junctions().groupBy("tissue").count())
    assert counts == [("liver", 7), ("skin", 1), ("testis", 5)]
    assert archive.quarantine().isEmpty()

    existing_rows = collect_tuples(archive.junctions())
    with open(f"{samples_dir}/RUN1.1/SJ.out.tab", "a") as file:
        print("chr9\t1\t9\t1\t1\t1\t4\t0\t30\ncut short", file=file)
    archive = ingest_sample_folders(
        spark, samples_dir, updated_sheet, f"{tmp_path}/archive"
    )
    (appended_row,) = set(collect_tuples(archive.junctions())) - set(existing_rows)
    assert appended_row[:4] == (MAX_LINES_PER_FILE + 5, "RUN1.1", "liver", "chr9")
    assert (
        len({row[0] for row in existing_rows}) + 1 == archive.junctions().count() == 14
    )
    assert collect_tuples(archive.quarantine(), "line_id", "problem") == [
        (MAX_LINES_PER_FILE + 6, "width")
    ]


def test_ingest_reports_path_when_junction_files_are_missing(
    spark, files, small_study, tmp_path
):
    for landing_table in (None, f"{small_study}/star_lines.parquet"):
        with pytest.raises(MissingInputError, match=r"elsewhere/\*/SJ.out.tab"):
            ingest_sample_folders(
                spark, "elsewhere", files.sheet, str(tmp_path), landing_table
            )


def test_peak_matrix_round_trips_with_tissue_index(spark, tmp_path):
    rows = [("1", 5, 9, "skin", 3), ("1", 5, 9, "Skin", 0), ("2", 5, 9, "œs", 8)]
    matrices.write_peak_matrix(make_df(spark, rows, TISSUE_PEAKS), str(tmp_path))
    matrix_df, tissues_df = matrices.read_peak_matrix(spark, str(tmp_path))
    assert collect_tuples(tissues_df) == [(0, "Skin"), (1, "skin"), (2, "œs")]
    assert collect_tuples(matrix_df, "seqname", "peaks") == [
        ("1", [0, 3, 0]),
        ("2", [0, 0, 8]),
    ]
