"""Tests for readers on hand-written files and writers verified without Spark. All data is synthetic."""

import gzip
import re

import pytest

from splicemill.errors import MalformedLinesError, MissingInputError
from splicemill.operators.samples import get_sample_tissues
from splicemill.schemas import LABELLED_FIELDS
from splicemill.sources import labelled, star, text, tsv
from splicemill.sources.sheet import read_sample_sheet
from splicemill.storage import exports
from tests.comparing import collect_tuples
from tests.made_up import make_df
from tests.worked_example import read_exported_files, write_sample_folders

EDGE_CASE_TEXTS = [
    "#x",
    " pad ",
    'a"b',
    "a\tb",
    "a\nb",
    "a\rb",
    "back\\slash",
    "0412",
    "œ",
    None,
]


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 901)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:600]) + "\n")
    (tmp_path / "b c.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[600:]).encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    numbered_lines = collect_tuples(text.read_numbered_lines(session, str(tmp_path)))
    assert [(row[0], row[2]) for row in numbered_lines] == list(enumerate(lines, 1))
    assert numbered_lines[-1][1].endswith("/b c.txt.gz")


def test_star_reader_parses_typed_rows_and_flags_malformed_lines(spark, tmp_path):
    valid_line = "0412\t5000000000\t5000000009\t2\t6\t1\t0\t11\t47"
    invalid_lines = [
        "chr1\t5\t9",
        valid_line.replace("47", "4.7"),
        valid_line.replace("\t6\t", "\t7\t"),
    ]
    files = {
        "S 1.1/SJ.out.tab": [valid_line, *invalid_lines],
        "S 1.1/Log.out": [valid_line],
        "S2/x/SJ.out.tab": [valid_line],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    df = star.read_star_junctions(spark, str(tmp_path), strict=False)
    assert collect_tuples(
        df, "sample_id", "problem", "seqname", "start_pos", "overhang"
    ) == [
        ("S 1.1", "format", None, None, None),
        ("S 1.1", "range", None, None, None),
        ("S 1.1", "width", None, None, None),
        ("S 1.1", None, "0412", 5000000000, 47),
    ]


def test_sample_filter_prunes_other_files(spark, tmp_path):
    lines = star.read_sample_files(spark, write_sample_folders(tmp_path))
    (tmp_path / "RUN2.1" / "SJ.out.tab").unlink()
    assert lines.filter("sample_id IN ('RUN1.1', 'RUN3.1')").count() == 9


@pytest.mark.parametrize(
    "read", [star.read_star_junctions, labelled.read_labelled_lines, read_sample_sheet]
)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match=re.escape(f"{tmp_path}/absent")):
        read(spark, f"{tmp_path}/absent")


def test_sample_sheet_deduplication_keeps_first_row_per_run(spark, tmp_path):
    sheet_path = tmp_path / "sheet.txt"
    sheet_path.write_text(
        "Note\tComment[ENA_RUN]\tNote\tSource Name\n"
        '"two\nlines"\tR1\t\tsmooth_muscle_3a\n'
        "\tR1\t\tadrenal_1\n"
        "\t\t\tunsequenced\n"
        "\tR2 \t\tSkin\n"
    )
    assert collect_tuples(
        get_sample_tissues(read_sample_sheet(spark, str(sheet_path)))
    ) == [
        ("R1.1", "smooth_muscle_3a", "smooth"),
        ("R2 .1", "Skin", "Skin"),
    ]


def test_sample_sheet_without_run_column_is_rejected(spark, tmp_path):
    (tmp_path / "sheet.txt").write_text("Source Name\nliver_1\n")
    with pytest.raises(MissingInputError, match="ENA_RUN"):
        read_sample_sheet(spark, str(tmp_path / "sheet.txt"))


def test_tsv_uses_minimal_quoting_and_round_trips(spark, tmp_path):
    schema = "name string, place int"
    path = str(tmp_path / "out")
    df = make_df(
        spark, [(name, index) for index, name in enumerate(EDGE_CASE_TEXTS)], schema
    )
    exports.write_tsv(df, path, ["place"], single_file=True)
    quoted_fields = ['"a""b"', '"a\tb"', '"a\nb"', '"a\rb"']
    expected_fields = ["#x", " pad ", *quoted_fields, "back\\slash", "0412", "œ", ""]
    records = [f"{field}\t{index}" for index, field in enumerate(expected_fields)]
    assert ["\n".join(lines) for lines in read_exported_files(path)] == [
        "\n".join(["name\tplace", *records])
    ]
    assert collect_tuples(tsv.read_tsv_records(spark, path)) == list(
        enumerate(records, 1)
    )
    assert collect_tuples(tsv.read_tsv(spark, path, schema)) == collect_tuples(df)


def test_exports_preserve_order_and_headers_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "RECORDS_PER_FILE", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(300).selectExpr("id", "string(id) AS line_text").repartition(4)
    exports.write_tsv(df.drop("line_text"), f"{tmp_path}/tsv", ["id"])
    exports.write_gff3(df, f"{tmp_path}/gff3", ["id"])

    expected = [str(n) for n in range(300)]
    for subdir, header in {"tsv": "id", "gff3": "##gff-version 3"}.items():
        files = read_exported_files(f"{tmp_path}/{subdir}")
        assert len(files) > 2
        assert {lines[0] for lines in files} == {header}
        assert [line for lines in files for line in lines[1:]] == expected
    assert collect_tuples(tsv.read_tsv_records(spark, f"{tmp_path}/tsv")) == list(
        enumerate(expected, 1)
    )


def test_labelled_export_round_trips_through_labelled_reader(spark, tmp_path):
    df = make_df(
        spark, [("0412", 5, 9, 0, 3, t) for t in ['"a" b ', "œ_x"]], LABELLED_FIELDS
    )
    exports.write_labelled_junctions(df, f"{tmp_path}/out", single_file=True)
    assert len(read_exported_files(f"{tmp_path}/out")) == 1
    parsed_df = labelled.parse_labelled_lines(
        labelled.read_labelled_lines(spark, f"{tmp_path}/out")
    )
    expected_df = df.drop("nstrand")
    assert collect_tuples(parsed_df, *expected_df.columns) == collect_tuples(
        expected_df
    )


def test_labelled_export_preserves_valid_names_and_rejects_invalid_names(
    spark, tmp_path
):
    names = [
        name for name in EDGE_CASE_TEXTS if name and not re.search("[\t\n\r]", name)
    ]
    df = make_df(
        spark, [(n, 5, 9, 0, 3, n) for n in [*names, "%09", "fat%25"]], LABELLED_FIELDS
    )
    exports.write_labelled_junctions(df, f"{tmp_path}/out")
    assert collect_tuples(
        labelled.read_labelled_export(spark, f"{tmp_path}/out")
    ) == collect_tuples(df)
    parsed_df = labelled.parse_labelled_lines(
        labelled.read_labelled_lines(spark, f"{tmp_path}/out")
    )
    assert collect_tuples(parsed_df, "seqname", "tissue") == collect_tuples(
        df, "seqname", "tissue"
    )

    invalid_df = make_df(spark, [("1", 5, 9, 0, 3, "a\tb")], LABELLED_FIELDS)
    with pytest.raises(
        MalformedLinesError, match=r"a\\tb"
    ), star.naming_invalid_lines():
        exports.write_labelled_junctions(invalid_df, f"{tmp_path}/broken")
