"""Gzip text exports for tools outside the cluster. Each writes a new directory of part files.

With ``single_file``, tasks compress their partitions as block gzip (BGZF), and the parts are then
concatenated into one file. No single task has to write or read the whole table.
"""

from pyspark.sql import Column, DataFrame

from splicemill.errors import INVALID_LINE, SpliceMillError
from splicemill.functions import tsv
from splicemill.plans.sizing import range_sort
from splicemill.plans.tasks import map_batches
from splicemill.schemas import LABELLED_FIELDS, column_names
from splicemill.storage import bgzf, binary, filesystem
from splicemill.storage.scratch import new_scratch_path, scratch_scope

GFF3_HEADER = "##gff-version 3"
RECORDS_PER_FILE = 2_000_000
HAS_INVALID_NAME_EXPR = r"concat(seqname, ifnull(tissue, '')) RLIKE '[\t\n\r]'"

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "compression": "gzip",
    "extension": "tsv",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a record that starts with its comment character, by default '#'.
    "comment": '"',
}


def write_tsv(
    rows: DataFrame, path: str, order: list[str | Column], single_file: bool = False
) -> None:
    """Write UTF-8 TSV with a header in each file, globally sorted in file name order.

    Nulls are written as empty fields. Fields with a tab, double quote or line break are quoted.
    """
    sorted_df = range_sort(rows, order)
    if single_file:
        _write_single_file(
            sorted_df,
            tsv.record(dict(rows.dtypes)),
            path,
            "tsv",
            tsv.format_header(rows.columns),
        )
    else:
        sorted_df.write.options(maxRecordsPerFile=RECORDS_PER_FILE, **_TSV_OPTIONS).csv(
            path
        )


def write_gff3(
    lines: DataFrame, path: str, order: list[str], single_file: bool = False
) -> None:
    """Write the ``line_text`` column in order, with the version header at the top of each file."""
    if single_file:
        _write_single_file(
            lines.orderBy(*order),
            "line_text",
            path,
            "gff3",
            f"{GFF3_HEADER}\n".encode(),
        )
        return
    # The low 33 bits of the ID are the row index within the partition; each partition is one file.
    is_first_row = f"monotonically_increasing_id() % {2**33} = 0"
    text_df = lines.orderBy(*order).selectExpr(
        rf"IF({is_first_row}, concat('{GFF3_HEADER}\n', line_text), line_text)"
    )
    if lines.isEmpty():
        text_df = lines.sparkSession.sql(f"SELECT '{GFF3_HEADER}'")
    text_df.write.option("maxRecordsPerFile", 0).text(path, compression="gzip")


def write_labelled_junctions(
    rows: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write the headerless six-column junction file.

    Text is written verbatim. The format has no quoting, so a tab or line break in a name (see
    ``HAS_INVALID_NAME_EXPR``) fails the write with an error that includes the offending value.
    """
    line_expr = rf"concat_ws('\t', {', '.join(column_names(LABELLED_FIELDS))})"
    error_expr = (
        f"concat('{INVALID_LINE} in the output: ', to_json(struct(seqname, tissue)))"
    )
    validated_expr = (
        f"IF({HAS_INVALID_NAME_EXPR}, raise_error({error_expr}), {line_expr})"
    )
    if single_file:
        _write_single_file(rows, validated_expr, path, "tsv")
    else:
        rows.selectExpr(validated_expr).write.text(path, compression="gzip")


def _write_single_file(
    rows: DataFrame, line: str, path: str, kind: str, header: bytes = b""
) -> None:
    """Format each row with the SQL expression ``line`` and write one file, preserving order."""
    spark = rows.sparkSession
    if filesystem.exists(spark, filesystem.escape_glob(path)):
        raise SpliceMillError(f"{path} exists already")

    def compress_batches(batches):
        for batch in filter(len, batches):
            yield ([bgzf.compress(b"".join(batch["line"].tolist()))],)

    lines_df = rows.selectExpr(rf"binary(concat({line}, '\n')) AS line")
    with scratch_scope(spark):
        parts_dir = new_scratch_path(spark, "parts")
        binary.write_binary_parts(
            map_batches(lines_df, compress_batches, "blocks binary"), parts_dir
        )
        # "head" and "tail" sort before and after Spark's "part-*" files.
        filesystem.write_bytes(spark, f"{parts_dir}/head", bgzf.compress(header))
        filesystem.write_bytes(spark, f"{parts_dir}/tail", bgzf.EOF_BLOCK)
        binary.concat_files(spark, parts_dir, f"{path}/part-00000.{kind}.gz")
