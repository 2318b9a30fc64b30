"""Readers for STAR junction files (``<sample>/SJ.out.tab``): nine columns and no header."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.errors import INVALID_LINE, MalformedLinesError
from splicemill.functions.text import split_tabs
from splicemill.plans.projection import with_pushdown_barrier
from splicemill.schemas import STAR_FIELDS, STAR_JUNCTIONS, column_types
from splicemill.sources.text import (
    is_landing_table,
    list_files,
    read_lines,
    require_path,
)
from splicemill.storage import parquet

FILE_NAME = "SJ.out.tab"

# Maximum valid value of each enum-coded or 32-bit column.
FIELD_MAX_VALUES = {
    "nstrand": 2,
    "intron_motif": 6,
    "annotated": 1,
    "overhang": 2**31 - 1,
}

_LINE_PATTERN = r"^[^\t]+(?:\t[0-9]{1,18}){8}\z"
SAMPLE_ID_EXPR = (
    "substring_index(substring_index(file_path, '/', -2), '/', 1) AS sample_id"
)


def sample_file_pattern(base_dir: str) -> str:
    """Return the glob pattern for junction files in the direct subdirectories of ``base_dir``."""
    return f"{base_dir.rstrip('/')}/*/{FILE_NAME}"


def read_sample_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the lines of every sample's junction file, using its directory name as ``sample_id``."""
    pattern = sample_file_pattern(base_dir)
    require_path(spark, pattern, "junction file")
    return read_lines(spark, pattern).selectExpr("*", SAMPLE_ID_EXPR)


def select_sample_files(lines: DataFrame, base_dir: str) -> DataFrame:
    """Filter a landing table of mixed files to the lines ``read_sample_files`` would return."""
    pattern = rf"^{re.escape(base_dir.rstrip('/'))}/[^/]+/{re.escape(FILE_NAME)}\z"
    return lines.filter(F.col("file_path").rlike(pattern)).selectExpr(
        "*", SAMPLE_ID_EXPR
    )


def parse_star_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add the nine typed columns and ``problem`` ('width', 'format', 'range' or null).

    The typed columns are null for invalid lines. If ``strict``, an invalid line fails the read.
    """
    types = column_types(STAR_FIELDS)
    field_exprs = {name: f"get(fields, {index})" for index, name in enumerate(types)}
    bigint_exprs = {
        name: f"try_cast({expr} AS bigint)" for name, expr in field_exprs.items()
    }
    out_of_range = [
        f"{bigint_exprs['start_pos']} = 0",
        f"{bigint_exprs['start_pos']} > {bigint_exprs['end_pos']}",
        *(
            f"{bigint_exprs[name]} > {max_value}"
            for name, max_value in FIELD_MAX_VALUES.items()
        ),
    ]
    problem_expr = f"""CASE WHEN size(fields) <> {len(types)} THEN 'width'
                       WHEN line_text NOT RLIKE r'{_LINE_PATTERN}' THEN 'format'
                       WHEN {" OR ".join(out_of_range)} THEN 'range' END"""
    if strict:
        error_message = f"concat('{INVALID_LINE} in ', file_path, ': ', line_text)"
        problem_expr = (
            f"IF({problem_expr} IS NULL, string(NULL), raise_error({error_message}))"
        )
    fields_df = lines.selectExpr("*", f"{split_tabs('line_text')} AS fields")
    column_exprs = [
        f"IF(problem IS NULL, try_cast({field_exprs[name]} AS {sql_type}), NULL) AS {name}"
        for name, sql_type in types.items()
    ]
    return with_pushdown_barrier(fields_df, problem=problem_expr).selectExpr(
        *lines.columns, *column_exprs, "problem"
    )


def read_star_junctions(
    spark: SparkSession, path: str, strict: bool = True
) -> DataFrame:
    """Read a cohort's junctions from its sample directories or a typed landing table.

    Rows have ``sample_id``, the nine STAR columns and ``problem`` (see ``parse_star_lines``).
    """
    if not is_landing_table(path):
        return parse_star_lines(read_sample_files(spark, path), strict)
    require_path(spark, path, "junction table")
    return parquet.load(spark, STAR_JUNCTIONS, path).selectExpr(
        "*", "string(NULL) AS problem"
    )


def list_sample_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return a cohort's distinct ``sample_id`` values. Sample files are listed but not read."""
    if is_landing_table(path):
        return read_star_junctions(spark, path).select("sample_id").distinct()
    pattern = sample_file_pattern(path)
    require_path(spark, pattern, "junction file")
    return list_files(spark, pattern).selectExpr(SAMPLE_ID_EXPR)


@contextmanager
def naming_invalid_lines() -> Iterator[None]:
    """Re-raise a task failure caused by a strict read as a ``MalformedLinesError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(
            f"({INVALID_LINE} in .*?)(?: SQLSTATE|$)", str(error), re.MULTILINE
        )
        if match is None:
            raise
        raise MalformedLinesError(match[1]) from error
