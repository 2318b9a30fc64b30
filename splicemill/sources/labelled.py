"""Readers for tissue-labelled junction files, which have six columns and no header."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.functions.text import split_tabs
from splicemill.plans.projection import with_pushdown_barrier
from splicemill.schemas import LABELLED_FIELDS, LABELLED_LINES, column_types
from splicemill.sources.text import (
    is_landing_table,
    read_lines,
    read_numbered_lines,
    require_path,
)
from splicemill.storage import parquet

# Sequence name, start, end, strand code and read count. Strand and tissue are not validated.
_LINE_PREFIX_PATTERN = r"^[^\t]+\t[0-9]{1,18}\t[0-9]{1,18}\t[^\t]*\t[0-9]{1,18}\t"


def read_labelled_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id`` and ``line_text`` from text files or a landing table."""
    require_path(spark, path, "labelled junction file")
    if is_landing_table(path):
        return parquet.load(spark, LABELLED_LINES, path)
    return read_numbered_lines(spark, path).drop("file_path")


def parse_labelled_lines(lines: DataFrame) -> DataFrame:
    """Add the junction key, read count, tissue and ``problem`` ('width', 'format', 'range' or null).

    The field count is validated on the raw text, because a CSV reader with column pruning would
    accept the aligner's nine-column lines and return wrong values.
    """
    start, end, reads = (
        f"try_cast(get(fields, {index}) AS bigint)" for index in (1, 2, 4)
    )
    validated = with_pushdown_barrier(
        lines.selectExpr("*", f"{split_tabs('line_text')} AS fields"),
        problem=f"""CASE WHEN size(fields) <> 6 THEN 'width'
                         WHEN line_text NOT RLIKE r'{_LINE_PREFIX_PATTERN}' THEN 'format'
                         WHEN {start} = 0 OR {start} > {end} THEN 'range' END""",
    )
    value_exprs = {
        "seqname": "get(fields, 0)",
        "start_pos": start,
        "end_pos": end,
        "unique_reads": reads,
        "tissue": "nullif(get(fields, 5), '')",
    }
    column_exprs = [
        f"IF(problem IS NULL, {expr}, NULL) AS {name}"
        for name, expr in value_exprs.items()
    ]
    return validated.selectExpr(*lines.columns, *column_exprs, "problem")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the ID, text and problem of each line that failed validation."""
    return parsed.filter("problem IS NOT NULL").select(
        "line_id", "line_text", "problem"
    )


def read_labelled_export(spark: SparkSession, path: str) -> DataFrame:
    """Read all six columns of a well-formed file, splitting fields the same way as for scoring."""
    require_path(spark, path, "labelled junction file")
    column_exprs = [
        f"{sql_type}(fields[{index}]) AS {name}"
        for index, (name, sql_type) in enumerate(column_types(LABELLED_FIELDS).items())
    ]
    fields_df = read_lines(spark, path).selectExpr(
        f"{split_tabs('line_text')} AS fields"
    )
    return fields_df.selectExpr(*column_exprs)
