"""Reader for genomic regions in BED files."""

from pyspark.sql import DataFrame, SparkSession

from splicemill.errors import MalformedLinesError
from splicemill.functions.text import split_tabs, parse_unsigned_int
from splicemill.sources.text import read_lines, require_path
from splicemill.storage.parquet import materialize_with_metrics

# Matches non-data lines: blank lines, comments, and track or browser headers.
_SKIP_LINE_PATTERN = r"\A(?:\s*\z|#|(?:track|browser)(?: |\z))"


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``seqname``, ``region_name``, ``region_start`` and ``region_end`` from a BED file.

    Converts BED's 0-based, half-open coordinates to 1-based, inclusive ones. The name comes from
    the optional fourth field. Raises ``MalformedLinesError`` if a data line is not a valid region.
    """
    require_path(spark, path, "BED file")
    lines = read_lines(spark, path).filter(
        f"line_text NOT RLIKE r'{_SKIP_LINE_PATTERN}'"
    )
    parsed = lines.selectExpr(
        "line_text", f"{split_tabs('line_text')} AS fields"
    ).selectExpr(
        "get(fields, 0) AS seqname",
        "get(fields, 3) AS region_name",
        f"{parse_unsigned_int('get(fields, 1)')} + 1 AS region_start",
        f"{parse_unsigned_int('get(fields, 2)')} AS region_end",
        "IF(region_start <= region_end + 1, NULL, line_text) AS fault",
    )
    regions, metrics = materialize_with_metrics(parsed, fault="min(fault)")
    if metrics["fault"]:
        raise MalformedLinesError(f"{path} has the invalid line {metrics['fault']!r}")
    return regions.drop("fault")
