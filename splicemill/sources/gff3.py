"""Read and parse GFF3 annotations into typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.functions.attributes import (
    decode_items,
    extract_raw_attribute,
    normalize_attributes,
)
from splicemill.functions.text import parse_double, percent_decode, split_tabs
from splicemill.plans.projection import with_pushdown_barrier
from splicemill.plans.sizing import materialize_lookup
from splicemill.schemas import GFF_LINES, VERSION_COLUMN
from splicemill.sources.text import is_landing_table, read_numbered_lines, require_path
from splicemill.storage import parquet

# A record is a non-comment line starting with a sequence name, any source, a type, start and end.
_REQUIRED_FIELD_PATTERN = r"(?!\.\t)[^\t]+\t"
_RECORD_PREFIX_PATTERN = rf"^(?!#){_REQUIRED_FIELD_PATTERN}[^\t]*\t{_REQUIRED_FIELD_PATTERN}[0-9]{{1,18}}\t[0-9]{{1,18}}\t"
_START_EXPR = "try_cast(get(fields, 3) AS bigint)"
_END_EXPR = "try_cast(get(fields, 4) AS bigint)"
_IS_RECORD_EXPR = (
    f"size(fields) = 9 AND line_text RLIKE r'{_RECORD_PREFIX_PATTERN}' "
    f"AND 1 <= {_START_EXPR} AND {_START_EXPR} <= {_END_EXPR}"
)


def read_gff3_lines(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Read one annotation version's numbered lines from GFF3 files or a landing table."""
    require_path(spark, path, "GFF3 annotation")
    if is_landing_table(path):
        return parquet.load(spark, GFF_LINES, path).filter(
            F.col(VERSION_COLUMN) == version
        )
    return read_numbered_lines(spark, path).withColumn(VERSION_COLUMN, F.lit(version))


def parse_records(lines: DataFrame) -> DataFrame:
    """Filter to well-formed feature lines and add their nine fields, typed but not decoded."""

    def nullable_field(index: int) -> str:
        return f"IF(get(fields, {index}) IN ('', '.'), NULL, get(fields, {index}))"

    return (
        with_pushdown_barrier(lines, fields=split_tabs("line_text"))
        .filter(_IS_RECORD_EXPR)
        .selectExpr(
            *lines.columns,
            "get(fields, 0) AS seqname",
            f"{nullable_field(1)} AS feature_source",
            "get(fields, 2) AS feature_type",
            f"{_START_EXPR} AS start_pos",
            f"{_END_EXPR} AS end_pos",
            f"{parse_double('get(fields, 5)')} AS score",
            f"{nullable_field(6)} AS strand",
            "CASE get(fields, 7) WHEN '0' THEN 0 WHEN '1' THEN 1 WHEN '2' THEN 2 END AS phase",
            f"{nullable_field(8)} AS attributes",
        )
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are not valid records, ignoring comments, blanks and FASTA sections."""
    fasta_starts = materialize_lookup(
        lines.filter("line_text = '##FASTA'")
        .groupBy("file_path")
        .agg(F.expr("min(line_id) AS tail_start"))
    )
    data_lines = lines.filter("line_text <> '' AND NOT startswith(line_text, '#')")
    return (
        with_pushdown_barrier(data_lines, fields=split_tabs("line_text"))
        .filter(f"NOT ({_IS_RECORD_EXPR})")
        .join(fasta_starts, "file_path", "left")
        .filter("tail_start IS NULL OR line_id < tail_start")
        .selectExpr(*lines.columns)
    )


def with_raw_attributes(records: DataFrame, **keys: str) -> DataFrame:
    """Add a column with the undecoded value of each attribute key, empty if the key is absent."""
    normalized = records.selectExpr(
        "*", f"{normalize_attributes('attributes')} AS _searchable"
    )
    value_exprs = {
        name: extract_raw_attribute("_searchable", key) for name, key in keys.items()
    }
    return with_pushdown_barrier(normalized, **value_exprs).drop("_searchable")


def explode_attributes(records: DataFrame) -> DataFrame:
    """Return one row per record and attribute key, with its decoded value and comma-split items.

    Duplicate keys keep their first occurrence. Deduplicating within each row avoids a shuffle.
    """
    with_pairs = with_pushdown_barrier(
        records.select("line_id", "attributes"),
        pairs="filter(split(attributes, ';'), pair -> contains(pair, '='))",
    )
    with_keys = with_pushdown_barrier(
        with_pairs, keys="transform(pairs, pair -> trim(substring_index(pair, '=', 1)))"
    )
    items_expr = decode_items("split(raw, ',', -1)")
    return (
        with_keys.selectExpr("line_id", "keys", "posexplode(pairs) AS (place, pair)")
        .filter("keys[place] <> '' AND array_position(keys, keys[place]) = place + 1")
        .selectExpr(
            "line_id",
            "keys[place] AS attr_key",
            "substr(pair, instr(pair, '=') + 1) AS raw",
        )
        .selectExpr(
            "line_id",
            "attr_key",
            f"{percent_decode('raw')} AS attr_value",
            f"{items_expr} AS attr_items",
        )
    )
