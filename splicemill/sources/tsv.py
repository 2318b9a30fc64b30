"""Splittable reader for TSV files with headers and quoted fields.

A task that starts mid-file cannot tell whether it is inside a quoted field, so tasks read physical
lines and multiline records are merged afterwards. These records are found with a few running
aggregates over the lines that contain quotes, with the line text dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splicemill.errors import MalformedLinesError
from splicemill.functions import tsv
from splicemill.plans.projection import with_pushdown_barrier
from splicemill.plans.sizing import materialize_lookup
from splicemill.plans.windows import position_block_expr, with_running_aggregates
from splicemill.schemas import column_types
from splicemill.sources.text import (
    SCAN_ORDER_EXPR,
    add_file_order_ordinal,
    read_splits,
    require_path,
)
from splicemill.storage.parquet import materialize, materialize_with_metrics

# Records are numbered in blocks small enough to distribute evenly across tasks.
LINES_PER_BLOCK = 8192

_LINE_KEY = ["file_path", "ordinal"]
_HAS_QUOTE_EXPR = """contains(line_text, '"')"""


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    quoted_empty_is_text: bool = False,
) -> DataFrame:
    """Read plain, gzip or block-gzip TSV files, failing on mismatched headers or invalid values.

    Without a schema, column names come from the header and all columns are strings. Blank lines are
    skipped. An empty field is null, and so is ``""`` unless ``quoted_empty_is_text`` is set.
    """
    records = _read_records(spark, path)
    header_df = records.filter("ordinal = 1").selectExpr(
        f"transform({tsv.split_fields('line_text')}, name -> {tsv.unquote_field('name')})"
    )
    headers = [names for (names,) in header_df.distinct().take(2)]
    types = (
        column_types(schema)
        if schema
        else dict.fromkeys(min(headers, default=[]), "string")
    )
    if mismatched_headers := [names for names in headers if names != list(types)]:
        raise MalformedLinesError(
            f"{path} has the header {mismatched_headers[0]}, not {list(types)}"
        )
    data_records = records.filter("ordinal > 1 AND line_text <> ''")
    return parse_records(data_records, types, path, quoted_empty_is_text)


def read_tsv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's unparsed records as a 1-based ``row_no`` and ``line_text``, minus headers."""
    with_counts = with_running_aggregates(
        _read_records(spark, path).filter("ordinal > 1"),
        [],
        _LINE_KEY,
        f"struct(file_path, ordinal div {LINES_PER_BLOCK} AS lines)",
        large_groups=True,
        before={"earlier": "sum(1)"},
    )
    return with_counts.selectExpr("earlier + 1 AS row_no", "line_text")


def parse_records(
    records: DataFrame,
    types: dict[str, str],
    source: str,
    quoted_empty_is_text: bool = False,
) -> DataFrame:
    """Parse ``line_text`` into typed columns. An invalid record fails the read of ``source``."""
    column_exprs = []
    checks = [f"size(fields) = {len(types)}"]
    for index, (name, sql_type) in enumerate(types.items()):
        field = f"get(fields, {index})"
        column_exprs.append(
            f"try_cast({field} AS {sql_type}) AS {tsv.identifier(name)}"
        )
        if sql_type != "string":
            checks.append(
                f"({field} IS NULL OR try_cast({field} AS {sql_type}) IS NOT NULL)"
            )
    null_values = "''" if quoted_empty_is_text else """'', '""'"""
    decode_field = (
        f"field -> IF(field IN ({null_values}), NULL, {tsv.unquote_field('field')})"
    )
    fields_df = with_pushdown_barrier(
        records, fields=f"transform({tsv.split_fields('line_text')}, {decode_field})"
    )
    error_message = F.concat(F.lit(f"Invalid record in {source}: "), "line_text")
    return fields_df.filter(
        F.assert_true(F.expr(" AND ".join(checks)), error_message).isNull()
    ).selectExpr(*column_exprs)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``file_path``, the ``ordinal`` of its first line, and ``line_text``."""
    require_path(spark, path, "TSV file")
    opens_quote_expr = (
        f"{_HAS_QUOTE_EXPR} AND {tsv.ends_within_quotes('line_text')} AS opens"
    )
    raw_lines, metrics = materialize_with_metrics(
        read_splits(spark, path, only_line_feeds=True).selectExpr(
            "*", f"{SCAN_ORDER_EXPR} AS scan_order", opens_quote_expr
        ),
        n_open="count_if(opens)",
    )
    lines = add_file_order_ordinal(
        raw_lines, ["file_path", "split_start"], "scan_order", per_file=True
    )
    records = _merge_multiline_records(lines) if metrics["n_open"] else lines
    # A carriage return inside a field would be quoted, so a trailing one is part of the line ending.
    strip_cr_expr = r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return records.selectExpr(*_LINE_KEY, f"{strip_cr_expr} AS line_text")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record. Single-line records bypass the aggregation."""
    line_to_record = materialize_lookup(
        _find_multiline_records(lines).selectExpr(
            "file_path",
            "explode(sequence(first_line, last_line)) AS ordinal",
            "first_line",
        )
    )
    merged_records = (
        lines.join(line_to_record, _LINE_KEY)
        .groupBy("file_path", "first_line")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list((ordinal, line_text))).line_text, '\n')"
            )
        )
    )
    single_line_records = lines.join(line_to_record, _LINE_KEY, "left_anti").select(
        *_LINE_KEY, "line_text"
    )
    return single_line_records.union(
        materialize(merged_records.toDF(*single_line_records.columns))
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Find the ``first_line`` and ``last_line`` of every multiline record.

    Each line preserves the quote state (inside or outside quotes), toggles it, or resets it to a
    value that does not depend on the starting state. The state at the start of a line is therefore
    the value from the most recent reset, inverted once for each toggle since then.
    """

    def with_preceding_aggregates(df: DataFrame, **aggregates: str) -> DataFrame:
        block_expr = position_block_expr("ordinal")
        return with_running_aggregates(
            df, ["file_path"], ["ordinal"], block_expr, before=aggregates
        )

    stays_open_expr = (
        f"{tsv.ends_within_quotes('line_text', starts_within=True)} AS stays_open"
    )
    quote_states = materialize(
        lines.filter(_HAS_QUOTE_EXPR).selectExpr(*_LINE_KEY, "opens", stays_open_expr)
    )
    quote_states = with_preceding_aggregates(
        quote_states, flips="sum(int(opens AND NOT stays_open))"
    )
    reset_expr = (
        "IF(opens = stays_open, struct(ordinal, int(opens) + flips AS phase), NULL)"
    )
    quote_states = with_preceding_aggregates(
        quote_states, settled=f"max({reset_expr})"
    ).selectExpr("*", "(ifnull(settled.phase, 0) + flips) % 2 = 1 AS within")
    # Transitions into and out of quotes alternate within a file, so pair them by running count.
    transitions = quote_states.filter("IF(within, NOT stays_open, opens)").select(
        *_LINE_KEY
    )
    spans, metrics = materialize_with_metrics(
        with_preceding_aggregates(transitions, earlier="sum(1)")
        .groupBy("file_path", F.expr("earlier div 2 AS pair"))
        .agg(F.min("ordinal").alias("first_line"), F.max("ordinal").alias("last_line")),
        unclosed="min(IF(first_line = last_line, concat(file_path, ':', first_line), NULL))",
    )
    if metrics["unclosed"]:
        raise MalformedLinesError(
            f"The quote opened at {metrics['unclosed']} is never closed"
        )
    return spans
