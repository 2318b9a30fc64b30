"""Helpers for comparing Spark results with DuckDB and with each other."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from splicemill.queries import sql
from splicemill.queries.study import TABLE_SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each landing table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def evaluate_sql_definition(data_dir: str | Path, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.build_definition_sql(name)).to_arrow_table()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum a metric over its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        s.metrics().apply(metric).value() for s in scans if "parquet" in s.nodeName()
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_counts, expected_counts = (
        Counter(_iter_rows(table)) for table in (actual, expected)
    )
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert all(map(_is_close, row, expected_row)), f"{row} is not {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {dtype.value_type}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _iter_rows(table: pa.Table):
    def to_hashable_values(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        return [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]

    return zip(*map(to_hashable_values, table.columns))


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
