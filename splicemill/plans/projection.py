"""Projections that Catalyst must not duplicate."""

from pyspark.sql import DataFrame


def with_pushdown_barrier(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, such as regex matches, so that downstream filters reuse their values.

    Catalyst pushes a filter through a plain projection by inlining the expression at every
    reference. It cannot push the filter through a generator, so the columns are added with one.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")
