"""Salted joins for skewed keys.

Rows are distributed by a salt, and the other side is replicated only to the salts each key uses. A
key with one row therefore needs one copy, and hot keys are split without a skew detection pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splicemill.plans.sizing import is_small
from splicemill.plans.windows import NUM_SALTS


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a table with few rows per key. ``rows`` is read twice, so materialize it first."""
    salted = rows.withColumn("_salt", _salt_column(salt_by))
    salts_per_key = salted.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"))
    return _join_replicated(salted, table.join(salts_per_key, keys), keys, how)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialized table if its files are small; otherwise use a salted join."""
    if is_small(table):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, salt_by, how)


def join_totals(
    rows: DataFrame, keys: list[str], salt_by: list[str], **totals: str
) -> DataFrame:
    """Join per-group SQL aggregates back onto every row. Rows with a null key are dropped."""
    salted = rows.withColumn("_salt", _salt_column(salt_by))
    group_totals = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"),
        *(F.expr(sql).alias(name) for name, sql in totals.items()),
    )
    return _join_replicated(salted, group_totals, keys, "inner")


def _salt_column(salt_by: list[str]) -> Column:
    return F.expr(f"int(pmod(xxhash64({', '.join(salt_by)}), {NUM_SALTS}))")


def _join_replicated(
    salted: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    replicated = table.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
