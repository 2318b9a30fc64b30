"""Skew-resistant window functions that avoid sending an entire group to one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.plans.sizing import (
    has_hot_group,
    is_small,
    detect_hot_groups,
    partition_by,
)
from splicemill.storage.parquet import materialize

POSITION_BLOCK_BITS = 18
NUM_SALTS = 1024

# SQL templates that merge two partial results, for each supported aggregate function.
_MERGE_TEMPLATES = {
    "sum": "ifnull({}, 0) + {}",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def position_block_expr(position: str) -> str:
    """Return a SQL expression that buckets a sequence position into a fixed-width block."""
    return f"shiftright({position}, {POSITION_BLOCK_BITS})"


def top_per_group(
    rows: DataFrame, keys: list[str], order_by: str, limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows by SQL ``order_by``, ranked from 1 in ``place``.

    Spark also applies the limit before the shuffle, so each task emits few rows for a hot group.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{rank_expr} AS place").filter(f"place <= {limit}")


def first_per_group(rows: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Return each group's first row by SQL ``order_by``."""
    return top_per_group(rows, keys, order_by, 1).drop("place")


def with_running_aggregates(
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    block_expr: str,
    *,
    large_groups: bool = False,
    before: dict[str, str] | None = None,
    after: dict[str, str] | None = None,
    overall: dict[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over the rows strictly before or after each row, or over its whole group.

    ``before``, ``after`` and ``overall`` map output columns to SQL ``sum``, ``min`` or ``max``
    expressions; an empty sum is 0. If no group is hot, ordinary window functions are used.
    Otherwise groups are split into blocks by ``block_expr``, which must be non-decreasing in
    ``order_by`` order. ``large_groups`` forces the split without checking for skew, for
    low-cardinality keys such as sequence or tissue. Keys must not be null.
    """
    frames = {"before": before or {}, "after": after or {}, "overall": overall or {}}
    agg_specs = [
        (name, agg, frame)
        for frame, aggs in frames.items()
        for name, agg in aggs.items()
    ]
    if large_groups or has_hot_group(rows, keys):
        return _with_blockwise_aggregates(
            materialize(rows), keys, order_by, block_expr, agg_specs
        )
    if has_hot_group(rows, keys) is None and not is_small(rows):
        rows = detect_hot_groups(materialize(rows), keys)
        if has_hot_group(rows, keys):
            return _with_blockwise_aggregates(
                rows, keys, order_by, block_expr, agg_specs
            )
    return rows.selectExpr(
        "*",
        *(
            f"{_window_expr(agg, keys, order_by, frame)} AS {name}"
            for name, agg, frame in agg_specs
        ),
    )


def with_group_totals(
    rows: DataFrame, keys: list[str], salt_by: list[str], **totals: str
) -> DataFrame:
    """Add group-level sums, minima or maxima to every row, salting the keys if a group is hot."""
    salt_expr = f"pmod(xxhash64({', '.join(salt_by)}), {NUM_SALTS})"
    return with_running_aggregates(rows, keys, [], salt_expr, overall=totals)


def _with_blockwise_aggregates(
    materialized_df: DataFrame,
    keys: list[str],
    order_by: list[str],
    block_expr: str,
    agg_specs: list[tuple],
) -> DataFrame:
    """Aggregate within each block, then merge in partial results from the group's other blocks."""
    block_keys = [*keys, "_block"]
    blocked_df = materialized_df.selectExpr("*", f"{block_expr} AS _block")
    partials_df = blocked_df.groupBy(*block_keys).agg(
        *(F.expr(f"{agg} AS _{name}") for name, agg, _ in agg_specs)
    )
    carry_exprs, result_exprs = [], []
    for name, agg, frame in agg_specs:
        agg_func = agg.partition("(")[0]
        carry_expr = _window_expr(f"{agg_func}(_{name})", keys, ["_block"], frame)
        carry_exprs.append(f"{carry_expr} AS _{name}")
        merged_expr = _MERGE_TEMPLATES[agg_func].format(
            _window_expr(agg, block_keys, order_by, frame), f"_{name}"
        )
        result_exprs.append(
            f"_{name} AS {name}" if frame == "overall" else f"{merged_expr} AS {name}"
        )
    # A sort-merge join shuffles by block. Broadcasting the input rows instead would leave the
    # result partitioned by group.
    carry_df = partials_df.selectExpr(*block_keys, *carry_exprs).hint("merge")
    joined_df = partition_by(blocked_df, block_keys).join(carry_df, block_keys)
    return joined_df.selectExpr(*materialized_df.columns, *result_exprs)


def _window_expr(agg: str, keys: list[str], order_by: list[str], frame: str) -> str:
    window_spec = f"PARTITION BY {', '.join(keys)}" if keys else ""
    if frame != "overall":
        # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so reverse the sort instead.
        direction = " DESC" if frame == "after" else ""
        window_spec += (
            f" ORDER BY {', '.join(column + direction for column in order_by)}"
        )
        window_spec += " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    result_expr = f"{agg} OVER ({window_spec})"
    return f"ifnull({result_expr}, 0)" if agg.startswith("sum(") else result_expr
