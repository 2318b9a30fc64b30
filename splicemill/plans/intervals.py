"""Containment and overlap of genomic intervals, using binned equi-joins and running aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.plans.windows import position_block_expr, with_running_aggregates
from splicemill.storage.parquet import materialize, materialize_with_metrics

# Bin widths as powers of two. Each interval uses the smallest width that yields at most about
# 2**MAX_BINS_BITS bins, which bounds the join fan-out of very long intervals.
BIN_BITS = (14, 24, 34, 44, 54)
MAX_BINS_BITS = 10

# Cell width grows by a factor of 2**CELL_STEP_BITS per level.
CELL_STEP_BITS = 6


def join_contained(
    inner: DataFrame,
    inner_bounds: tuple[str, str],
    outer: DataFrame,
    outer_bounds: tuple[str, str],
    keys: list[str],
) -> DataFrame:
    """Join each inner interval to every outer interval with equal ``keys`` that fully contains it.

    Outer intervals are exploded into all bins they overlap. Inner intervals join on the bin of their
    start, once per bin width. Apart from the keys, the two sides must not share column names.
    """
    (inner_start, inner_end), (outer_start, outer_end) = inner_bounds, outer_bounds
    bin_width_cases = " ".join(
        f"WHEN shiftright({outer_end} - {outer_start}, {bits}) < {2**MAX_BINS_BITS} THEN {bits}"
        for bits in BIN_BITS
    )
    overlapping_bins = (
        f"sequence(shiftright({outer_start}, _bits), shiftright({outer_end}, _bits))"
    )
    binned_outer = outer.selectExpr(
        "*", f"CASE {bin_width_cases} END AS _bits"
    ).selectExpr("*", f"explode({overlapping_bins}) AS _bin")
    return (
        _explode_bin_widths(inner, BIN_BITS)
        .selectExpr("*", f"shiftright({inner_start}, _bits) AS _bin")
        .join(binned_outer, [*keys, "_bits", "_bin"])
        .filter(f"{outer_start} <= {inner_start} AND {inner_end} <= {outer_end}")
        .drop("_bits", "_bin")
    )


def join_overlapping(
    left: DataFrame,
    left_bounds: tuple[str, str],
    right: DataFrame,
    right_bounds: tuple[str, str],
    keys: list[str],
) -> DataFrame:
    """Join intervals with equal ``keys`` that share at least one position, returning each pair once.

    Two intervals overlap when one contains the other's start. Both sides are read twice, so
    materialize them first. Apart from the keys, they must not share column names.
    """
    left_start = left_bounds[0]
    right_start = right_bounds[0]
    left_starts_in_right = join_contained(
        left, (left_start, left_start), right, right_bounds, keys
    )
    right_starts_in_left = join_contained(
        right, (right_start, right_start), left, left_bounds, keys
    )
    return left_starts_in_right.unionByName(
        right_starts_in_left.filter(f"{right_start} > {left_start}")
    )


def min_over_containing_intervals(
    inner: DataFrame, outer: DataFrame, value_col: str
) -> DataFrame:
    """Return each inner interval with the minimum ``value_col`` of the outer intervals containing it.

    Both sides have ``seqname``, ``start_pos`` and ``end_pos``. Unmatched inner intervals are dropped.
    Interval pairs are never generated, however many outer intervals overlap. Instead, each outer
    interval is tiled from its start with a few aligned cells of increasing width. An inner interval
    that starts in one of these cells already satisfies the start condition, so only the ends need
    comparing, which reduces to a running minimum per cell.
    """
    outer, metrics = materialize_with_metrics(
        outer, longest="ifnull(max(end_pos - start_pos), 0)"
    )
    cell_bits = range(0, max(metrics["longest"].bit_length(), 1), CELL_STEP_BITS)
    first_cell = "shiftright(start_pos - 1, _bits) + 1"
    level_last_cell = f"shiftright(start_pos - 1, _bits) | {2**CELL_STEP_BITS - 1}"
    last_cell = f"least(shiftright(end_pos, _bits), IF(_bits < {cell_bits[-1]}, {level_last_cell}, NULL))"

    cell_keys = ["seqname", "_bits", "_cell"]
    tiles = materialize(
        _explode_bin_widths(outer, cell_bits)
        .filter(f"{first_cell} <= {last_cell}")
        .selectExpr("*", f"explode(sequence({first_cell}, {last_cell})) AS _cell")
        .selectExpr(*cell_keys, "end_pos", value_col, "true AS _is_outer")
    )
    probes = (
        _explode_bin_widths(inner, cell_bits)
        .selectExpr("*", "shiftright(start_pos, _bits) AS _cell", "false AS _is_outer")
        .join(tiles.select(*cell_keys).distinct(), cell_keys, "left_semi")
    )
    with_running_min = with_running_aggregates(
        probes.unionByName(tiles, allowMissingColumns=True),
        cell_keys,
        ["end_pos", "_is_outer"],
        position_block_expr("end_pos"),
        after={"_least": f"min({value_col})"},
    )
    return (
        with_running_min.filter("NOT _is_outer AND _least IS NOT NULL")
        .groupBy(*inner.columns)
        .agg(F.min("_least").alias(value_col))
    )


def _explode_bin_widths(df: DataFrame, bits: tuple[int, ...] | range) -> DataFrame:
    return df.selectExpr("*", f"explode(array({', '.join(map(str, bits))})) AS _bits")
