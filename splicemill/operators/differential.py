"""Test junctions for differential expression in each tissue versus all other tissues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.functions.lists import fill_missing_indices
from splicemill.functions.student import with_p_values
from splicemill.operators.samples import (
    filter_listed_samples,
    aggregate_positive_counts,
    with_reads_per_million,
)
from splicemill.plans.sizing import (
    broadcast_if_small,
    materialize_lookup,
    index_distinct_values,
)
from splicemill.schemas import JUNCTION_COLUMNS
from splicemill.storage.parquet import materialize, materialize_with_metrics

MIN_SAMPLES_WITH_READS = 10
MIN_GROUP_SAMPLES = 3

# Buckets span about 1% near 1 and widen on a log scale towards 0, where p-values are sparse.
# P-values that are 1 or null need no ranking and go into a separate bucket that sorts last.
_P_VALUE_BUCKET = (
    "IF(p_value < 1, floor(-100 * log1p(-ln(greatest(p_value, 1e-300)))), 0)"
)
TESTS_PER_TASK = 1_000_000
_JUNCTION_WINDOW = f"OVER (PARTITION BY {', '.join(JUNCTION_COLUMNS)})"


def compute_differential_junctions(
    junctions: DataFrame, tissues: DataFrame
) -> DataFrame:
    """Run Welch's t-test on log2(1 + reads per million) for each common junction and tissue.

    Samples without reads count as 0, but the zeros are never materialized: each tissue's mean and
    sum of squared deviations are adjusted using its sample count. The statistics are null if both
    groups have zero variance.
    """
    counts = filter_listed_samples(
        with_reads_per_million(aggregate_positive_counts(junctions)), tissues
    )
    t_statistics = (
        _with_other_tissue_moments(_compute_tissue_moments(counts))
        .filter(f"least(size, size_outside) >= {MIN_GROUP_SAMPLES}")
        .selectExpr(
            "*",
            "scatter / (size - 1) / size AS noise_inside",
            "scatter_outside / (size_outside - 1) / size_outside AS noise_outside",
            "try_divide(mean - mean_outside, sqrt(noise_inside + noise_outside)) AS t_value",
        )
    )
    degrees_of_freedom = """try_divide(
        pow(noise_inside + noise_outside, 2),
        pow(noise_inside, 2) / (size - 1) + pow(noise_outside, 2) / (size_outside - 1))"""
    tests = with_p_values(t_statistics, "t_value", degrees_of_freedom).selectExpr(
        *JUNCTION_COLUMNS,
        "tissue",
        "mean AS mean_inside",
        "mean_outside",
        "t_value",
        "p_value",
    )
    return with_q_values(tests, "tissue")


def with_q_values(tests: DataFrame, family_column: str) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` for each non-null ``p_value`` within its test family.

    A q-value is the minimum adjusted value over all p-values at least as large. The tests are
    materialized once and bucketed by p-value. Bucket sizes and bounds determine which buckets can
    lower the minimum from later buckets. Only those are shuffled and sorted, each independently,
    so no task has to hold an entire family.
    """
    bucket_key = [family_column, "block"]
    bucketed = materialize(tests).selectExpr("*", f"{_P_VALUE_BUCKET} AS block")
    later_buckets_window = (
        f"OVER (PARTITION BY {family_column} ORDER BY block DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    upper_bound = f"least(min(highest * n_tests / nullif(last_rank, 0)) {later_buckets_window}, 1)"
    bucket_stats, metrics = materialize_with_metrics(
        bucketed.groupBy(*bucket_key)
        .agg(
            F.expr("count(p_value) AS size"),
            F.expr("min(p_value) AS lowest"),
            F.expr("max(p_value) AS highest"),
        )
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {family_column} ORDER BY block) AS last_rank",
            f"sum(size) OVER (PARTITION BY {family_column}) AS n_tests",
        )
        .selectExpr(
            "*",
            f"(lowest * n_tests / nullif(last_rank, 0) < {upper_bound}) IS TRUE AS is_ranked",
        ),
        n_ranked="ifnull(sum(IF(is_ranked, size, 0)), 0)",
    )
    parallelism = tests.sparkSession.sparkContext.defaultParallelism
    buckets_to_rank = bucket_stats.filter("is_ranked").select(
        *bucket_key, "last_rank", "n_tests"
    )
    descending_window = (
        f"OVER (PARTITION BY {family_column}, block ORDER BY p_value DESC)"
    )
    adjusted = (
        bucketed.join(broadcast_if_small(buckets_to_rank), bucket_key)
        .repartition(
            max(parallelism, metrics["n_ranked"] // TESTS_PER_TASK), *bucket_key
        )
        .selectExpr(
            "*",
            f"p_value * n_tests / (last_rank + 1 - rank() {descending_window}) AS adjusted",
        )
    )
    later_minima = materialize(
        adjusted.groupBy(*bucket_key)
        .agg(F.expr("min(adjusted) AS own"))
        .join(bucket_stats, bucket_key, "right")
        .selectExpr(
            *bucket_key,
            "is_ranked",
            f"least(min(own) {later_buckets_window}, 1) AS later",
        )
    )
    ranked = adjusted.join(broadcast_if_small(later_minima), bucket_key).selectExpr(
        *tests.columns, f"least(min(adjusted) {descending_window}, later) AS q_value"
    )
    unranked = bucketed.join(
        broadcast_if_small(later_minima.filter("NOT is_ranked")), bucket_key
    )
    return ranked.union(
        unranked.selectExpr(*tests.columns, "IF(p_value < 1, later, p_value)")
    )


def _compute_tissue_moments(counts: DataFrame) -> DataFrame:
    """Return each tissue's ``size``, ``mean`` and ``scatter`` for each common junction.

    ``size`` is the sample count and ``scatter`` is the sum of squared deviations.
    """
    tissue_sizes, n_tissues = index_distinct_values(
        counts, "tissue", size="count(DISTINCT sample_id)"
    )
    tissue_sizes = materialize_lookup(tissue_sizes)
    # Use max() when all values are equal, since avg() can introduce floating-point error.
    summary_struct = """struct(place, count(*) AS n, var_pop(level) AS variance,
                        IF(var_pop(level) = 0, max(level), avg(level)) AS level)"""
    dense_array = fill_missing_indices(
        "seen", n_tissues, n="0L", variance="0D", level="0D"
    )
    return (
        counts.join(tissue_sizes, "tissue")
        .selectExpr(*JUNCTION_COLUMNS, "place", "log2(1 + per_million) AS level")
        .groupBy(*JUNCTION_COLUMNS, "place")
        .agg(F.expr(f"{summary_struct} AS seen"))
        .groupBy(*JUNCTION_COLUMNS)
        .agg(F.expr("sum(seen.n) AS n_seen"), F.expr("collect_list(seen) AS seen"))
        .filter(f"n_seen >= {MIN_SAMPLES_WITH_READS}")
        .selectExpr(*JUNCTION_COLUMNS, f"inline({dense_array})")
        .join(tissue_sizes, "place")
        .selectExpr(
            *JUNCTION_COLUMNS,
            "tissue",
            "size",
            "level * (n / size) AS mean",
            "n * (variance + pow(level, 2) * (size - n) / size) AS scatter",
        )
    )


def _with_other_tissue_moments(moments: DataFrame) -> DataFrame:
    """Add leave-one-out moments by subtracting each tissue from its junction's pooled totals.

    Means are centred on their median, so the deviations sum to exactly 0 when all other tissues
    have the same mean.
    """

    def leave_one_out_sum(expr: str) -> str:
        return f"(sum({expr}) {_JUNCTION_WINDOW} - {expr})"

    median = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY mean) {_JUNCTION_WINDOW}"
    pooled = (
        moments.selectExpr("*", f"{median} AS centre")
        .selectExpr("*", "mean - centre AS gap")
        .selectExpr(
            "*",
            f"{leave_one_out_sum('1')} AS n_others",
            f"{leave_one_out_sum('size')} AS size_outside",
            f"{leave_one_out_sum('scatter')} AS within",
            f"{leave_one_out_sum('size * gap')} AS gaps",
            f"{leave_one_out_sum('size * gap * gap')} AS squares",
        )
    )
    between_sum_of_squares = (
        "IF(n_others > 1, greatest(squares - gaps * gaps / size_outside, 0), 0)"
    )
    return pooled.selectExpr(
        *moments.columns,
        "size_outside",
        "centre + try_divide(gaps, size_outside) AS mean_outside",
        f"within + {between_sum_of_squares} AS scatter_outside",
    )
