"""Cohort statistics from sketches whose size is independent of the number of junctions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.operators.samples import filter_listed_samples
from splicemill.plans.matrices import compute_sample_dot_products
from splicemill.schemas import JUNCTION_COLUMNS
from splicemill.storage.parquet import materialize

# 2**14 registers give a standard error of 0.8% in about 8 KB.
HLL_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A junction is a heavy hitter if it has at least 1 / HEAVY_HITTER_DIVISOR of its tissue's reads.
HEAVY_HITTER_DIVISOR = 1000
HEAVY_HITTER_COUNTERS = 2**14
# The standard error of a Jaccard estimate is at most 0.5 / sqrt(MINHASH_BINS).
MINHASH_BINS = 2048

_JUNCTION_HASH = f"xxhash64({', '.join(JUNCTION_COLUMNS)})"


def build_junction_sketches(junctions: DataFrame, tissues: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per listed sample, over its junctions with at least one read."""
    sketches = (
        junctions.filter("unique_reads >= 1")
        .groupBy("sample_id")
        .agg(F.expr(f"hll_sketch_agg({_JUNCTION_HASH}, {HLL_BITS}) AS sketch"))
    )
    return filter_listed_samples(sketches, tissues).select(
        "sample_id", "tissue", "sketch"
    )


def estimate_distinct_junctions(sketches: DataFrame) -> DataFrame:
    """Merge sample sketches to estimate distinct junctions per sample, per tissue and overall."""
    groups_expr = "stack(3, 'sample', sample_id, 'tissue', tissue, 'cohort', 'all')"
    return (
        sketches.selectExpr("sketch", f"{groups_expr} AS (group_kind, group_name)")
        .groupBy("group_kind", "group_name")
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_junctions"),
        )
    )


def estimate_read_quantiles(junctions: DataFrame) -> DataFrame:
    """Estimate percentiles of each sample's read counts, split by annotation status."""
    percents = f"array({', '.join(map(str, PERCENTILES))})"
    fractions = f"array({', '.join(f'{percent / 100}D' for percent in PERCENTILES)})"
    return (
        junctions.groupBy("sample_id", F.expr("annotated <=> 1 AS is_annotated"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                f"percentile_approx(unique_reads, {fractions}, {QUANTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            "*", f"inline(arrays_zip({percents}, found)) AS (pct, unique_reads)"
        )
        .select("sample_id", "is_annotated", "pct", "n_rows", "unique_reads")
    )


def find_heavy_hitter_junctions(junctions: DataFrame, tissues: DataFrame) -> DataFrame:
    """Find junctions with at least 0.1% of a tissue's reads, without aggregating every junction.

    The first pass sums reads into a fixed number of hash buckets per tissue. A bucket can only
    overestimate a junction's reads, so the second pass aggregates only junctions in heavy buckets.
    """
    bucketed = filter_listed_samples(
        junctions.filter("unique_reads >= 1"), tissues
    ).selectExpr("*", f"pmod({_JUNCTION_HASH}, {HEAVY_HITTER_COUNTERS}) AS counter")
    is_heavy = f"estimated_reads > (tissue_reads - 1) div {HEAVY_HITTER_DIVISOR}"
    reads_sum = F.expr("sum(unique_reads) AS estimated_reads")
    heavy_buckets = materialize(
        bucketed.groupBy("tissue", "counter")
        .agg(reads_sum)
        .selectExpr(
            "*", "sum(estimated_reads) OVER (PARTITION BY tissue) AS tissue_reads"
        )
        .filter(is_heavy)
        .drop("estimated_reads")
    )
    return (
        bucketed.join(heavy_buckets, ["tissue", "counter"])
        .groupBy("tissue", *JUNCTION_COLUMNS)
        .agg(reads_sum, F.expr("max(tissue_reads) AS tissue_reads"))
        .filter(is_heavy)
    )


def estimate_sample_overlap(junctions: DataFrame) -> DataFrame:
    """Estimate the pairwise Jaccard index of the samples' junction sets with MinHash.

    A sample's signature is its minimum junction hash per bin (one-permutation hashing, Li et al.,
    2012). The estimate is the fraction of matching minima among bins non-empty in either sample.
    """
    signatures = (
        junctions.filter("unique_reads >= 1")
        .selectExpr("sample_id", f"{_JUNCTION_HASH} AS hash")
        .groupBy("sample_id", F.expr(f"pmod(hash, {MINHASH_BINS}) AS bin"))
        .agg(F.expr("min(hash) AS minimum"))
    )
    cells = materialize(signatures).selectExpr(
        "sample_id",
        "stack(2, concat('minimum ', minimum), 1D, 0D, concat('bin ', bin), 0D, 1D) "
        "AS (feature, agreeing, filled)",
    )
    sample_bin_count = "max(IF(sample_a = sample_b, filled, 0))"
    return (
        compute_sample_dot_products(cells, ["agreeing", "filled"])
        .selectExpr(
            "*",
            *(
                f"{sample_bin_count} OVER (PARTITION BY sample_{side}) AS bins_{side}"
                for side in "ab"
            ),
        )
        .filter("sample_a < sample_b")
        .selectExpr(
            "sample_a", "sample_b", "agreeing / (bins_a + bins_b - filled) AS jaccard"
        )
    )
