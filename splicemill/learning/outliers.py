"""Detect samples whose junction usage is far above or below the value expected from the cohort.

A junction's usage is its fraction of all reads at its two splice sites, so a change in gene
expression alone is not an outlier. Expected usage is the tissue median plus the part of the
sample's deviation that is explained by genome-wide latent factors, such as batch effects.
"""

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.functions.student import with_p_values
from splicemill.functions.text import strip_chr_prefix
from splicemill.operators.differential import with_q_values
from splicemill.operators.samples import aggregate_positive_counts, with_tissue
from splicemill.plans.axes import compress_features, leading_axes
from splicemill.plans.bucketing import materialize_bucketed
from splicemill.plans.packing import (
    to_list_array,
    to_dense_matrix,
    pack,
    get_matrix_indices,
    collect_sample_ids,
    slice_batches,
    explode_packed,
)
from splicemill.plans.salting import join_lookup
from splicemill.plans.scanning import materialize_with_small_splits
from splicemill.plans.sizing import index_distinct_values, estimate_task_count
from splicemill.plans.tasks import map_batches
from splicemill.schemas import JUNCTION_COLUMNS, JUNCTION_KEY_FIELDS
from splicemill.storage.parquet import materialize, materialize_result

log = logging.getLogger(__name__)

# A junction is testable if at least MIN_SAMPLES samples reach MIN_SITE_READS at its splice sites.
MIN_SAMPLES = 10
MIN_SITE_READS = 10
MIN_TISSUE_SAMPLES = 3
NUM_LATENT_FACTORS = 5
# Deviations are clipped to this bound when fitting factors, so outliers do not become factors.
FACTOR_CLIP = 0.3
# Leverage is capped because a sample that dominates a factor cannot be predicted from the others.
MAX_LEVERAGE = 0.75

FALSE_DISCOVERY_RATE = 0.05
MIN_USAGE_SHIFT = 0.1
# A sample is abnormal if its outlier count exceeds the expected count by this many Poisson SDs.
ABNORMAL_SAMPLE_THRESHOLD = 4

# Scale factor from median absolute deviation to standard deviation for normally distributed data.
_MAD_TO_SD = 1.4826
# NumPy and Spark round arcsine differently, so angles within this tolerance are treated as equal.
_ANGLE_TOLERANCE = 1e-14
_USAGE_SCHEMA = f"{JUNCTION_KEY_FIELDS}, sample_id array<string>, unique_reads array<bigint>, site_reads array<bigint>"


def run_usage_tests(
    junctions_df: DataFrame, tissues_df: DataFrame, n_factors: int = NUM_LATENT_FACTORS
) -> DataFrame:
    """Test each sample's usage of every junction whose splice sites are covered by enough samples.

    The junction itself may be private to one sample. ``is_outlier`` requires both significance
    within the sample and a minimum shift in usage. ``n_factors`` latent factors are regressed out
    regardless of cohort size; pass 0 to disable the correction.
    """
    deviations_df = materialize_result(
        junctions_df.sparkSession,
        lambda: _compute_tissue_deviations(
            *_compute_site_coverage(junctions_df), tissues_df
        ),
    )
    z_score_expr = (
        f"deviation / sqrt(pow({_MAD_TO_SD} * spread, 2) + 1 / (4 * site_reads + 2))"
    )
    residuals_df = _remove_latent_factors(deviations_df, n_factors)
    p_values_df = with_p_values(residuals_df, z_score_expr, "n_covered - 1").drop(
        "n_covered"
    )
    angle_expr = "asin(sqrt(unique_reads / site_reads)) - deviation"
    expected_angle_expr = (
        f"IF({angle_expr} < {_ANGLE_TOLERANCE}, 0, least({angle_expr}, pi() / 2))"
    )
    # Ranking for q-values materializes its input, so derived columns are added afterwards.
    results_df = with_tissue(
        with_q_values(p_values_df, "sample_id"), tissues_df
    ).selectExpr(
        "sample_id",
        "tissue",
        *JUNCTION_COLUMNS,
        "unique_reads",
        "site_reads",
        "unique_reads / site_reads AS usage",
        f"pow(sin({expected_angle_expr}), 2) AS expected_usage",
        f"{z_score_expr} AS z_score",
        "p_value",
        "q_value",
    )
    return results_df.selectExpr(
        "*",
        f"q_value <= {FALSE_DISCOVERY_RATE} AND abs(usage - expected_usage) >= {MIN_USAGE_SHIFT} "
        "AS is_outlier",
    )


def screen_patients(cohort_df: DataFrame) -> DataFrame:
    """Return the junction usage outliers in a merged cohort that has a ``tissue`` column.

    Naming conventions differ between laboratories, so tissues are lowercased and each sequence name
    is normalized to its most frequent spelling, with or without ``chr``. Samples with no testable
    junctions are counted in a warning, since they would otherwise appear normal.
    """
    normalized_df = cohort_df.selectExpr("*", f"{strip_chr_prefix('seqname')} AS bare")
    seqname_lookup_df = materialize(
        normalized_df.groupBy("bare").agg(F.mode("seqname", True).alias("seqname"))
    )
    tissues_df = cohort_df.groupBy("sample_id").agg(
        F.mode(F.lower("tissue"), True).alias("tissue")
    )
    junctions_df = join_lookup(
        normalized_df.drop("seqname", "tissue"),
        seqname_lookup_df,
        ["bare"],
        ["start_pos"],
    )
    tissues_df = materialize(tissues_df)
    results_df = run_usage_tests(junctions_df, tissues_df)
    untested_df = tissues_df.select("sample_id").subtract(
        results_df.select("sample_id").distinct()
    )
    n_untested, first_sample_id = untested_df.agg(
        F.count("*"), F.min("sample_id")
    ).first()
    if n_untested:
        log.warning(
            "%d samples share too few splice sites to be tested, first %s",
            n_untested,
            first_sample_id,
        )
    return results_df.filter("is_outlier").drop("is_outlier")


def flag_outlier_samples(
    results_df: DataFrame, all_samples_df: DataFrame | None = None
) -> DataFrame:
    """Return each sample's outlier count and top outlier, and flag abnormally high counts.

    A ``(sample_id, tissue)`` pair in ``all_samples_df`` with no tests gets a null ``is_abnormal``.
    """
    if all_samples_df is not None:
        results_df = results_df.unionByName(all_samples_df, allowMissingColumns=True)
    top_outlier_columns = [*JUNCTION_COLUMNS, "usage", "expected_usage", "q_value"]
    ranking_expr = f"struct(abs(z_score), {', '.join(top_outlier_columns)})"
    sample_stats_df = materialize(
        results_df.groupBy("sample_id", "tissue").agg(
            F.expr("count(seqname) AS n_tested"),
            F.expr("count_if(is_outlier) AS n_outliers"),
            F.expr(f"max({ranking_expr}) FILTER (WHERE is_outlier) AS top"),
        )
    )
    median_outlier_rate = sample_stats_df.selectExpr(
        "median(try_divide(n_outliers, n_tested))"
    ).scalar()
    threshold_expr = (
        f"expected_outliers + {ABNORMAL_SAMPLE_THRESHOLD} * sqrt(expected_outliers + 1)"
    )
    return sample_stats_df.withColumn(
        "expected_outliers", F.col("n_tested") * median_outlier_rate
    ).selectExpr(
        "* EXCEPT (top)",
        f"IF(n_tested > 0, n_outliers > {threshold_expr}, NULL) AS is_abnormal",
        *(f"top.{name} AS top_{name}" for name in top_outlier_columns),
    )


def compute_junction_usage(junctions_df: DataFrame) -> DataFrame:
    """Return each sample's read count per junction and the total at that junction's splice sites.

    A sample that covers the sites only through other junctions is included with 0 reads. A rare
    junction is dropped only if no sample uses it enough to be an outlier.
    """
    coverage_df, sample_ids = _compute_site_coverage(junctions_df)

    def compute_usage(batches):
        for batch in slice_batches(batches, sample_ids):
            reads, site_reads = _build_usage_matrices(batch, sample_ids)
            yield _pack_selected_cells(
                batch, sample_ids, site_reads >= MIN_SITE_READS, reads, site_reads
            )

    usage_df = explode_packed(map_batches(coverage_df, compute_usage, _USAGE_SCHEMA))
    return usage_df.select("sample_id", *JUNCTION_COLUMNS, "unique_reads", "site_reads")


def _compute_site_coverage(junctions_df: DataFrame) -> tuple[DataFrame, pa.Array]:
    """Return packed read counts for each candidate junction and both of its splice sites.

    Samples are encoded as indices into the returned array of sample IDs.
    """
    sample_index_df, _ = index_distinct_values(junctions_df, "sample_id")
    encoded_df = join_lookup(
        junctions_df, sample_index_df, ["sample_id"], JUNCTION_COLUMNS
    ).selectExpr("place AS sample_id", *JUNCTION_COLUMNS, "unique_reads")
    counts_df = materialize(
        materialize_with_small_splits(
            pack(aggregate_positive_counts(encoded_df), JUNCTION_COLUMNS)
        )
    )
    n_partitions = estimate_task_count(junctions_df)

    def join_site_totals(df: DataFrame, side: str) -> DataFrame:
        join_keys = ["seqname", f"{side}_pos"]
        totals_df = (
            explode_packed(counts_df.repartition(n_partitions, *join_keys))
            .groupBy(*join_keys, F.col("sample_id").alias(f"{side}_ids"))
            .agg(F.expr(f"sum(unique_reads) AS {side}_reads"))
        )
        # Force a sort-merge join: counts compress so well that Spark would try to broadcast them.
        return df.repartition(n_partitions, *join_keys).join(
            pack(totals_df, join_keys).hint("merge"), join_keys
        )

    def build_candidate_filter(site_reads_expr: str, min_reads: int) -> str:
        is_used_expr = f"{site_reads_expr} >= {min_reads} AND own >= {MIN_USAGE_SHIFT} * ({site_reads_expr})"
        usage_flags_expr = (
            f"zip_with(sample_id, unique_reads, (id, own) -> {is_used_expr})"
        )
        return f"IF(size(sample_id) >= {MIN_SAMPLES}, true, array_contains({usage_flags_expr}, true))"

    reads_at_site = "element_at({0}_reads, int(array_position({0}_ids, id)))".format
    # Filter before the second shuffle: usage that is too low at one site is too low across both.
    start_coverage_df = join_site_totals(counts_df, "start").filter(
        build_candidate_filter(reads_at_site("start"), 0)
    )
    coverage_df = join_site_totals(start_coverage_df, "end")
    site_reads_expr = f"{reads_at_site('start')} + {reads_at_site('end')} - own"
    sample_ids = (
        sample_index_df.toArrow().sort_by("place")["sample_id"].combine_chunks()
    )
    return (
        coverage_df.filter(build_candidate_filter(site_reads_expr, MIN_SITE_READS)),
        sample_ids,
    )


def _build_usage_matrices(
    batch: pa.RecordBatch, sample_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    sample_indices = pa.array(np.arange(len(sample_ids), dtype=np.int32))
    reads = to_dense_matrix(batch["sample_id"], batch["unique_reads"], sample_indices)
    start_reads = to_dense_matrix(
        batch["start_ids"], batch["start_reads"], sample_indices
    )
    end_reads = to_dense_matrix(batch["end_ids"], batch["end_reads"], sample_indices)
    # Both site totals include the junction's own reads; subtract them to avoid double counting.
    return reads, start_reads + end_reads - reads


def _pack_selected_cells(
    batch: pa.RecordBatch, sample_ids: pa.Array, mask: np.ndarray, *matrices: np.ndarray
) -> list[pa.Array]:
    """Pack the sample IDs and values selected by ``mask``, dropping junctions that have none."""
    lengths = mask.sum(axis=1)
    flat_columns = [
        sample_ids.take(mask.nonzero()[1]),
        *(matrix[mask] for matrix in matrices),
    ]
    key_columns = batch.select(JUNCTION_COLUMNS).filter(lengths > 0).columns
    return key_columns + [
        to_list_array(column, lengths[lengths > 0]) for column in flat_columns
    ]


def _row_medians(values: np.ndarray, min_count: int = 1) -> np.ndarray:
    """Return row medians as a column vector, ignoring NaNs; NaN if under ``min_count`` values."""
    counts = (~np.isnan(values)).sum(axis=1, keepdims=True)
    middle_values = np.take_along_axis(
        np.sort(values), np.hstack([(counts - 1) // 2, counts // 2]), 1
    )
    return np.where(
        counts >= min_count, middle_values.mean(axis=1, keepdims=True), np.nan
    )


def _compute_tissue_deviations(
    coverage_df: DataFrame, sample_ids: pa.Array, tissues_df: DataFrame
) -> DataFrame:
    """Return packed deviations of arcsine-square-root-transformed usage from the tissue median.

    The transform makes sampling variance depend only on read depth. For a sample that is unlisted
    or whose tissue has too few samples, the deviation is its distance outside the range of tissue
    medians. Junctions with no competing junction carry no signal and are dropped.
    """
    samples_by_tissue_df = (
        tissues_df.dropna(subset="tissue")
        .groupBy("tissue")
        .agg(F.collect_set("sample_id"))
    )
    tissue_groups = [
        pc.index_in(ids.values, sample_ids).drop_null()
        for ids in samples_by_tissue_df.toArrow()[1]
    ]
    tissue_groups = [
        indices.to_numpy()
        for indices in tissue_groups
        if len(indices) >= MIN_TISSUE_SAMPLES
    ]

    def compute_deviations(batches):
        for batch in slice_batches(batches, sample_ids):
            reads, site_reads = _build_usage_matrices(batch, sample_ids)
            is_testable = site_reads >= MIN_SITE_READS
            has_competing_junction = (is_testable & (reads < site_reads)).any(
                axis=1, keepdims=True
            )
            is_testable &= has_competing_junction & (
                is_testable.sum(axis=1, keepdims=True) >= MIN_SAMPLES
            )
            angles = np.arcsin(
                np.sqrt(reads / np.where(is_testable, site_reads, np.nan))
            )
            tissue_medians = np.full(angles.shape, np.nan)
            min_median = max_median = _row_medians(angles)
            for indices in tissue_groups:
                tissue_medians[:, indices] = median = _row_medians(
                    angles[:, indices], MIN_TISSUE_SAMPLES
                )
                min_median = np.fmin(min_median, median)
                max_median = np.fmax(max_median, median)
            expected = np.where(
                np.isnan(tissue_medians),
                angles.clip(min_median, max_median),
                tissue_medians,
            )
            yield _pack_selected_cells(
                batch, sample_ids, is_testable, reads, site_reads, angles - expected
            )

    deviations_df = map_batches(
        coverage_df, compute_deviations, f"{_USAGE_SCHEMA}, deviation array<double>"
    )
    return deviations_df.selectExpr("*", "size(sample_id) AS n_covered")


def _remove_latent_factors(deviations_df: DataFrame, n_factors: int) -> DataFrame:
    """Subtract each deviation's leave-one-out prediction from the top principal components.

    Returns one row per sample and junction; ``spread`` is the junction's median absolute residual.
    """
    packed_df = materialize(pack(deviations_df, JUNCTION_COLUMNS))
    sample_ids = collect_sample_ids(explode_packed(packed_df.select("sample_id")))
    loadings = _compute_factor_loadings(packed_df, sample_ids, n_factors)
    leverage = (loadings**2).sum(axis=1)
    passthrough_schema = packed_df.drop("deviation").schema

    def compute_residuals(batches):
        for batch in slice_batches(batches, sample_ids):
            indices = get_matrix_indices(batch["sample_id"], sample_ids)
            values = np.full((len(batch), len(sample_ids)), np.nan)
            values[indices] = batch["deviation"].flatten().to_numpy()
            clipped = np.nan_to_num(values.clip(-FACTOR_CLIP, FACTOR_CLIP))
            explained = clipped @ loadings @ loadings.T - leverage * clipped
            # Leaving a sample out shrinks its prediction by (1 - leverage), so rescale it.
            values -= explained / (1 - np.minimum(leverage, MAX_LEVERAGE))
            residuals = to_list_array(
                values[indices], batch["sample_id"].value_lengths().to_numpy()
            )
            yield *batch.select(
                passthrough_schema.names
            ).columns, residuals, _row_medians(np.abs(values)).ravel()

    output_schema = (
        f"{passthrough_schema.toDDL()}, deviation array<double>, spread double"
    )
    return explode_packed(map_batches(packed_df, compute_residuals, output_schema))


def _compute_factor_loadings(
    packed_df: DataFrame, sample_ids: pa.Array, n_factors: int
) -> np.ndarray:
    """Return the loading matrix, with one row per sample and one column per latent factor."""
    loadings = np.zeros((len(sample_ids), n_factors))
    if n_factors:
        clipped_expr = f"transform(deviation, it -> least(greatest(it, -{FACTOR_CLIP}), {FACTOR_CLIP}))"
        features_df = compress_features(
            packed_df.withColumn("value", F.expr(clipped_expr)), sample_ids
        )
        components = leading_axes(
            materialize_bucketed(features_df, ["feature"]), n_factors
        ).toArrow()
        row_indices = pc.index_in(components["sample_id"], sample_ids).to_numpy()
        loadings[row_indices, components["component"].to_numpy() - 1] = components[
            "loading"
        ].to_numpy()
    return loadings
