"""Principal axes of a sparse sample-by-feature matrix, using a restarted block Krylov method.

Each iteration multiplies a block of trial vectors by the matrix and its transpose, using joins and
aggregations over the cells. The top Ritz vectors of the search subspace are retained, and their
residuals become the next trial vectors. Sample pairs are never generated, and the vectors stay
distributed with one row per sample. Only their fixed-size Gram matrix is collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.errors import NotConvergedError
from splicemill.functions.numeric import seeded_uniform
from splicemill.plans.packing import get_matrix_indices, slice_batches, explode_packed
from splicemill.plans.salting import join_lookup
from splicemill.plans.tasks import map_batches
from splicemill.storage.parquet import IterationState, load, materialize

PCA_SCHEMA = "sample_id string, component int, loading double, variance double, variance_share double"

TRIAL_VECTORS = 32
RETAINED_VECTORS = 96
# Components below this variance, or this share of the total variance, are rounding noise.
NEGLIGIBLE_VARIANCE = 1e-6
NEGLIGIBLE_SHARE = 1e-10
# Residual norms are computed from squares, so they are unreliable below this share of the top variance.
RESIDUAL_FLOOR = 2e-7
# Maximum number of samples for which a task holds a sample-by-sample matrix in memory.
MAX_CONDENSED_SAMPLES = 1024


def leading_axes(
    cells: DataFrame,
    n_components: int,
    centred: bool = False,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> DataFrame:
    """Return each sample's ``loading`` on the top ``n_components`` components with nonzero ``variance``.

    ``cells`` has one ``value`` per ``sample_id`` and ``feature``; missing cells are 0. ``centred``
    implicitly mean-centres every feature. Iteration converges when each residual norm is below
    ``tolerance * variance / sqrt(n_samples)``. With the default tolerance, loading errors are under
    1% of a typical loading for any component whose variance is 1% apart from the others. Raises
    ``NotConvergedError`` after ``max_steps`` iterations. Every iteration reads ``cells``, so
    materialize it first. Bucketing it by feature avoids a shuffle on that key in each iteration.
    """
    if n_components > TRIAL_VECTORS:
        raise ValueError(f"At most {TRIAL_VECTORS} axes can be found at once")
    state = IterationState()
    initial_entries = f"transform(sequence(1, {TRIAL_VECTORS}), n -> {seeded_uniform('sample_id', 'n')} - 0.5)"
    samples = (
        cells.select("sample_id")
        .distinct()
        .selectExpr("*", f"{initial_entries} AS entries")
    )
    block = _Block.store(samples, TRIAL_VECTORS, centred, state)
    if block.n_samples <= int(centred):
        return load(cells.sparkSession, PCA_SCHEMA)
    total_variance = _compute_total_variance(cells, block.n_samples, centred)
    min_variance = max(NEGLIGIBLE_VARIANCE, NEGLIGIBLE_SHARE * total_variance)

    axes = images = np.zeros((TRIAL_VECTORS, 0))
    trials = np.eye(TRIAL_VECTORS) / math.sqrt(block.n_samples)
    for _ in range(max_steps):
        weights = np.hstack([trials, axes, images])
        extended = _with_matrix_products(
            cells, block.combined(weights), TRIAL_VECTORS + axes.shape[1]
        )
        block = _Block.store(extended, weights.shape[1] + TRIAL_VECTORS, centred, state)
        gram = block.products()
        variances, axes, images = _compute_ritz_pairs(gram)
        residuals = images - axes * variances
        residual_norms = np.sqrt(
            np.abs(np.einsum("ij,ik,kj->j", residuals, gram, residuals))
        )
        noise_floor = RESIDUAL_FLOOR * variances[0]
        thresholds = np.maximum(
            tolerance * variances / math.sqrt(block.n_samples), noise_floor
        )
        selected = np.flatnonzero(variances[:n_components] > min_variance)
        if (residual_norms[selected] <= thresholds[selected]).all():
            return _build_loadings(
                block.combined(axes[:, selected]), variances[selected], total_variance
            )
        unconverged = np.flatnonzero(residual_norms > noise_floor)[:TRIAL_VECTORS]
        new_trials = _orthonormalize(
            residuals[:, unconverged], gram, noise_floor**2 / 2
        )
        trials = np.pad(new_trials, [(0, 0), (0, TRIAL_VECTORS - new_trials.shape[1])])
    raise NotConvergedError(f"The leading axes did not settle in {max_steps} steps")


def compress_features(features: DataFrame, samples: pa.Array) -> DataFrame:
    """Reduce packed ``sample_id`` and ``value`` arrays to fewer cells with the same principal axes.

    Axes and variances are invariant under rotation of the features, so each task rotates its
    partition into one feature per sample. Cohorts with more than ``MAX_CONDENSED_SAMPLES`` samples
    are exploded into cells without compression.
    """

    def rotate(batches):
        gram = np.zeros((len(samples), len(samples)))
        is_present = np.zeros(len(samples), bool)
        for batch in slice_batches(batches, samples):
            row_indices, col_indices = get_matrix_indices(batch["sample_id"], samples)
            values = np.zeros((len(batch), len(samples)))
            values[row_indices, col_indices], is_present[col_indices] = (
                batch["value"].flatten().to_numpy(),
                True,
            )
            gram += values.T @ values
        if is_present.any():
            eigenvalues, eigenvectors = np.linalg.eigh(gram[is_present][:, is_present])
            rotated = (eigenvectors * np.sqrt(eigenvalues.clip(0))).T
            yield [samples.filter(is_present).to_pylist()] * len(
                rotated
            ), rotated.tolist()

    features = features.select("sample_id", "value")
    if len(samples) <= MAX_CONDENSED_SAMPLES:
        features = map_batches(
            features, rotate, "sample_id array<string>, value array<double>"
        )
    indexed = materialize(
        features.withColumn("feature", F.monotonically_increasing_id())
    )
    return explode_packed(indexed).select("sample_id", "feature", "value")


@dataclass(frozen=True)
class _Block:
    """Materialized vectors with one row of ``entries`` per sample; ``means`` are subtracted on read."""

    rows: DataFrame
    means: np.ndarray
    n_samples: int

    @staticmethod
    def store(
        df: DataFrame, n_vectors: int, centred: bool, state: IterationState
    ) -> "_Block":
        mean_exprs = (
            {f"mean_{n}": f"avg(entries[{n}])" for n in range(n_vectors)}
            if centred
            else {}
        )
        materialized, metrics = state.advance(df, n_samples="count(*)", **mean_exprs)
        return _Block(
            materialized,
            np.array([metrics[name] for name in mean_exprs] or 0.0),
            metrics["n_samples"],
        )

    def combined(self, weights: np.ndarray) -> DataFrame:
        """Return one linear combination of the vectors per column of ``weights``."""
        means = self.means

        def combine(batches):
            for batch in batches:
                offsets = np.arange(len(batch) + 1) * weights.shape[1]
                entries = (_entries_to_matrix(batch) - means) @ weights
                yield batch["sample_id"], pa.ListArray.from_arrays(
                    offsets, entries.ravel()
                )

        return map_batches(
            self.rows, combine, "sample_id string, entries array<double>"
        )

    def products(self) -> np.ndarray:
        """Return the Gram matrix (pairwise dot products) of the vectors."""
        means = self.means

        def compute_partial_gram(batches):
            for batch in batches:
                entries = _entries_to_matrix(batch) - means
                yield np.arange(entries.shape[1] ** 2), (entries.T @ entries).ravel()

        partial_sums = map_batches(
            self.rows, compute_partial_gram, "place int, product double"
        )
        sums = (
            partial_sums.groupBy("place")
            .agg(F.expr("sum(product) AS product"))
            .toArrow()
        )
        return (
            sums.sort_by("place")["product"]
            .to_numpy()
            .reshape(math.isqrt(len(sums)), -1)
        )


def _entries_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["entries"].flatten().to_numpy().reshape(len(batch), -1)


def _compute_total_variance(cells: DataFrame, n_samples: int, centred: bool) -> float:
    scatter_expr = f"sum(value * value) - {int(centred)} * pow(sum(value), 2) / {n_samples} AS scatter"
    return (
        cells.groupBy("feature")
        .agg(F.expr(scatter_expr))
        .agg(F.sum("scatter"))
        .first()[0]
    )


def _with_matrix_products(
    cells: DataFrame, vectors: DataFrame, n_axes: int
) -> DataFrame:
    """Multiply the trial vectors by the matrix and its transpose, and add the resulting images.

    The trial vectors come first in ``entries``. Their images are inserted after the first
    ``n_axes`` entries, ahead of the existing images.
    """

    def build_weighted_sums(column_template: str) -> list:
        return [
            F.expr(f"sum(value * {column_template.format(n)}) AS sum_{n}")
            for n in range(TRIAL_VECTORS)
        ]

    trials = vectors.selectExpr(
        "sample_id", f"slice(entries, 1, {TRIAL_VECTORS}) AS trials"
    )
    by_feature = (
        join_lookup(cells, trials, ["sample_id"], ["feature"])
        .groupBy("feature")
        .agg(*build_weighted_sums("trials[{}]"))
    )
    images = (
        cells.join(by_feature.hint("shuffle_hash"), "feature")
        .groupBy("sample_id")
        .agg(F.array(*build_weighted_sums("sum_{}")).alias("images"))
    )
    entries_expr = f"concat(slice(entries, 1, {n_axes}), images, slice(entries, {n_axes + 1}, {n_axes}))"
    return vectors.join(images, "sample_id").selectExpr(
        "sample_id", f"{entries_expr} AS entries"
    )


def _compute_ritz_pairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, and the weights of their vectors and images."""
    n_vectors = len(gram) // 2
    min_squared_norm = NEGLIGIBLE_SHARE * gram.diagonal()[:n_vectors].max()
    basis = _orthonormalize(np.eye(2 * n_vectors, n_vectors), gram, min_squared_norm)
    variances, eigenvectors = np.linalg.eigh(
        basis.T @ gram @ np.roll(basis, n_vectors, axis=0)
    )
    axes = (basis @ eigenvectors)[:, : -RETAINED_VECTORS - 1 : -1]
    return (
        variances[: -RETAINED_VECTORS - 1 : -1],
        axes,
        np.roll(axes, n_vectors, axis=0),
    )


def _orthonormalize(
    weights: np.ndarray, gram: np.ndarray, min_squared_norm: float
) -> np.ndarray:
    """Orthonormalize linear combinations of the vectors, dropping nearly dependent directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(weights.T @ gram @ weights)
    is_independent = eigenvalues > min_squared_norm
    return (
        weights @ eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])
    )


def _build_loadings(
    axes: DataFrame, variances: np.ndarray, total_variance: float
) -> DataFrame:
    loadings = materialize(
        axes.selectExpr("sample_id", "posexplode(entries) AS (place, loading)")
    )
    # An axis is defined up to its sign; make its largest loading positive for deterministic output.
    signs = loadings.groupBy("place").agg(
        F.expr(
            "signum(max(struct(round(abs(loading), 6), sample_id, loading)).loading) AS sign"
        )
    )
    variance = F.lit(variances.tolist()).cast("array<double>")[F.col("place")]
    return loadings.join(F.broadcast(signs), "place").select(
        "sample_id",
        F.expr("place + 1 AS component"),
        F.expr("loading * sign AS loading"),
        variance.alias("variance"),
        F.try_divide(variance, F.lit(total_variance)).alias("variance_share"),
    )
