"""Tail probabilities of Student's t distribution, vectorized over Arrow batches."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.plans.tasks import ship_package

# A continued fraction has converged once its relative change per iteration is within this tolerance.
CONVERGENCE_TOLERANCE = 1e-14


def with_p_values(df: DataFrame, t_value: str, dof: str) -> DataFrame:
    """Add a two-sided ``p_value`` from SQL expressions for t and the degrees of freedom.

    The result is null if either input is null.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def p_value(t_values: pa.Array, dof_values: pa.Array) -> pa.Array:
        arrays = (
            column.to_numpy(zero_copy_only=False) for column in (t_values, dof_values)
        )
        return pa.array(two_sided_p_values(*arrays), from_pandas=True)

    input_cols = (F.expr(sql).cast("double") for sql in (t_value, dof))
    return df.withColumn("p_value", p_value(*input_cols))


def two_sided_p_values(t_values: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute p-values from the incomplete beta function, or its complement if faster to converge."""
    half_dof, t2_over_dof = dof / 2, t_values**2 / dof
    unique_half_dof, inverse_indices = np.unique(half_dof, return_inverse=True)
    log_gamma_ratio = np.array(
        [math.lgamma(a + 0.5) - math.lgamma(a) for a in unique_half_dof.tolist()]
    )
    x = 1 / (1 + t2_over_dof)
    one_minus_x = t2_over_dof / (1 + t2_over_dof)
    prefactor = np.exp(
        log_gamma_ratio[inverse_indices] - half_dof * np.log1p(t2_over_dof)
    ) * np.sqrt(one_minus_x / math.pi)

    in_tail = x < (half_dof + 1) / (half_dof + 2.5)
    a = np.where(in_tail, half_dof, 0.5)
    b = np.where(in_tail, 0.5, half_dof)
    incomplete_beta = (
        prefactor
        / a
        / _beta_continued_fraction(np.where(in_tail, x, one_minus_x), a, b)
    )
    return np.where(in_tail, incomplete_beta, 1 - incomplete_beta)


def _beta_continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction 1 + d1 / (1 + d2 / ...) of DLMF 8.17.22 by Lentz's method."""
    result, active_indices = np.ones(len(x)), np.arange(len(x))
    c, d = np.ones(len(x)), np.zeros(len(x))
    for m in count():
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        delta = 1.0
        for term in (odd_term, even_term):
            c, d = 1 + term / c, 1 / (1 + term * d)
            delta = delta * c * d
        result[active_indices] *= delta
        unconverged = np.abs(delta - 1) > CONVERGENCE_TOLERANCE
        if not unconverged.any():
            return result
        active_indices, x, a, b, c, d = (
            v[unconverged] for v in (active_indices, x, a, b, c, d)
        )
