"""Cross-fitted logistic regression: no row is scored by a model trained on its label."""

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.errors import NotConvergedError
from splicemill.plans.concurrency import run_concurrently
from splicemill.storage.parquet import materialize_with_metrics

# Weights are rounded to this many significant digits to mask nondeterministic summation order.
WEIGHT_DIGITS = 6


def assign_fold(columns: list[str], folds: int) -> str:
    """Return a SQL expression that assigns each row to a fold by hashing ``columns``."""
    return f"pmod(xxhash64({', '.join(columns)}), {folds})"


def with_out_of_fold_probability(
    df: DataFrame,
    features: dict[str, str],
    folds: int,
    penalty: float,
    max_iterations: int = 300,
) -> DataFrame:
    """Add the ``probability`` that ``label`` is 1, from a model fitted on the other folds.

    ``df`` must have ``fold`` and ``label`` columns; rows with a null label are scored but not used
    for training. ``features`` maps names to numeric SQL expressions, with nulls imputed as 0.
    Raises ``NotConvergedError`` if a model does not converge within ``max_iterations``.
    """
    feature_columns = [f"feature_{name}" for name in features]
    feature_exprs = [
        f"ifnull(double({sql}), 0) AS {name}"
        for name, sql in zip(feature_columns, features.values())
    ]
    features_df = _shift_features_to_zero(
        df.selectExpr("*", *feature_exprs), feature_columns
    )
    labelled_df = features_df.filter("label IS NOT NULL")
    label_counts = labelled_df.groupBy("fold", "label").count().collect()

    def fit_fold(fold: int) -> str:
        n_negative, n_positive = (
            sum(
                row["count"]
                for row in label_counts
                if row.fold != fold and row.label == label
            )
            for label in (0, 1)
        )
        if not (n_negative and n_positive):
            return f"{math.log((n_positive + 1) / (n_negative + 1)):e}"
        return _fit_logistic_regression(
            labelled_df.filter(f"fold <> {fold}"),
            feature_columns,
            penalty,
            max_iterations,
        )

    logit_exprs = run_concurrently(
        df.sparkSession, *(partial(fit_fold, fold) for fold in range(folds))
    )
    when_clauses = " ".join(
        f"WHEN {fold} THEN {logit_expr}" for fold, logit_expr in enumerate(logit_exprs)
    )
    probability_expr = f"1 / (1 + exp(-CASE fold {when_clauses} END))"
    return features_df.selectExpr(*df.columns, f"{probability_expr} AS probability")


def _shift_features_to_zero(df: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Materialize ``df`` and shift each feature so that its minimum over labelled rows is 0.

    Otherwise a large, nearly constant feature would get a weight that only the intercept offsets,
    and rounding the weights would break that cancellation.
    """
    min_exprs = {
        name: f"ifnull(min(IF(label IS NULL, NULL, {name})), 0)"
        for name in feature_columns
    }
    materialized_df, min_values = materialize_with_metrics(df, **min_exprs)
    return materialized_df.withColumns(
        {name: F.col(name) - min_values[name] for name in feature_columns}
    )


def _fit_logistic_regression(
    training_df: DataFrame,
    feature_columns: list[str],
    penalty: float,
    max_iterations: int,
) -> str:
    """Fit one model and return its log odds as a SQL expression."""
    assembled_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(regParam=penalty, maxIter=max_iterations, tol=1e-4).fit(
        assembled_df.select("features", "label")
    )
    if model.summary.totalIterations >= max_iterations:
        raise NotConvergedError(
            f"The regression did not converge in {max_iterations} iterations"
        )
    terms = zip(
        [model.intercept, *model.coefficients.toArray()], ["1", *feature_columns]
    )
    return " + ".join(
        f"{weight:.{WEIGHT_DIGITS - 1}e} * {name}" for weight, name in terms
    )
