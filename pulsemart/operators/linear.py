"""Correlations and linear models computed from aggregated moments, so they scale to any row count.

Input columns must not contain nulls.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.values import constant_array, pushdown_barrier
from pulsemart.operators.joins import skew_aware_join
from pulsemart.operators.rules import sql_text
from pulsemart.sources.workspace import materialize

# A feature is treated as collinear if the other features leave less than this fraction of its
# variance unexplained. Anything smaller is within floating-point summation error.
_COLLINEARITY_TOLERANCE = 1e-10


class _Moments(NamedTuple):
    """Per-group labels, sizes and mean vectors, and the pooled within-group covariance matrix."""

    labels: list[Any]
    sizes: np.ndarray
    means: np.ndarray
    within: np.ndarray


def compute_covariances(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mean_i`` and the population covariances ``cov_i_j`` (i <= j) per group.

    i and j are indices into ``columns``. The first pass finds each group's mean and the second sums
    products of the centered values, which avoids catastrophic cancellation for values far from 0.
    """
    indices = range(len(columns))
    pairs = list(combinations_with_replacement(indices, 2))
    values_df = df.selectExpr(
        *group_cols, *(f"double({c}) AS x_{i}" for i, c in enumerate(columns))
    )
    # Clamp the mean to [min, max] so that a constant column is centered exactly on its value.
    center_exprs = [
        f"least(greatest(avg(x_{i}), min(x_{i})), max(x_{i})) AS centre_{i}"
        for i in indices
    ]
    centers_df = materialize(
        values_df.groupBy(*group_cols).agg(*map(F.expr, center_exprs))
    )
    agg_exprs = [
        "count(*) AS n",
        *(f"max(centre_{i}) AS centre_{i}" for i in indices),
        *(f"sum(x_{i}) / count(*) AS shift_{i}" for i in indices),
        *(f"sum(x_{i} * x_{j}) AS sum_{i}_{j}" for i, j in pairs),
    ]
    return (
        skew_aware_join(values_df, centers_df, group_cols)
        .withColumns({f"x_{i}": F.expr(f"x_{i} - centre_{i}") for i in indices})
        .groupBy(*group_cols)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            *group_cols,
            "n",
            *(f"centre_{i} + shift_{i} AS mean_{i}" for i in indices),
            *(
                f"sum_{i}_{j} / n - shift_{i} * shift_{j} AS cov_{i}_{j}"
                for i, j in pairs
            ),
        )
    )


def compute_correlations(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson ``correlation`` per group and column pair; null if either is constant."""
    pair_structs = ", ".join(
        f"""struct({sql_text(a)} AS variable_a, {sql_text(b)} AS variable_b,
                   try_divide(cov_{i}_{j}, sqrt(abs(cov_{i}_{i} * cov_{j}_{j}))) AS correlation)"""
        for (i, a), (j, b) in combinations(enumerate(columns), 2)
    )
    return (
        compute_covariances(df, group_cols, columns)
        .selectExpr(*group_cols, "n", f"inline(array({pair_structs}))")
        .withColumn(
            "correlation", F.expr("correlation / greatest(abs(correlation), 1)")
        )
    )


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    target_col: str,
) -> DataFrame:
    """Fit an OLS model per group, returning ``n``, ``intercept``, ``per_<feature>`` and ``rmse``.

    The normal equations are solved by Gauss-Jordan elimination in column expressions, so all groups
    are fitted in parallel on the executors. The fit is null if the solution is not unique.
    """
    target_idx = len(feature_cols)
    matrix_indices = [
        (i, j) for i in range(target_idx + 1) for j in range(target_idx + 1)
    ]
    matrix_df = compute_covariances(df, group_cols, [*feature_cols, target_col])
    base_cols = matrix_df.columns
    matrix_df = matrix_df.selectExpr(
        *base_cols,
        *(f"{_covariance_column_name(i, j)} AS a_{i}_{j}" for i, j in matrix_indices),
    )
    for k in range(target_idx):
        tolerance = f"{_COLLINEARITY_TOLERANCE} * (cov_{k}_{k} + mean_{k} * mean_{k})"
        pivot = f"if(a_{k}_{k} > {tolerance}, a_{k}_{k}, NULL)"
        elimination_exprs = [
            (
                f"a_{k}_{j} / {pivot} AS a_{i}_{j}"
                if i == k
                else f"a_{i}_{j} - a_{i}_{k} * a_{k}_{j} / {pivot} AS a_{i}_{j}"
            )
            for i, j in matrix_indices
            if j > k
        ]
        matrix_df = matrix_df.selectExpr(*base_cols, *elimination_exprs)

    weighted_means_sql = " + ".join(
        f"a_{i}_{target_idx} * mean_{i}" for i in range(target_idx)
    )
    fits_df = matrix_df.selectExpr(
        *group_cols,
        "n",
        f"mean_{target_idx} - ({weighted_means_sql}) AS intercept",
        *(
            f"a_{i}_{target_idx} AS per_{feature}"
            for i, feature in enumerate(feature_cols)
        ),
        f"sqrt(if(a_{target_idx}_{target_idx} < 0, 0, a_{target_idx}_{target_idx})) AS rmse",
    )
    return fits_df.select(pushdown_barrier(F.struct("*")).alias("fit")).select("fit.*")


def fit_regression(
    train_df: DataFrame, group_col: str, feature_cols: Sequence[str], target_col: str
) -> Column:
    """Fit shared slopes and a per-group intercept, and return the prediction expression.

    Groups unseen in training use the mean intercept. One row of moments per group is collected to
    the driver, so the groups must come from a bounded catalog. The prediction is null if the
    training data is empty.
    """
    moments = _collect_moments(train_df, group_col, [*feature_cols, target_col])
    if moments is None:
        return F.lit(None).cast("double")
    slopes = np.linalg.solve(moments.within[:-1, :-1], moments.within[:-1, -1])
    intercepts = moments.means[:, -1] - moments.means[:, :-1] @ slopes
    labels = constant_array(moments.labels, train_df.schema[group_col].dataType)
    group_intercept = F.map_from_arrays(labels, F.lit(intercepts.tolist()))[
        F.col(group_col)
    ]
    mean_intercept = F.lit(float(np.average(intercepts, weights=moments.sizes)))
    return F.coalesce(group_intercept, mean_intercept) + F.expr(
        _weighted_sum_sql(slopes, feature_cols)
    )


def fit_classifier(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Column:
    """Fit a linear discriminant analysis (LDA) classifier and return the prediction expression.

    Each class is modeled as a Gaussian with its own mean and a shared covariance matrix. One row of
    moments per class is collected to the driver, so the labels must come from a bounded catalog.
    The prediction is null if the training data is empty.
    """
    label_type = train_df.schema[label_col].dataType
    moments = _collect_moments(train_df, label_col, feature_cols)
    if moments is None:
        return F.lit(None).cast(label_type)
    overall_mean = np.average(moments.means, axis=0, weights=moments.sizes)
    weights = np.linalg.solve(moments.within, (moments.means - overall_mean).T).T
    intercepts = np.log(moments.sizes) - (
        (moments.means + overall_mean) / 2 * weights
    ).sum(axis=1)
    score_exprs = ", ".join(
        f"{intercept!r}D + {_weighted_sum_sql(class_weights, feature_cols)}"
        for intercept, class_weights in zip(intercepts.tolist(), weights, strict=True)
    )
    argmax = F.expr(
        f"int(array_position(array({score_exprs}), array_max(array({score_exprs}))))"
    )
    return F.element_at(constant_array(moments.labels, label_type), argmax)


def _collect_moments(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> _Moments | None:
    group_stats = sorted(
        compute_covariances(df, [group_col], columns).collect(),
        key=lambda row: row[group_col],
    )
    if not group_stats:
        return None
    indices = range(len(columns))
    sizes = np.array([row.n for row in group_stats])
    means = np.array([[row[f"mean_{i}"] for i in indices] for row in group_stats])
    cov_matrices = [
        [[row[_covariance_column_name(i, j)] for j in indices] for i in indices]
        for row in group_stats
    ]
    pooled_cov = np.average(cov_matrices, axis=0, weights=sizes)
    # Regularize the diagonal so that constant or duplicate columns do not make the matrix singular.
    pooled_cov += np.diag(1e-6 * (np.diag(pooled_cov) + means.var(axis=0)) + 1e-9)
    return _Moments([row[group_col] for row in group_stats], sizes, means, pooled_cov)


def _covariance_column_name(i: int, j: int) -> str:
    return f"cov_{min(i, j)}_{max(i, j)}"


def _weighted_sum_sql(weights: np.ndarray, columns: Sequence[str]) -> str:
    terms = zip(weights.tolist(), columns, strict=True)
    return " + ".join(f"{weight!r}D * {column}" for weight, column in terms)
