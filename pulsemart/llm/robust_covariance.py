"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's rows whose
covariance has the smallest determinant. It is found by concentration steps (C-steps; Rousseeuw and
Van Driessen, 1999): select the rows closest to the current estimate and re-estimate from them. Each
step lowers the determinant. Two initial estimates are iterated to convergence, and the result with
the lower determinant is used.

A group's rows are never sorted or collected. Each step sums moments over narrow distance bins
(the ``ring`` column), which allows map-side aggregation, and then adds up the closest bins.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.steps import join_materialized, stored

_BINS_PER_LOG_UNIT = 32

# An estimate has converged when a step lowers its log determinant by less than this.
_TOLERANCE = 0.01


def estimate_mcd(
    df: DataFrame,
    stddev_floors: Mapping[str, float],
    support_fraction: float = 0.6,
    min_rows: int = 50,
) -> DataFrame:
    """Return one materialized row of estimates per ``group`` with at least ``min_rows`` rows.

    ``stddev_floors`` maps each feature column, which must be non-null, to a standard deviation
    whose square is added to the covariance diagonal. This keeps the matrix invertible even if a
    column is nearly constant. ``support_fraction`` is the fraction of rows to estimate from; rows
    tied at the cutoff get a fractional weight. Join the result on ``group`` and apply
    ``squared_mahalanobis_distance``.
    """
    features = list(stddev_floors)
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    moment_terms = {"n": "1D"} | {
        f"sum_{i}": f"`{name}`" for i, name in enumerate(features)
    }
    moment_terms |= {
        f"sum_{i}_{j}": f"`{features[i]}` * `{features[j]}`" for i, j in pairs
    }
    moments = [F.expr(f"sum({expr}) AS {name}") for name, expr in moment_terms.items()]

    # The central subset of a normal distribution underestimates the covariance by this factor.
    cutoff = chi_square_quantile(support_fraction, len(features))
    consistency_factor = support_fraction / _chi_square_cdf(cutoff, len(features) + 2)

    def estimate_from_moments(moments_df: DataFrame) -> DataFrame:
        column_exprs = {f"mean_{i}": f"sum_{i} / n" for i in range(len(features))}
        for i, j in pairs:
            covariance = (
                f"{consistency_factor}D * (sum_{i}_{j} / n - sum_{i} / n * sum_{j} / n)"
            )
            column_exprs[f"entry_{i}_{j}"] = (
                f"{covariance} + {stddev_floors[features[i]] ** 2 * (i == j)}D"
            )
        return _invert_covariance(
            moments_df, ["group", "start", "previous"], column_exprs, len(features)
        )

    # Two initial estimates: one from all rows, one from a single point at the medians. Rounding
    # limits the number of distinct values that the median has to count.
    medians = [
        F.expr(f"median(rint(`{name}` / {floor / 4}D)) * {floor / 4}D AS median_{i}")
        for i, (name, floor) in enumerate(stddev_floors.items())
    ]
    median_moments = {"n": "1D"} | {
        f"sum_{i}": f"median_{i}" for i in range(len(features))
    }
    median_moments |= {f"sum_{i}_{j}": f"median_{i} * median_{j}" for i, j in pairs}
    groups_df = (
        df.groupBy("group").agg(*moments, *medians).filter(F.col("n") >= min_rows)
    )
    initial_df = groups_df.selectExpr("*", "explode(array(0, 1)) AS start").selectExpr(
        "group",
        "start",
        "double('inf') AS previous",
        *(
            f"if(start = 0, {name}, {expr}) AS {name}"
            for name, expr in median_moments.items()
        ),
    )
    estimates_df = stored(
        estimate_from_moments(initial_df).withColumn(
            "log_determinant", F.col("previous")
        )
    )

    iterations = []
    not_converged = f"log_determinant < previous - {_TOLERANCE}"
    distance_bin = F.floor(
        F.log(squared_mahalanobis_distance(stddev_floors) + 0.01) * _BINS_PER_LOG_UNIT
    ).alias("ring")
    window = "PARTITION BY group, start"
    remaining_support = f"{support_fraction}D * sum(n) OVER ({window}) - sum(n) OVER ({window} ORDER BY ring) + n"
    while not iterations or not estimates_df.isEmpty():
        keys = ["group", "start", F.col("log_determinant").alias("previous")]
        bins_df = (
            join_materialized(df, estimates_df, ["group"])
            .groupBy(*keys, distance_bin)
            .agg(*moments)
        )
        weighted_df = bins_df.selectExpr(
            "*", f"greatest(0D, least(1D, ({remaining_support}) / n)) AS weight"
        )
        sums = [F.expr(f"sum(weight * {name}) AS {name}") for name in moment_terms]
        iterations.append(
            stored(
                estimate_from_moments(
                    weighted_df.groupBy("group", "start", "previous").agg(*sums)
                )
            )
        )
        estimates_df = iterations[-1].filter(not_converged)

    candidates_df = iterations.pop()
    for iteration_df in iterations:
        candidates_df = candidates_df.unionByName(iteration_df)
    best = F.min_by(F.struct("*"), F.struct("log_determinant", "start")).alias("best")
    return stored(
        candidates_df.groupBy("group")
        .agg(best)
        .select("best.*")
        .drop("start", "previous")
    )


def squared_mahalanobis_distance(stddev_floors: Mapping[str, float]) -> Column:
    """Return the squared Mahalanobis distance for rows joined to their group's estimates."""
    deviations = [f"(`{name}` - mean_{i})" for i, name in enumerate(stddev_floors)]
    terms = [
        f"{1 if i == j else 2} * precision_{i}_{j} * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(len(deviations)), 2)
    ]
    return F.expr(" + ".join(terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-square quantile."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _chi_square_cdf(value: float, dof: int) -> float:
    return _wilson_hilferty_normal(dof).cdf(math.cbrt(value / dof))


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _invert_covariance(
    df: DataFrame, keys: list[str], column_exprs: Mapping[str, str], n_features: int
) -> DataFrame:
    """Return the means, precision matrix and covariance log determinant via the sweep operator."""
    pairs = list(combinations_with_replacement(range(n_features), 2))
    passthrough_cols = [*keys, *(f"mean_{i}" for i in range(n_features))]
    computed_cols = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    df = df.selectExpr(*keys, *computed_cols, "0D AS log_determinant")

    def entry_col(i: int, j: int) -> str:
        return f"entry_{min(i, j)}_{max(i, j)}"

    def sweep_sql(i: int, j: int, pivot: int) -> str:
        divisor = entry_col(pivot, pivot)
        if pivot in (i, j):
            return f"{-1 if i == j else entry_col(i, j)} / {divisor}"
        return f"{entry_col(i, j)} - {entry_col(i, pivot)} * {entry_col(j, pivot)} / {divisor}"

    for pivot in range(n_features):
        df = df.selectExpr(
            *passthrough_cols,
            *(f"{sweep_sql(i, j, pivot)} AS {entry_col(i, j)}" for i, j in pairs),
            f"log_determinant + ln({entry_col(pivot, pivot)}) AS log_determinant",
        )
    precision_cols = [f"-{entry_col(i, j)} AS precision_{i}_{j}" for i, j in pairs]
    return df.selectExpr(*passthrough_cols, *precision_cols, "log_determinant")
