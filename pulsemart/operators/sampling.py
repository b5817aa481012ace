"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.operators.joins import skew_aware_join
from pulsemart.operators.ordering import add_running_totals
from pulsemart.sources.workspace import materialize

_RANDOM_RANGE_SIZE = 2**53


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    fraction: Fraction,
    min_rows: int,
    spread_over: str,
    seed: int = 0,
    oversampling: float = 4.0,
) -> DataFrame:
    """Sample exactly ``min(n, max(min_rows, ceiling(n * fraction)))`` of each stratum's n rows.

    All rows in a stratum have the same inclusion probability. Adds the columns ``draw_no``,
    ``stratum_rows`` and ``weight``.

    To avoid sorting the full table, a hash of ``id_col`` first filters each stratum down to a few
    times its quota. In the rare case that too few candidates remain, the filter is retried with
    double the ``oversampling``. Candidates are then sampled systematically in ``spread_over``
    order, which keeps that column's sample mean close to the population mean.
    """
    numerator, denominator = fraction.as_integer_ratio()
    size_expr = f"(stratum_rows * {numerator} + {denominator - 1}) div {denominator}"
    quotas = materialize(
        df.groupBy(*strata)
        .agg(F.count("*").alias("stratum_rows"))
        .withColumn(
            "_wanted", F.expr(f"least(stratum_rows, greatest({min_rows}, {size_expr}))")
        )
    )
    with_quota = skew_aware_join(df, quotas, strata)
    rand_expr = (
        f"pmod(xxhash64({id_col}, {seed}), {_RANDOM_RANGE_SIZE}) / {_RANDOM_RANGE_SIZE}"
    )
    while True:
        candidates = materialize(
            with_quota.filter(f"{rand_expr} < {oversampling}D * _wanted / stratum_rows")
        )
        candidate_counts = materialize(
            candidates.groupBy(*strata).agg(F.count("*").alias("_pooled"))
        )
        quota_coverage = quotas.join(candidate_counts, list(strata), "left")
        if quota_coverage.filter("coalesce(_pooled, 0) < _wanted").isEmpty():
            break
        oversampling *= 2

    numbered = add_running_totals(
        candidates, strata, [spread_over, id_col], position="_place"
    )
    start_offset = f"pmod(xxhash64({', '.join(strata)}, {seed}), _pooled)"
    scaled_position = f"(cast(_place AS decimal(18)) * _wanted + {start_offset})"
    return (
        skew_aware_join(numbered, candidate_counts, strata, like=candidates)
        .filter(f"{scaled_position} % _pooled < _wanted")
        .selectExpr(
            *df.columns,
            f"{scaled_position} div _pooled AS draw_no",
            "stratum_rows",
            "stratum_rows / _wanted AS weight",
        )
    )
