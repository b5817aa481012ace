"""Approximate percentiles and stratified samples of sessions for exploratory analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.star import with_type_name
from pulsemart.operators.sampling import stratified_sample
from pulsemart.sources.tables import Source, open_tables

# The rank error of an estimate is at most 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 2000


def approx_measure_percentiles(
    spark: SparkSession,
    source: Source,
    percentiles: tuple[int, ...] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of calories, duration and heart rate for each workout type."""
    tables = open_tables(spark, source)
    measures = ["calories", "duration_hours", "avg_bpm"]
    quantiles = [pct / 100 for pct in percentiles]
    percentile_aggs = [
        F.percentile_approx(
            F.col(name).cast("double"), quantiles, PERCENTILE_ACCURACY
        ).alias(name)
        for name in measures
    ]
    by_type = tables["fact_session"].groupBy("workout_type_id")
    pct_literals = ", ".join(f"{pct}L" for pct in percentiles)
    return (
        with_type_name(
            by_type.agg(F.count("*").alias("sessions"), *percentile_aggs), tables
        )
        .unpivot(["workout_type", "sessions"], measures, "measure", "estimates")
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({pct_literals}), estimates)) AS (pct, estimate)",
        )
        .select("workout_type", "measure", "pct", "sessions", "estimate")
    )


def sample_sessions_stratified(
    spark: SparkSession,
    source: Source,
    fraction: Fraction = Fraction(1, 100),
    min_rows: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return a weighted sample of sessions, stratified by workout type and experience level.

    Every stratum is represented, however small.
    """
    strata = ["workout_type_id", "experience_id"]
    session_cols = ["session_id", "date_key", "calories", "duration_hours"]
    sessions = open_tables(spark, source)["fact_session"].select(*strata, *session_cols)
    sample = stratified_sample(
        sessions,
        strata,
        "session_id",
        fraction,
        min_rows,
        spread_over="duration_hours",
        seed=seed,
    )
    return sample.selectExpr(
        *strata, "draw_no", *session_cols, "stratum_rows AS stratum_sessions", "weight"
    )
