"""Session-level analysis: rankings, deviations, outliers and correlations."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.exact import (
    DECIMAL,
    exact_sum,
    merge_sums,
    rounded_deviation,
    rounded_mean,
)
from pulsemart.model.star import filter_known_types, join_member, with_type_name
from pulsemart.operators.clipping import sigma_clip
from pulsemart.operators.joins import broadcast_if_small, skew_aware_join
from pulsemart.operators.linear import compute_correlations
from pulsemart.operators.ordering import add_global_rank, add_running_totals
from pulsemart.operators.ranking import exact_quantiles
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize


def rank_all_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all sessions by descending calories, adding a row number, rank and total count.

    Sessions with equal calories share a rank. Row numbers break ties by shorter duration, then by
    lower session ID.
    """
    sessions = open_tables(spark, source)["fact_session"].selectExpr(
        "session_id", "duration_hours", "-calories AS negated_calories"
    )
    ranked, total = add_global_rank(
        sessions, ["negated_calories"], ["duration_hours", "session_id"]
    )
    return ranked.selectExpr(
        "session_id",
        "-negated_calories AS calories",
        "row_no",
        "rnk",
        f"{total}L AS total_sessions",
    )


def number_member_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Number each member's sessions chronologically.

    Also adds the days since the previous session and a running total of calories.
    """
    sessions = add_running_totals(
        open_tables(spark, source)["fact_session"],
        group=["member_id"],
        order=["date_key", "session_id"],
        position="session_no",
        sums={"calories_so_far": "calories"},
        previous="previous_date",
    )
    return sessions.selectExpr(
        "session_id",
        "member_id",
        "date_key",
        "session_no",
        "bigint(datediff(date_key, previous_date)) AS days_since_previous",
        "calories_so_far",
    )


def session_deviations(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each session's calories with the overall and member means for its workout type."""
    sessions = open_tables(spark, source)["fact_session"]
    member_type_keys = ["member_id", "workout_type_id"]
    member_totals = materialize(
        sessions.groupBy(member_type_keys).agg(
            exact_sum("calories").alias("member_sum"), F.count("*").alias("member_n")
        )
    )
    type_totals = materialize(
        member_totals.groupBy("workout_type_id").agg(
            merge_sums("member_sum").alias("type_sum"),
            F.sum("member_n").alias("type_n"),
        )
    )
    with_totals = skew_aware_join(sessions, member_totals, member_type_keys)
    return skew_aware_join(
        with_totals, type_totals, ["workout_type_id"], like=sessions
    ).select(
        "session_id",
        "calories",
        rounded_mean("type_sum", "type_n").alias("type_mean"),
        rounded_deviation("calories", "type_sum", "type_n").alias("diff_vs_type"),
        rounded_mean("member_sum", "member_n").alias("member_mean"),
        rounded_deviation("calories", "member_sum", "member_n").alias("diff_vs_member"),
    )


def calorie_fence_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions with calories over 1.5 * IQR beyond their workout type's exact quartiles."""
    tables = open_tables(spark, source)
    sessions = tables["fact_session"]
    quartiles = exact_quantiles(
        sessions,
        ["workout_type_id"],
        "calories",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    q1, q3, calories = (
        f"try_cast({column} AS {DECIMAL})" for column in ("q1", "q3", "calories")
    )
    iqr_margin = f"1.5 * ({q3} - {q1})"
    fences = with_type_name(quartiles, tables).selectExpr(
        "*", f"{q1} - {iqr_margin} AS low", f"{q3} + {iqr_margin} AS high"
    )
    # Fall back to double arithmetic when the quartiles overflow the decimal type.
    fences = fences.selectExpr(
        "*",
        "coalesce(double(low), q1 - 1.5 * (q3 - q1)) AS about_low",
        "coalesce(double(high), q3 + 1.5 * (q3 - q1)) AS about_high",
    )
    # Compare as doubles; decimals are only needed when a value is the double nearest to a fence.
    is_below = f"calories < about_low OR (calories = about_low AND {calories} < low)"
    is_above = f"calories > about_high OR (calories = about_high AND {calories} > high)"
    side_expr = f"CASE WHEN {is_below} THEN 'low' WHEN {is_above} THEN 'high' END"
    return (
        sessions.join(
            broadcast_if_small(fences, tables["dim_workout_type"]), "workout_type_id"
        )
        .selectExpr(
            "session_id", "workout_type", "calories", "q1", "q3", f"{side_expr} AS side"
        )
        .filter("side IS NOT NULL")
    )


def clip_calorie_outliers(
    spark: SparkSession, source: Source, num_stddevs: float = 3.0
) -> DataFrame:
    """Return calorie statistics per workout type after sigma clipping until no outliers remain."""
    tables = open_tables(spark, source)
    sessions = filter_known_types(tables["fact_session"], tables)
    clipped = sigma_clip(sessions, "workout_type_id", "calories", num_stddevs)
    stat_exprs = (
        f"{name} AS {name}_calories" for name in ("mean", "stddev", "min", "max")
    )
    return with_type_name(clipped, tables).selectExpr(
        "workout_type", "n AS sessions", "kept", "rounds", *stat_exprs
    )


def measure_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairwise correlations of session measures and body attributes per workout type."""
    tables = open_tables(spark, source)
    member_cols = ["age", "fat_pct", "weight_kg"]
    variables = sorted(
        [*member_cols, "avg_bpm", "calories", "duration_hours", "water_liters"]
    )
    sessions = join_member(tables["fact_session"], tables, member_cols)
    correlations = compute_correlations(sessions, ["workout_type_id"], variables)
    return with_type_name(correlations, tables).selectExpr(
        "workout_type", "variable_a", "variable_b", "n AS sessions", "correlation"
    )
