"""Models that predict calories and experience level for stored sessions."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.model.star import join_catalog, join_member, with_type_name
from pulsemart.operators.linear import fit_classifier, fit_least_squares
from pulsemart.plans.learning.features import (
    build_session_features,
    assign_train_test_split,
)
from pulsemart.sources.tables import Source, open_tables


def fit_calorie_baseline(
    spark: SparkSession, source: Source, min_sessions: int = 10
) -> DataFrame:
    """Regress calories on duration, heart rate, age and weight by least squares, per workout type.

    The coefficients and RMSE are null for a type with too few sessions or collinear features.
    """
    tables = open_tables(spark, source)
    slope_names = {
        "duration_hours": "per_hour",
        "avg_bpm": "per_bpm",
        "age": "per_year",
        "weight_kg": "per_kg",
    }
    sessions = join_member(tables["fact_session"], tables, ["age", "weight_kg"])
    fits = fit_least_squares(
        sessions, ["workout_type_id"], list(slope_names), "calories"
    )
    fits = fits.withColumnsRenamed(
        {f"per_{column}": name for column, name in slope_names.items()}
    )
    output_exprs = (
        f"if(n >= {min_sessions}, {name}, NULL) AS {name}"
        for name in ("intercept", *slope_names.values(), "rmse")
    )
    return with_type_name(fits, tables).selectExpr(
        "workout_type", "n AS sessions", *output_exprs
    )


def predict_experience_level(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each session's experience level from its measures and the member's profile.

    A persistent mismatch between predicted and stored levels suggests the declared level is wrong.
    The train/test split is by member, so a 'test' member's sessions never leak into training.
    """
    tables = open_tables(spark, source)
    derived_features = build_session_features(
        "usual_log_hours", "water_rate", "peak_margin", "is_male"
    )
    feature_columns = [
        "resting_bpm",
        "avg_bpm",
        "days_per_week",
        "fat_pct",
        *derived_features,
    ]
    sessions = join_member(tables["fact_session"], tables, ["gender", "fat_pct"])
    sessions = join_catalog(
        sessions, tables, "dim_experience", "left_semi"
    ).withColumns(
        {**derived_features, "row_role": assign_train_test_split("member_id")}
    )
    prediction = fit_classifier(
        sessions.filter("row_role = 'train'"), "experience_id", feature_columns
    )
    return sessions.select(
        "session_id",
        "row_role",
        "experience_id",
        prediction.alias("predicted_experience_id"),
    )
