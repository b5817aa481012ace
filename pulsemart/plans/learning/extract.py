"""Imputation of missing values in extract records, so the records need not be dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.schema import MEASURE_RULES, PROFILE_RULES
from pulsemart.operators.constraints import satisfies_rules
from pulsemart.operators.joins import broadcast_if_small
from pulsemart.operators.linear import fit_classifier, fit_regression
from pulsemart.operators.rules import with_not_null_rules
from pulsemart.plans.learning.features import (
    build_session_features,
    assign_train_test_split,
)
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize

_RULES_BY_COLUMN = {rule.column: rule for rule in (*PROFILE_RULES, *MEASURE_RULES)}


def impute_missing_calories(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each record's calories from its type, duration, heart rate, gender, age and weight.

    ``row_role`` is 'missing' where calories are null or invalid; 'test' rows are held out for
    evaluation. The effects are multiplicative, so the model is linear on the log scale.
    """
    tables = open_tables(spark, source)
    input_columns = ["gender", "age", "weight_kg", "avg_bpm", "duration_hours"]
    records = materialize(
        tables["raw_sessions"]
        .filter(_has_valid_values(*input_columns))
        .join(broadcast_if_small(tables["dim_workout_type"]), "workout_type")
        .select("row_id", "workout_type_id", "calories", *input_columns)
        .distinct()
    )
    row_role = F.when(
        _has_valid_values("calories"), assign_train_test_split("row_id")
    ).otherwise("missing")
    features = build_session_features("log_hours", "log_bpm", "log_weight", "is_male")
    records = records.withColumns({**features, "row_role": row_role})
    train_df = records.filter("row_role = 'train'").withColumn(
        "log_calories", F.log1p("calories")
    )
    log_prediction = fit_regression(
        train_df, "workout_type_id", ["age", *features], "log_calories"
    )
    prediction = F.when(log_prediction < 0, 0.0).otherwise(F.expm1(log_prediction))
    return records.select("row_id", "row_role", prediction.alias("predicted_calories"))


def infer_workout_type(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each record's workout type from its session measures.

    ``row_role`` is 'unknown' where the type is missing or not in the catalog; 'test' rows are held
    out for evaluation.
    """
    tables = open_tables(spark, source)
    features = build_session_features(
        "usual_log_hours", "peak_margin", "burn_rate", "water_rate"
    )
    row_role = F.when(F.isnull("workout_type_id"), "unknown").otherwise(
        assign_train_test_split("row_id")
    )
    records = materialize(
        tables["raw_sessions"]
        .filter(_has_valid_values(*_RULES_BY_COLUMN))
        .join(broadcast_if_small(tables["dim_workout_type"]), "workout_type", "left")
        .withColumns({**features, "row_role": row_role})
        .select("row_id", "row_role", "workout_type", "avg_bpm", *features)
        .distinct()
    )
    train_df = records.filter("row_role = 'train'")
    prediction = fit_classifier(train_df, "workout_type", ["avg_bpm", *features])
    return records.select("row_id", "row_role", prediction.alias("predicted_type"))


def _has_valid_values(*columns: str) -> Column:
    return satisfies_rules(
        with_not_null_rules([_RULES_BY_COLUMN[column] for column in columns])
    )
