"""Seed data for a new warehouse's catalog tables, and the member quota for each gym."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulsemart.model.schema import CATALOG_SPECS, EXPERIENCE_LABELS

# Cumulative share of members assigned to gyms 1 to 9. Gym 10 receives the remainder.
GYM_QUOTA_CUTS = (0.22, 0.40, 0.55, 0.67, 0.77, 0.85, 0.91, 0.95, 0.98)
QUOTA_GYM_IDS = range(1, len(GYM_QUOTA_CUTS) + 2)

# Workout types, ordered by id.
WORKOUT_TYPES = ("Cardio", "HIIT", "Strength", "Yoga")

# Workout types that the smaller gyms do not offer. All other gyms offer every type.
EXCLUDED_TYPES_BY_GYM = {
    6: {"Yoga"},
    7: {"Cardio"},
    8: {"Cardio", "Yoga"},
    9: {"HIIT"},
    10: {"Strength"},
}

# Standard BMI bands as (name, inclusive lower bound, exclusive upper bound).
BMI_BANDS = (
    ("Underweight", 0.0, 18.5),
    ("Normal", 18.5, 25.0),
    ("Overweight", 25.0, 30.0),
    ("Obese", 30.0, 100.0),
)


def build_seed_rows() -> dict[str, list[tuple]]:
    """Build the seed rows for the five catalog tables, keyed by table name."""
    workout_types = list(enumerate(WORKOUT_TYPES, start=1))
    return {
        "dim_gym": [(gym_id, f"Gym {gym_id:02d}", "") for gym_id in QUOTA_GYM_IDS],
        "dim_workout_type": workout_types,
        "bridge_gym_workout": [
            (gym_id, type_id)
            for gym_id in QUOTA_GYM_IDS
            for type_id, name in workout_types
            if name not in EXCLUDED_TYPES_BY_GYM.get(gym_id, ())
        ],
        "dim_experience": list(enumerate(EXPERIENCE_LABELS, start=1)),
        "dim_bmi_category": [
            (category_id, *band) for category_id, band in enumerate(BMI_BANDS, start=1)
        ],
    }


def build_seed_catalogs(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the five seed catalog DataFrames, keyed by table name."""
    rows = build_seed_rows()
    return {
        spec.name: spark.createDataFrame(
            pa.table(list(zip(*rows[spec.name], strict=True)), names=spec.columns),
            spec.schema,
        )
        for spec in CATALOG_SPECS
    }
