"""Machine learning jobs that train on all eligible warehouse rows and score on the executors."""

from pulsemart.plans.learning.anomalies import score_session_anomalies
from pulsemart.plans.learning.extract import impute_missing_calories, infer_workout_type
from pulsemart.plans.learning.outlook import forecast_gym_sessions, predict_member_lapse
from pulsemart.plans.learning.sessions import (
    fit_calorie_baseline,
    predict_experience_level,
)
from pulsemart.plans.learning.tastes import recommend_workout_types, segment_members

__all__ = [
    "fit_calorie_baseline",
    "forecast_gym_sessions",
    "impute_missing_calories",
    "infer_workout_type",
    "predict_experience_level",
    "predict_member_lapse",
    "recommend_workout_types",
    "score_session_anomalies",
    "segment_members",
]
