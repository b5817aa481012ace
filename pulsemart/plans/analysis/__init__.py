"""Exact exploratory analysis of gyms, members and sessions."""

from pulsemart.plans.analysis.gyms import (
    calendar_activity,
    cohort_retention,
    daily_offer_grid,
    gym_monthly_change,
    kpi_subtotals,
    rolling_active_members,
    top_members_per_gym,
    unoffered_demand,
    weekday_profile,
)
from pulsemart.plans.analysis.members import (
    band_by_scheme,
    declared_vs_actual_frequency,
    experience_demographics,
    idle_members,
    link_drifting_profiles,
    member_type_lists,
)
from pulsemart.plans.analysis.sessions import (
    calorie_fence_outliers,
    clip_calorie_outliers,
    measure_correlations,
    number_member_sessions,
    rank_all_sessions,
    session_deviations,
)

__all__ = [
    "band_by_scheme",
    "calendar_activity",
    "calorie_fence_outliers",
    "clip_calorie_outliers",
    "cohort_retention",
    "daily_offer_grid",
    "declared_vs_actual_frequency",
    "experience_demographics",
    "gym_monthly_change",
    "idle_members",
    "kpi_subtotals",
    "link_drifting_profiles",
    "measure_correlations",
    "member_type_lists",
    "number_member_sessions",
    "rank_all_sessions",
    "rolling_active_members",
    "session_deviations",
    "top_members_per_gym",
    "unoffered_demand",
    "weekday_profile",
]
