"""Approximate jobs that trade a small, documented error for less sorting and shuffling."""

from pulsemart.plans.estimates.extract import approx_gym_quota, approx_heavy_profiles
from pulsemart.plans.estimates.members import approx_gym_members, approx_member_reach
from pulsemart.plans.estimates.sessions import (
    approx_measure_percentiles,
    sample_sessions_stratified,
)

__all__ = [
    "approx_gym_members",
    "approx_gym_quota",
    "approx_heavy_profiles",
    "approx_measure_percentiles",
    "approx_member_reach",
    "sample_sessions_stratified",
]
