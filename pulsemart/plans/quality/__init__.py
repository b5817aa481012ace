"""Data quality checks that report and persist violations without modifying their inputs."""

from pulsemart.plans.quality.inputs import (
    audit_feed_rules,
    check_allowed_values,
    check_band_bounds,
    check_band_coverage,
    check_not_null,
    check_ranges,
    check_row_consistency,
    profile_extract,
)
from pulsemart.plans.quality.warehouse import (
    audit_warehouse,
    check_foreign_keys,
    check_primary_keys,
    check_stored_bands,
    check_unique_profiles,
    shared_profile_members,
)

__all__ = [
    "audit_feed_rules",
    "audit_warehouse",
    "check_allowed_values",
    "check_band_bounds",
    "check_band_coverage",
    "check_foreign_keys",
    "check_not_null",
    "check_primary_keys",
    "check_ranges",
    "check_row_consistency",
    "check_stored_bands",
    "check_unique_profiles",
    "profile_extract",
    "shared_profile_members",
]
