"""Views, reports and exports over a stored warehouse."""

from pulsemart.plans.reporting.pack import export_sessions_wide, publish_report_pack
from pulsemart.plans.reporting.reports import (
    report_above_type_mean,
    report_band_by_type,
    report_by_type,
    report_global_kpis,
    report_gym_leaderboard,
    report_gym_offer,
    report_intensity,
    report_invalid_sessions,
    report_member_lookup,
    report_monthly_trend,
    report_row_counts,
    report_top_sessions,
)
from pulsemart.plans.reporting.views import (
    view_gym_kpis,
    view_member_kpis,
    view_monthly_kpis,
)

__all__ = [
    "export_sessions_wide",
    "publish_report_pack",
    "report_above_type_mean",
    "report_band_by_type",
    "report_by_type",
    "report_global_kpis",
    "report_gym_leaderboard",
    "report_gym_offer",
    "report_intensity",
    "report_invalid_sessions",
    "report_member_lookup",
    "report_monthly_trend",
    "report_row_counts",
    "report_top_sessions",
    "view_gym_kpis",
    "view_member_kpis",
    "view_monthly_kpis",
]
