"""Warehouse maintenance jobs: appends, corrections, summary refreshes and repairs.

These jobs update the warehouse in their ``target``. An empty target is initialized as a shallow
clone of the source warehouse, so no data files are copied regardless of its size.
"""

from pulsemart.plans.maintain.append import append_batches_atomic, append_sessions
from pulsemart.plans.maintain.backlog import append_backlog, resume_interrupted_append
from pulsemart.plans.maintain.calendar import extend_calendar
from pulsemart.plans.maintain.corrections import upsert_session_corrections
from pulsemart.plans.maintain.integrity import (
    merge_duplicate_members,
    quarantine_orphan_rows,
)
from pulsemart.plans.maintain.repair import (
    cluster_sessions_by_member,
    remove_reloaded_sessions,
    repair_unoffered_sessions,
)
from pulsemart.plans.maintain.routine import feed_to_reports
from pulsemart.plans.maintain.summary import refresh_monthly_kpis

__all__ = [
    "append_backlog",
    "append_batches_atomic",
    "append_sessions",
    "cluster_sessions_by_member",
    "extend_calendar",
    "feed_to_reports",
    "merge_duplicate_members",
    "quarantine_orphan_rows",
    "refresh_monthly_kpis",
    "remove_reloaded_sessions",
    "repair_unoffered_sessions",
    "resume_interrupted_append",
    "upsert_session_corrections",
]
