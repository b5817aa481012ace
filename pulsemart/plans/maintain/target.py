"""Target warehouse setup and change-tracking state for the maintenance jobs."""

from pulsemart.model.schema import WAREHOUSE_SPECS
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Tables

# Tracking tables and the progress key that record which feed records are already in the fact table.
APPENDED_TABLE = "appended_sessions"
APPLIED_TABLE = "applied_corrections"
LOADED_TABLE = "loaded_records"
REPAIRED_TABLE = "repaired_sessions"
FINISHED_MONTHS_TABLE = "finished_months"

# Progress key for the number of full reloads of the fact table.
RELOADS_TABLE = "reloads"


def start_next_release(source: Tables, target: str | None) -> Release:
    """Start a release of the warehouse in ``target``, initializing it from the source if needed."""
    release = Release(source.spark, target)
    import_missing_tables(release, source)
    return release


def import_missing_tables(release: Release, source: Tables) -> None:
    """Import from the source any of the eight warehouse tables that the release is missing.

    If the fact table is imported, its tracking tables are imported with it.
    """
    if "fact_session" not in release.tables:
        release.adopt(
            source, [APPENDED_TABLE, APPLIED_TABLE, LOADED_TABLE, REPAIRED_TABLE]
        )
    release.adopt(source, [spec.name for spec in WAREHOUSE_SPECS])


def reset_feed_tracking(release: Release) -> None:
    """Clear feed tracking after a full reload, so no record is skipped as already applied."""
    for tracking_table in (APPENDED_TABLE, APPLIED_TABLE, REPAIRED_TABLE):
        release.drop(tracking_table)
    release.progress.pop(FINISHED_MONTHS_TABLE, None)
    release.progress[RELOADS_TABLE] = release.progress.get(RELOADS_TABLE, 0) + 1
