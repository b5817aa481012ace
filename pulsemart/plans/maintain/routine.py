"""End-to-end incremental update of an existing warehouse, from the feed to the reports."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.model.schema import FACT_SESSION
from pulsemart.model.subtotals import with_subtotals
from pulsemart.operators.joins import with_join_hint
from pulsemart.plans.maintain.append import append_new_sessions
from pulsemart.plans.maintain.corrections import apply_corrections
from pulsemart.plans.maintain.repair import repair_unoffered_types
from pulsemart.plans.maintain.summary import rebuild_summary
from pulsemart.plans.maintain.target import (
    APPENDED_TABLE,
    APPLIED_TABLE,
    REPAIRED_TABLE,
    start_next_release,
)
from pulsemart.plans.reporting.pack import add_reports
from pulsemart.plans.reporting.views import register_views
from pulsemart.sources.tables import Source, open_tables


def feed_to_reports(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the feed's corrections and new sessions, repair unoffered types and rebuild reports.

    The tables, the monthly summary and the twelve reports are published atomically, so they are
    always consistent. Returns the fact table with each session's lineage: its ``outcome`` (kept,
    updated, inserted or appended), its source ``feed_id`` and whether its type was ``repaired``.
    """
    tables = open_tables(spark, source)
    release = start_next_release(tables, target)
    # Defer the corrections so they are written to the fact table together with the repairs.
    apply_corrections(
        release, tables["session_feed"], deferred=True, rewrite_follows=True
    )
    append_new_sessions(release, tables["session_feed"])
    repair_unoffered_types(release)
    updated_tables = with_subtotals(release.tables)
    rebuild_summary(release, updated_tables)
    add_reports(release, updated_tables)
    warehouse = release.publish()
    # Re-register the report views on the published tables, as they must outlive the subtotals.
    register_views(spark, warehouse)

    audit_dfs = [
        warehouse[APPLIED_TABLE].selectExpr(
            "session_id", "feed_id AS corrected_by", "was_stored"
        ),
        warehouse[APPENDED_TABLE].selectExpr("session_id", "feed_id AS appended_by"),
        warehouse[REPAIRED_TABLE].select("session_id", "new_type_id"),
    ]
    sessions = warehouse["fact_session"]
    for audit_df in audit_dfs:
        sessions = sessions.join(with_join_hint(audit_df), "session_id", "left")
    return sessions.selectExpr(
        *FACT_SESSION.columns,
        """CASE WHEN was_stored THEN 'updated' WHEN NOT was_stored THEN 'inserted'
                WHEN appended_by IS NOT NULL THEN 'appended' ELSE 'kept' END AS outcome""",
        "coalesce(corrected_by, appended_by) AS feed_id",
        "new_type_id IS NOT NULL AS repaired",
    )
