"""Incremental refresh of the stored monthly summary, without re-aggregating the fact table.

``monthly_totals`` holds additive totals, so a refresh adds the feed's sessions and subtracts the
versions they supersede. ``summarized_records`` tracks the feed records that are currently included
in the summary but are not in the fact table.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.calendar import on_calendar
from pulsemart.model.feed import (
    IS_NEW_SESSION,
    get_latest_versions,
    filter_newer_versions,
    get_valid_records,
)
from pulsemart.model.kpis import (
    MONTH_TYPE_KEY,
    merge_total_aggs,
    monthly_kpis,
    monthly_totals,
)
from pulsemart.model.subtotals import get_subtotals_or_sessions
from pulsemart.operators.joins import (
    build_id_range_filter,
    with_join_hint,
    estimate_size_bytes,
)
from pulsemart.plans.maintain.target import APPENDED_TABLE, APPLIED_TABLE
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, Tables, open_tables
from pulsemart.sources.workspace import materialize

TOTALS_TABLE = "monthly_totals"
RECORDS_TABLE = "summarized_records"

_MEASURE_COLUMNS = ("calories", "duration_hours", "avg_bpm")
_CONTENT_COLUMNS = ("date_key", "workout_type_id", *_MEASURE_COLUMNS)

# New sessions are keyed by feed_id and corrections by session_id.
_MERGE_KEY = ["is_new", "record_id"]


def refresh_monthly_kpis(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Refresh the stored monthly KPIs with the feed's late-arriving sessions and corrections.

    The summary reflects the fact table as if the entire feed had been applied. The target's fact
    table is used if it exists, otherwise the source's. It is fully aggregated on the first run and
    whenever another job has changed it or the calendar. Reprocessing a record is a no-op.
    """
    tables = open_tables(spark, source)
    release = Release(spark, target)
    warehouse = release.tables if "fact_session" in release.tables else tables
    dimensions = tables | warehouse
    versions = get_valid_records(tables["session_feed"], dimensions).selectExpr(
        f"{IS_NEW_SESSION} AS is_new",
        "coalesce(session_id, feed_id) AS record_id",
        "sent_at",
        "feed_id",
        *_CONTENT_COLUMNS,
    )
    summarized = release.tables.get(RECORDS_TABLE, versions.filter("false"))
    if release.progress.get(TOTALS_TABLE) == _fingerprint_warehouse(dimensions):
        changes = materialize(
            filter_newer_versions(
                _get_unapplied_versions(versions, warehouse), summarized, _MERGE_KEY
            )
        )
    else:
        changes, _ = run_concurrently(
            spark,
            lambda: materialize(
                _get_unapplied_versions(versions.unionByName(summarized), warehouse)
            ),
            lambda: rebuild_summary(release, dimensions),
        )
    _merge_into_summary(release, dimensions, changes)
    return monthly_kpis(release.publish()[TOTALS_TABLE], dimensions)


def rebuild_summary(release: Release, warehouse: Tables) -> None:
    """Recompute the summary from the warehouse's current fact table."""
    sessions = get_subtotals_or_sessions(warehouse, "date_key", "workout_type_id")
    release.replace(TOTALS_TABLE, monthly_totals(sessions, on_calendar(warehouse)))
    release.drop(RECORDS_TABLE)
    release.progress[TOTALS_TABLE] = _fingerprint_warehouse(warehouse)


def _fingerprint_warehouse(warehouse: Tables) -> str:
    """Hash the location and size of the fact table and calendar, without reading any rows."""
    names = [name for name in ("fact_session", "dim_calendar") if name in warehouse]
    state = [
        (warehouse.locate(name), estimate_size_bytes(warehouse[name])) for name in names
    ]
    return sha256(repr(state).encode()).hexdigest()


def _get_unapplied_versions(versions: DataFrame, warehouse: Tables) -> DataFrame:
    """Return each session's latest version, unless it or a newer one has already been applied."""
    latest = get_latest_versions(versions, _MERGE_KEY)
    for tracking_table, is_new, id_column in (
        (APPENDED_TABLE, True, "feed_id"),
        (APPLIED_TABLE, False, "session_id"),
    ):
        if tracking_table in warehouse:
            key_exprs = [f"{is_new} AS is_new", f"{id_column} AS record_id"]
            latest = filter_newer_versions(
                latest,
                warehouse[tracking_table].selectExpr(*key_exprs, "*"),
                _MERGE_KEY,
            )
    return latest


def _merge_into_summary(
    release: Release, warehouse: Tables, changes: DataFrame
) -> None:
    stored_tables = release.tables
    calendar_filter = on_calendar(warehouse)
    summarized = stored_tables.get(RECORDS_TABLE, changes.filter("false"))
    newly_corrected_ids, previously_corrected_ids = (
        records.filter("NOT is_new").selectExpr("record_id AS session_id")
        for records in (changes, summarized)
    )
    # A correction supersedes its session's summarized feed record if any, otherwise the fact row.
    superseded = (
        warehouse["fact_session"]
        .filter(build_id_range_filter(newly_corrected_ids))
        .join(with_join_hint(newly_corrected_ids), "session_id", "left_semi")
        .join(previously_corrected_ids, "session_id", "left_anti")
        .select(*_CONTENT_COLUMNS)
        .unionByName(
            summarized.join(
                with_join_hint(changes.select(_MERGE_KEY)), _MERGE_KEY, "left_semi"
            ).select(*_CONTENT_COLUMNS)
        )
    )
    retractions = superseded.withColumns(
        {measure: -F.col(measure) for measure in _MEASURE_COLUMNS}
    )
    totals = (
        stored_tables[TOTALS_TABLE]
        .unionByName(monthly_totals(changes, calendar_filter))
        .unionByName(
            monthly_totals(retractions, calendar_filter).withColumn(
                "sessions", -F.col("sessions")
            )
        )
        .groupBy(*MONTH_TYPE_KEY)
        .agg(*merge_total_aggs())
        .filter("sessions > 0")
    )
    run_concurrently(
        release.spark,
        lambda: release.replace(TOTALS_TABLE, totals),
        lambda: release.upsert(RECORDS_TABLE, changes, _MERGE_KEY),
    )
