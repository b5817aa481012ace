"""Extend the date range of the calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemart.model.calendar import (
    FIRST_DAY,
    YEAR,
    build_calendar,
    calendar_periods,
    on_calendar,
)
from pulsemart.model.schema import DIM_CALENDAR, SESSION_FEED_SCHEMA
from pulsemart.operators.constraints import enforce_constraints
from pulsemart.plans.maintain.append import REJECTED_TABLE, append_new_sessions
from pulsemart.plans.maintain.target import start_next_release
from pulsemart.plans.reporting.stored_views import (
    register_warehouse,
    save_view_definitions,
)
from pulsemart.sources.tables import Source, open_tables


def extend_calendar(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    last_day: date = date(YEAR + 1, 12, 31),
) -> DataFrame:
    """Extend ``dim_calendar`` through ``last_day`` and append the sessions that become valid.

    If the source has a feed, its new sessions are ingested first. All records in
    ``rejected_sessions`` are then retried against the extended calendar. A date after 2100 raises
    ``ConstraintError`` and changes nothing. Returns ``view_monthly_kpis``, now covering the added
    dates, as read from the published warehouse by a new Spark session.
    """
    tables = open_tables(spark, source)
    release = start_next_release(tables, target)
    if "dim_calendar" not in release.tables:
        release.replace("dim_calendar", build_calendar(spark))
    first_day = min(
        (start for start, _ in calendar_periods(release.tables)), default=FIRST_DAY
    )
    missing_dates = build_calendar(spark, first_day, last_day).filter(
        ~on_calendar(release.tables)
    )
    enforce_constraints([DIM_CALENDAR], {"dim_calendar": missing_dates})

    if "session_feed" in tables:
        append_new_sessions(release, tables["session_feed"])
    if not missing_dates.isEmpty():
        release.append("dim_calendar", missing_dates)
    if REJECTED_TABLE in release.tables:
        append_new_sessions(
            release, release.tables[REJECTED_TABLE].select(*SESSION_FEED_SCHEMA.names)
        )
    save_view_definitions(release)
    release.publish()

    reader_spark = spark.newSession()
    register_warehouse(reader_spark, str(release.folder))
    return reader_spark.table("view_monthly_kpis")
