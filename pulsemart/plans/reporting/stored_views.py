"""Persistent views whose SQL definitions are published with the warehouse tables.

No metastore is required. A new session loads the tables and views from the warehouse directory.
"""

import os

from pyspark.sql import Column, SparkSession

from pulsemart.model.calendar import with_calendar
from pulsemart.model.kpis import kpi_columns, merge_total_aggs, session_total_aggs
from pulsemart.model.schema import WAREHOUSE_SPECS
from pulsemart.sources.files import Location
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Manifest, Source, Tables, open_tables

_VIEWS_KEY = "views"


def save_view_definitions(release: Release) -> None:
    """Store the three KPI view definitions in a release, replacing any existing definitions."""
    release.progress[_VIEWS_KEY] = get_view_definitions()


def register_warehouse(spark: SparkSession, source: Source) -> None:
    """Register the current snapshot of a source's tables and stored views as temp views.

    A complete warehouse with no stored views defaults to the three KPI views.
    """
    tables = with_calendar(open_tables(spark, source))
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    views = (
        get_view_definitions()
        if all(spec.name in tables for spec in WAREHOUSE_SPECS)
        else {}
    )
    if not isinstance(source, Tables):
        views = Manifest.latest(Location(spark, os.fspath(source))).progress.get(
            _VIEWS_KEY, views
        )
    for name, definition in views.items():
        spark.sql(definition).createOrReplaceTempView(name)


def get_view_definitions() -> dict[str, str]:
    """Return the Spark SQL for the three KPI views over the eight warehouse tables."""

    def to_sql(*columns: Column) -> str:
        return ", ".join(column._jc.toString() for column in columns)

    totals_sql = to_sql(*session_total_aggs())
    merge_sql = to_sql(*merge_total_aggs())
    kpi_sql = {name: to_sql(column) for name, column in kpi_columns().items()}
    averages_sql = f"""{kpi_sql["avg_calories"]} AS avg_calories_per_session,
                {kpi_sql["avg_duration_hours"]} AS avg_duration_hours, {kpi_sql["avg_bpm"]} AS avg_bpm"""
    return {
        "view_monthly_kpis": f"""
            SELECT year, month, workout_type, sessions,
                   {kpi_sql["total_calories"]} AS total_calories, {averages_sql}
            FROM (SELECT year, month, workout_type_id, {totals_sql}
                  FROM fact_session JOIN dim_calendar USING (date_key) GROUP BY ALL)
            JOIN dim_workout_type USING (workout_type_id)""",
        "view_gym_kpis": f"""
            SELECT * EXCEPT (workout_type_id),
                   bigint(rank() OVER (PARTITION BY workout_type_id ORDER BY total_calories DESC))
                       AS rnk_total_calories_in_type,
                   bigint(rank() OVER (PARTITION BY workout_type_id ORDER BY sessions DESC))
                       AS rnk_sessions_in_type
            FROM (SELECT gym_id, gym_name, offered_types, workout_type_id, workout_type,
                         zeroifnull(sessions) AS sessions, zeroifnull(members) AS members,
                         zeroifnull({kpi_sql["total_calories"]}) AS total_calories, {averages_sql}
                  FROM (SELECT DISTINCT * FROM bridge_gym_workout)
                  JOIN dim_gym USING (gym_id) JOIN dim_workout_type USING (workout_type_id)
                  LEFT JOIN (SELECT gym_id, workout_type_id, count(*) AS members, {merge_sql}
                             FROM (SELECT member_id, workout_type_id, {totals_sql}
                                   FROM fact_session GROUP BY ALL)
                             JOIN dim_member USING (member_id) GROUP BY ALL)
                      USING (gym_id, workout_type_id))""",
        "view_member_kpis": f"""
            SELECT member_id, gym_id, gym_name, offered_types, gender, age, bmi, sessions,
                   {kpi_sql["total_calories"]} AS total_calories, {kpi_sql["avg_calories"]} AS avg_calories,
                   {kpi_sql["avg_duration_hours"]} AS avg_duration_hours,
                   {kpi_sql["avg_bpm"]} AS avg_avg_bpm
            FROM (SELECT member_id, {totals_sql} FROM fact_session GROUP BY ALL)
            JOIN dim_member USING (member_id) JOIN dim_gym USING (gym_id)""",
    }
