"""Session KPI definitions shared by views, reports, stored summaries and streams.

KPIs are computed in two steps: first additive totals, which can be stored and merged, then the
rounded metrics derived from them. Spark prunes any totals that a query does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import month_of, year_of
from pulsemart.functions.exact import (
    exact_sum,
    merge_sums,
    rounded_integer_ratio,
    rounded_mean,
    rounded_sum,
)
from pulsemart.model.star import with_type_name
from pulsemart.sources.tables import Tables

MONTH_TYPE_KEY = ("year", "month", "workout_type_id")


def session_total_aggs() -> list[Column]:
    """Return the aggregate expressions that compute additive totals from session rows."""
    return [
        F.expr("count(*) AS sessions"),
        exact_sum("calories").alias("calories_sum"),
        exact_sum("duration_hours").alias("hours_sum"),
        F.expr("sum(avg_bpm) AS bpm_sum"),
    ]


def merge_total_aggs() -> list[Column]:
    """Return the aggregate expressions that merge pre-aggregated totals."""
    return [
        F.expr("sum(sessions) AS sessions"),
        merge_sums("calories_sum").alias("calories_sum"),
        merge_sums("hours_sum").alias("hours_sum"),
        F.expr("sum(bpm_sum) AS bpm_sum"),
    ]


def total_aggs_for(df: DataFrame) -> list[Column]:
    """Return the aggregate expressions that total ``df``, whether session-level or pre-aggregated."""
    return merge_total_aggs() if "sessions" in df.columns else session_total_aggs()


def session_count_sql(df: DataFrame) -> str:
    """Return a SQL aggregate that counts sessions in session-level or pre-aggregated rows."""
    return "coalesce(sum(sessions), 0)" if "sessions" in df.columns else "count(*)"


def kpi_columns() -> dict[str, Column]:
    """Return the expressions that derive rounded KPIs from totals, keyed by column name."""
    return {
        "total_calories": rounded_sum("calories_sum"),
        "avg_calories": rounded_mean("calories_sum", "sessions"),
        "avg_duration_hours": rounded_mean("hours_sum", "sessions"),
        "avg_bpm": rounded_integer_ratio("bpm_sum", "sessions", places=1),
    }


def with_kpis(totals: DataFrame) -> DataFrame:
    """Add the rounded KPI columns to aggregated totals."""
    return totals.withColumns(kpi_columns())


def monthly_totals(sessions: DataFrame, calendar_filter: Column) -> DataFrame:
    """Aggregate the sessions matching ``calendar_filter`` by month and ``workout_type_id``."""
    return (
        sessions.filter(calendar_filter)
        .withColumns({"year": year_of("date_key"), "month": month_of("date_key")})
        .groupBy(*MONTH_TYPE_KEY)
        .agg(*total_aggs_for(sessions))
    )


def monthly_kpis(totals: DataFrame, tables: Tables) -> DataFrame:
    """Compute KPIs from monthly totals for each workout type in the catalog."""
    return with_kpis(with_type_name(totals, tables)).selectExpr(
        "year",
        "month",
        "workout_type",
        "sessions",
        "total_calories",
        "avg_calories AS avg_calories_per_session",
        "avg_duration_hours",
        "avg_bpm",
    )
