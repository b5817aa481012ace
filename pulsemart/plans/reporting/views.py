"""The three KPI views. Each is also registered as a temp view named after its function."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.model.calendar import on_calendar
from pulsemart.model.kpis import (
    merge_total_aggs,
    monthly_kpis,
    monthly_totals,
    with_kpis,
)
from pulsemart.model.star import (
    OFFER_KEY,
    get_member_gyms,
    get_offered_pairs,
    join_catalog,
    with_type_name,
)
from pulsemart.model.subtotals import get_subtotals_or_sessions, aggregate_totals_by
from pulsemart.operators.joins import densify
from pulsemart.sources.tables import Source, Tables, open_tables

_registration_lock = Lock()


def view_monthly_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return KPIs per calendar month and workout type, omitting combinations with no sessions."""
    tables = open_tables(spark, source)
    sessions = get_subtotals_or_sessions(tables, "date_key", "workout_type_id")
    kpis = monthly_kpis(monthly_totals(sessions, on_calendar(tables)), tables)
    return _register_temp_view("view_monthly_kpis", kpis)


def view_gym_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return KPIs per offered (gym, workout type), ranked within type by calories and by sessions.

    Pairs with no sessions have zero counts and null averages. Sessions are pre-aggregated by member
    and type before the member join, which removes skew and replaces the distinct count with a plain
    count. The ranking windows only process catalog rows.
    """
    tables = open_tables(spark, source)
    activity = (
        aggregate_totals_by(tables, "member_id", "workout_type_id")
        .join(get_member_gyms(tables), "member_id")
        .groupBy(OFFER_KEY)
        .agg(F.count("*").alias("members"), *merge_total_aggs())
    )
    offer_kpis = densify(
        get_enriched_offers(tables),
        with_kpis(activity),
        OFFER_KEY,
        ["sessions", "members", "total_calories"],
    )
    type_window = Window.partitionBy("workout_type_id")
    rank_columns = {
        f"rnk_{measure}_in_type": F.rank()
        .over(type_window.orderBy(F.desc(measure)))
        .cast("bigint")
        for measure in ("total_calories", "sessions")
    }
    kpis = offer_kpis.withColumns(rank_columns).selectExpr(
        "gym_id",
        "gym_name",
        "offered_types",
        "workout_type",
        "sessions",
        "members",
        "total_calories",
        "avg_calories AS avg_calories_per_session",
        "avg_duration_hours",
        "avg_bpm",
        *rank_columns,
    )
    return _register_temp_view("view_gym_kpis", kpis)


def view_member_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the profile, gym and KPIs of each member with a session and a gym in ``dim_gym``."""
    tables = open_tables(spark, source)
    totals = aggregate_totals_by(tables, "member_id")
    members = with_kpis(totals).join(tables["dim_member"], "member_id")
    kpis = join_catalog(members, tables, "dim_gym").selectExpr(
        "member_id",
        "gym_id",
        "gym_name",
        "offered_types",
        "gender",
        "age",
        "bmi",
        "sessions",
        "total_calories",
        "avg_calories",
        "avg_duration_hours",
        "avg_bpm AS avg_avg_bpm",
    )
    return _register_temp_view("view_member_kpis", kpis)


VIEWS = (view_monthly_kpis, view_gym_kpis, view_member_kpis)


def register_views(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Create or replace the three KPI views over a warehouse and return them by name."""
    tables = open_tables(spark, source)
    return {view.__name__: view(spark, tables) for view in VIEWS}


def drop_views(spark: SparkSession) -> None:
    """Drop the three KPI views from the session if they exist."""
    for view in VIEWS:
        spark.catalog.dropTempView(view.__name__)


def get_enriched_offers(tables: Tables) -> DataFrame:
    """Return every offered (gym, workout type) pair joined to its dimension attributes."""
    return with_type_name(
        join_catalog(get_offered_pairs(tables), tables, "dim_gym"), tables
    )


def _register_temp_view(name: str, df: DataFrame) -> DataFrame:
    # Another thread may be registering the same view name for a different warehouse.
    with _registration_lock:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
