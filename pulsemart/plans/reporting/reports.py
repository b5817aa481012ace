"""The twelve standard reports, each sorted for display.

Sessions are aggregated by id first; dimension names are then joined to the small result.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.functions.exact import rounded_deviation
from pulsemart.functions.values import label_by_threshold
from pulsemart.model.calendar import with_calendar
from pulsemart.model.kpis import (
    session_count_sql,
    merge_total_aggs,
    total_aggs_for,
    with_kpis,
)
from pulsemart.model.star import (
    filter_not_offered,
    filter_known_types,
    join_catalog,
    join_member,
    with_type_name,
)
from pulsemart.model.subtotals import (
    get_top_calorie_candidates,
    get_subtotals_or_sessions,
    aggregate_totals_by,
)
from pulsemart.operators.joins import broadcast_if_small
from pulsemart.operators.ranking import top_k
from pulsemart.operators.summaries import summarize_tables
from pulsemart.plans.reporting.views import (
    get_enriched_offers,
    view_gym_kpis,
    view_member_kpis,
    view_monthly_kpis,
)
from pulsemart.sources.tables import Source, open_tables

# Tables whose row counts give a quick indication of whether a load succeeded.
COUNTED_TABLES = (
    "dim_member",
    "dim_workout_type",
    "dim_experience",
    "dim_bmi_category",
    "dim_calendar",
    "fact_session",
)


def report_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row counts of six warehouse tables as a sanity check after a load."""
    warehouse = open_tables(spark, source)
    tables = with_calendar(warehouse)
    tables_to_count = {name: tables[name] for name in COUNTED_TABLES}
    tables_to_count["fact_session"] = get_subtotals_or_sessions(warehouse)
    return summarize_tables(
        tables_to_count, "table_name", lambda df: [f"{session_count_sql(df)} AS n"]
    )


def report_global_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return session, calorie and duration KPIs for the entire fact table."""
    totals = aggregate_totals_by(open_tables(spark, source)).fillna(0, "sessions")
    return with_kpis(totals).select(
        "sessions", "total_calories", "avg_calories", "avg_duration_hours"
    )


def report_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean calories, duration and heart rate per workout type, highest calories first."""
    tables = open_tables(spark, source)
    totals = aggregate_totals_by(tables, "workout_type_id")
    return (
        with_kpis(with_type_name(totals, tables))
        .select(
            "workout_type", "sessions", "avg_calories", "avg_duration_hours", "avg_bpm"
        )
        .orderBy(F.desc("avg_calories"), "workout_type")
    )


def report_band_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions per BMI band and workout type, grouping unmatched ids under a null name."""
    tables = open_tables(spark, source)
    totals_by_id = aggregate_totals_by(tables, "bmi_category_id", "workout_type_id")
    with_band_name = join_catalog(totals_by_id, tables, "dim_bmi_category", "left")
    by_name = with_type_name(with_band_name, tables, "left").groupBy(
        "bmi_category", "workout_type"
    )
    return (
        with_kpis(by_name.agg(*merge_total_aggs()))
        .select("bmi_category", "workout_type", "sessions", "avg_calories")
        .orderBy("bmi_category", F.desc("sessions"), "workout_type")
    )


def report_intensity(
    spark: SparkSession, source: Source, moderate_bpm: int = 120, high_bpm: int = 150
) -> DataFrame:
    """Count sessions per workout type and heart-rate intensity (Low, Moderate or High)."""
    tables = open_tables(spark, source)
    intensity = label_by_threshold(
        "avg_bpm", [(moderate_bpm, "Low"), (high_bpm, "Moderate")], "High"
    )
    sessions = get_subtotals_or_sessions(tables, "workout_type_id", "avg_bpm")
    grouped = sessions.groupBy("workout_type_id", intensity.alias("intensity"))
    return (
        with_kpis(with_type_name(grouped.agg(*total_aggs_for(sessions)), tables))
        .select("workout_type", "intensity", "sessions", "avg_calories")
        .orderBy("workout_type", F.desc("sessions"), "intensity")
    )


def report_top_sessions(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the top ``k`` sessions by calories per type, including ties, for outlier review."""
    tables = open_tables(spark, source)
    columns = ("session_id", "workout_type_id", "calories", "duration_hours")
    sessions = filter_known_types(
        get_top_calorie_candidates(tables, k, *columns), tables
    )
    top_sessions = top_k(
        sessions, ["workout_type_id"], "calories", k, tables["dim_workout_type"]
    )
    return (
        with_type_name(top_sessions, tables)
        .select("session_id", "workout_type", "calories", "duration_hours", "rnk")
        # orderBy samples its input, so shuffle first to avoid scanning the fact table twice.
        .repartition("session_id")
        .orderBy("workout_type", "rnk", "session_id")
    )


def report_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly KPI view sorted by month, then by total calories descending."""
    kpis = view_monthly_kpis(spark, source)
    return _add_line_numbers(
        kpis, "year", "month", F.desc("total_calories"), "workout_type"
    )


def report_above_type_mean(
    spark: SparkSession, source: Source, n: int = 20
) -> DataFrame:
    """Return the ``n`` sessions furthest above the mean calories of their workout type."""
    tables = open_tables(spark, source)
    sessions = tables["fact_session"]
    totals = with_type_name(aggregate_totals_by(tables, "workout_type_id"), tables)
    means = with_kpis(totals).selectExpr(
        "workout_type_id",
        "workout_type",
        "sessions",
        "calories_sum",
        "avg_calories AS avg_calories_same_type",
    )
    return (
        sessions.join(
            broadcast_if_small(means, tables["dim_workout_type"]), "workout_type_id"
        )
        .withColumn(
            "diff_vs_avg", rounded_deviation("calories", "calories_sum", "sessions")
        )
        .select(
            "session_id",
            "workout_type",
            "calories",
            "avg_calories_same_type",
            "diff_vs_avg",
        )
        .orderBy(F.desc("diff_vs_avg"), "session_id")
        .limit(n)
    )


def report_member_lookup(
    spark: SparkSession, source: Source, member_id: int = 1
) -> DataFrame:
    """Return one member's KPIs. The id filter is pushed down to both large table scans."""
    return view_member_kpis(spark, source).filter(F.col("member_id") == member_id)


def report_gym_offer(spark: SparkSession, source: Source) -> DataFrame:
    """Return each gym's workout types as a comma-separated string, ordered by type id."""
    return (
        get_enriched_offers(open_tables(spark, source))
        .groupBy("gym_id", "gym_name")
        .agg(
            F.expr(
                "listagg(workout_type, ', ') WITHIN GROUP (ORDER BY workout_type_id)"
            ).alias("workout_types_offered_norm")
        )
        .orderBy("gym_id")
    )


def report_invalid_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions whose workout type is not offered by the member's gym."""
    tables = open_tables(spark, source)
    sessions = join_member(
        get_subtotals_or_sessions(tables, "member_id", "workout_type_id"), tables
    )
    return filter_not_offered(sessions, tables).selectExpr(
        f"{session_count_sql(sessions)} AS invalid_sessions"
    )


def report_gym_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gym KPI view ranked by total calories within each workout type."""
    kpis = view_gym_kpis(spark, source)
    return _add_line_numbers(
        kpis, "workout_type", "rnk_total_calories_in_type", "gym_name"
    )


REPORTS = (
    report_row_counts,
    report_global_kpis,
    report_by_type,
    report_band_by_type,
    report_intensity,
    report_top_sessions,
    report_monthly_trend,
    report_above_type_mean,
    report_member_lookup,
    report_gym_offer,
    report_invalid_sessions,
    report_gym_leaderboard,
)


def _add_line_numbers(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Number rows in a single partition. Use only for reports bounded by small dimension tables."""
    line_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return report.select(line_number.alias("report_line"), "*").orderBy("report_line")
