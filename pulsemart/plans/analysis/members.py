"""Member demographics and training behavior.

Sessions are aggregated by member before any join, so a hot key, such as a membership card shared
by many people, does not skew the join.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.dates import count_calendar_weeks
from pulsemart.functions.exact import (
    exact_sum,
    merge_sums,
    rounded_integer_ratio,
    rounded_ratio,
)
from pulsemart.model.calendar import LAST_DAY, YEAR, on_calendar
from pulsemart.model.star import (
    get_member_gyms,
    join_bmi_bands,
    join_catalog,
    with_type_name,
)
from pulsemart.operators.joins import broadcast_if_small, densify
from pulsemart.operators.proximity import cluster_by_proximity
from pulsemart.sources.tables import Source, open_tables


def idle_members(
    spark: SparkSession,
    source: Source,
    start: date = date(YEAR, 10, 1),
    end: date = LAST_DAY,
) -> DataFrame:
    """Return members inactive in the date range, with their prior session count and last visit."""
    tables = open_tables(spark, source)
    history = (
        tables["fact_session"]
        .filter(F.col("date_key") <= end)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("earlier_sessions"), F.max("date_key").alias("last_date")
        )
    )
    members = densify(
        get_member_gyms(tables), history, ["member_id"], ["earlier_sessions"]
    )
    return members.filter(F.isnull("last_date") | (F.col("last_date") < start))


def member_type_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List the workout types each member has tried and the untried types offered at their gym."""
    tables = open_tables(spark, source)
    types_agg = F.expr("sort_array(collect_set(struct(workout_type_id, workout_type)))")
    member_types = (
        tables["fact_session"].select("member_id", "workout_type_id").distinct()
    )
    tried = (
        with_type_name(member_types, tables)
        .groupBy("member_id")
        .agg(types_agg.alias("done"))
    )
    offers = tables["bridge_gym_workout"]
    offered = (
        with_type_name(offers, tables).groupBy("gym_id").agg(types_agg.alias("offered"))
    )

    def format_type_names(column: str) -> str:
        return f"if(size({column}) > 0, array_join({column}.workout_type, ', '), NULL)"

    return (
        get_member_gyms(tables)
        .join(tried, "member_id", "left")
        .join(broadcast_if_small(offered, offers), "gym_id", "left")
        .withColumn(
            "untried", F.expr("if(done IS NULL, offered, array_except(offered, done))")
        )
        .selectExpr(
            "member_id",
            "gym_id",
            f"{format_type_names('done')} AS types_done",
            f"{format_type_names('untried')} AS types_untried",
        )
    )


def declared_vs_actual_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each member's latest declared training days per week with their actual attendance."""
    tables = open_tables(spark, source)
    return (
        tables["fact_session"]
        .filter(on_calendar(tables))
        .groupBy("member_id", "date_key")
        .agg(F.max_by("days_per_week", "session_id").alias("declared_days"))
        .groupBy("member_id")
        .agg(
            F.max_by("declared_days", "date_key").alias("declared_days"),
            F.count("*").alias("active_days"),
            F.min("date_key").alias("first_date"),
            F.max("date_key").alias("last_date"),
        )
        .join(tables["dim_member"], "member_id", "left_semi")
        .withColumn("weeks", count_calendar_weeks("first_date", "last_date"))
        .withColumn(
            "actual_days", rounded_integer_ratio("active_days", "weeks", places=2)
        )
        .drop("first_date", "last_date")
    )


def experience_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize calorie burn, water intake and heart rates by experience, gender and age decade."""
    tables = open_tables(spark, source)
    float_cols = ("calories", "water_liters", "duration_hours")
    integer_cols = ("resting_bpm", "max_bpm")
    group_totals = (
        tables["fact_session"]
        .groupBy("member_id", "experience_id")
        .agg(
            F.count("*").alias("sessions"),
            *(F.sum(column).alias(column) for column in integer_cols),
            *(exact_sum(column).alias(column) for column in float_cols),
        )
        .join(tables["dim_member"], "member_id")
        .groupBy("experience_id", "gender", F.expr("age - pmod(age, 10) AS age_group"))
        .agg(
            F.count("*").alias("members"),
            *(F.sum(column).alias(column) for column in ("sessions", *integer_cols)),
            *(merge_sums(column).alias(column) for column in float_cols),
        )
    )
    return join_catalog(group_totals, tables, "dim_experience").select(
        F.col("label").alias("experience"),
        "gender",
        "age_group",
        "sessions",
        "members",
        rounded_ratio("calories", "duration_hours").alias("calories_per_hour"),
        rounded_ratio("water_liters", "duration_hours").alias("water_per_hour"),
        rounded_integer_ratio("resting_bpm", "sessions", places=1).alias(
            "avg_resting_bpm"
        ),
        rounded_integer_ratio("max_bpm", "sessions", places=1).alias("avg_max_bpm"),
    )


def band_by_scheme(spark: SparkSession, source: Source) -> DataFrame:
    """Match members to draft BMI bands, which may have gaps, overlaps or no upper bound."""
    tables = open_tables(spark, source)
    member_bands = join_bmi_bands(tables["dim_member"], tables["draft_bmi_bands"])
    return member_bands.select("member_id", "draft_id", "scheme", "bmi_category", "bmi")


def link_drifting_profiles(
    spark: SparkSession,
    source: Source,
    weight_tolerance: Decimal = Decimal("0.5"),
    fat_tolerance: Decimal = Decimal("0.3"),
) -> DataFrame:
    """Cluster likely duplicate members, using each cluster's lowest member ID as ``person_id``.

    Any small profile change, such as a new weigh-in, creates a new member. Members with the same
    gender, age and height are linked if their weight and body fat are within the tolerances. Links
    are transitive.
    """
    clusters = cluster_by_proximity(
        open_tables(spark, source)["dim_member"],
        "member_id",
        equal=["gender", "age", "height_m"],
        x=("weight_kg", weight_tolerance),
        y=("fat_pct", fat_tolerance),
    )
    return clusters.withColumnRenamed("group_id", "person_id")
