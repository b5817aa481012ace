"""Restore the integrity of members and sessions. Changes to both are published atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.calendar import with_calendar
from pulsemart.model.schema import DIM_MEMBER, FACT_SESSION, PROFILE_COLUMNS
from pulsemart.model.star import OFFER_KEY, filter_not_offered
from pulsemart.operators.constraints import BROKEN_RULES_COL, get_invalid_rows
from pulsemart.operators.joins import broadcast_if_small, densify, skew_aware_join
from pulsemart.operators.rules import TableSpec
from pulsemart.plans.maintain.target import start_next_release
from pulsemart.session import run_concurrently
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize


def quarantine_orphan_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine members with an unknown gym, then sessions that violate any foreign key.

    The rows move to ``orphaned_members`` and ``orphaned_sessions``. Returns each row's table,
    ``id`` and ``broken_columns``; ``cascaded`` flags sessions whose member this run quarantined.
    """
    release = start_next_release(open_tables(spark, source), target)

    def quarantine_orphans(spec: TableSpec, quarantine_table: str) -> DataFrame:
        tables = with_calendar(release.tables)
        invalid_df = get_invalid_rows(tables[spec.name], spec.foreign_keys, tables)
        orphans = release.append(quarantine_table, invalid_df).read(spark)
        release.exclude(spec.name, orphans.select(*spec.primary_key))
        return orphans.selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.primary_key[0]} AS id",
            f"replace({BROKEN_RULES_COL}, ':reference') AS broken_columns",
            "member_id",
        )

    members = quarantine_orphans(DIM_MEMBER, "orphaned_members")
    sessions = quarantine_orphans(FACT_SESSION, "orphaned_sessions")
    release.publish()
    cascade_flags = members.selectExpr("member_id", "true AS cascaded")
    sessions = skew_aware_join(sessions, cascade_flags, ["member_id"], "left")
    quarantined = members.unionByName(sessions, allowMissingColumns=True)
    return quarantined.fillna(False, "cascaded").drop("member_id")


def merge_duplicate_members(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate members by profile, keeping the lowest id and reassigning sessions to it.

    Returns each removed member with the surviving member, the number of ``moved_sessions``, and how
    many of those have a workout type offered by the old gym but not the new one. The same rows are
    appended to ``merged_members``.
    """
    release = start_next_release(open_tables(spark, source), target)
    warehouse = release.tables
    members = warehouse["dim_member"]
    duplicate_groups = materialize(
        members.groupBy(*PROFILE_COLUMNS)
        .agg(
            F.min("member_id").alias("kept_member_id"),
            F.min_by("gym_id", "member_id").alias("kept_gym_id"),
            F.count("*").alias("members"),
        )
        .filter("members > 1")
    )
    duplicates = materialize(
        skew_aware_join(members, duplicate_groups, PROFILE_COLUMNS)
        .filter("member_id <> kept_member_id")
        .select("member_id", "gym_id", "kept_member_id", "kept_gym_id")
    )
    moved_sessions = materialize(
        skew_aware_join(warehouse["fact_session"], duplicates, ["member_id"])
    )

    offered = moved_sessions.join(
        broadcast_if_small(warehouse["bridge_gym_workout"]), OFFER_KEY, "left_semi"
    )
    newly_unoffered = filter_not_offered(
        offered.withColumn("gym_id", F.col("kept_gym_id")), warehouse
    )
    merge_log = duplicates
    for count_col, sessions in {
        "moved_sessions": moved_sessions,
        "newly_unoffered": newly_unoffered,
    }.items():
        counts = sessions.groupBy("member_id").agg(F.count("*").alias(count_col))
        merge_log = densify(merge_log, counts, ["member_id"], [count_col])

    reassigned = moved_sessions.withColumn("member_id", F.col("kept_member_id"))
    written, *_ = run_concurrently(
        spark,
        lambda: release.append("merged_members", merge_log),
        lambda: release.exclude("dim_member", duplicates.select("member_id")),
        lambda: release.upsert("fact_session", reassigned, ["session_id"]),
    )
    release.publish()
    return written.read(spark)
