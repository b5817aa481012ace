"""Repair jobs for the fact table. Changed and removed rows are recorded in audit tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.schema import SESSION_CONTENT_COLUMNS
from pulsemart.model.star import filter_not_offered, join_member
from pulsemart.operators.conform import remap_to_allowed
from pulsemart.operators.joins import skew_aware_join
from pulsemart.plans.maintain.target import REPAIRED_TABLE, start_next_release
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize


def repair_unoffered_sessions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Remap sessions whose gym does not offer their workout type, using the load's remapping rule.

    Returns those sessions with their old and new types. If a gym offers no types, the new type is
    null and the session is unchanged. The original rows are saved in ``unoffered_sessions``.
    """
    release = start_next_release(open_tables(spark, source), target)
    repairs = repair_unoffered_types(release)
    release.publish()
    return repairs


def repair_unoffered_types(release: Release) -> DataFrame:
    """Remap unoffered workout types in a release and log each change in ``repaired_sessions``."""
    warehouse = release.tables
    unoffered = warehouse.locate("fact_session").search(
        release.spark,
        lambda sessions: filter_not_offered(
            join_member(sessions, warehouse), warehouse
        ),
    )
    offers = warehouse["bridge_gym_workout"]
    remapped = remap_to_allowed(
        unoffered,
        offers,
        "gym_id",
        "workout_type_id",
        ordinal="session_id",
        out="new_type_id",
    )
    repairs = release.replace("unoffered_sessions", remapped).read(release.spark)
    repairs = repairs.withColumnRenamed("workout_type_id", "old_type_id")
    audit_cols = ["session_id", "gym_id", "old_type_id", "new_type_id"]
    repaired = repairs.filter("new_type_id IS NOT NULL")
    release.upsert(REPAIRED_TABLE, repaired.select(audit_cols), ["session_id"])
    repaired = repaired.withColumnRenamed("new_type_id", "workout_type_id")
    release.upsert("fact_session", repaired, ["session_id"])
    return repairs.select(audit_cols)


def remove_reloaded_sessions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate reloaded sessions that differ only in ``session_id``, keeping the lowest id.

    Returns ``reloaded_sessions``: each removed id, the surviving id and the number of copies.
    """
    release = start_next_release(open_tables(spark, source), target)
    sessions = release.tables["fact_session"]
    duplicate_groups = materialize(
        sessions.groupBy(*SESSION_CONTENT_COLUMNS)
        .agg(F.min("session_id").alias("kept_session_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = (
        skew_aware_join(sessions, duplicate_groups, SESSION_CONTENT_COLUMNS)
        .filter("session_id <> kept_session_id")
        .select("session_id", "kept_session_id", "copies")
    )
    removed = release.replace("reloaded_sessions", duplicates).read(spark)
    release.exclude("fact_session", removed.select("session_id"))
    release.publish()
    return removed


def cluster_sessions_by_member(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rewrite the fact table sorted by member to enable Parquet data skipping.

    Member lookups then read only one or two files, and small files left by appends are compacted.
    The range partitioning key includes ``session_id``, so a heavily skewed member spans several
    files. Returns the rewritten table; its rows are unchanged.
    """
    release = start_next_release(open_tables(spark, source), target)
    sessions = release.tables["fact_session"]
    release.replace("fact_session", sessions.orderBy("member_id", "session_id"))
    return release.publish()["fact_session"]
