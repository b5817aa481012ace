"""Member derivation for an extract without member ids: each distinct profile is one member."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.values import quota_bucket
from pulsemart.model.schema import DIM_MEMBER, PROFILE_COLUMNS, PROFILE_RULES
from pulsemart.model.seeds import GYM_QUOTA_CUTS
from pulsemart.operators.conform import assign_dense_ids
from pulsemart.operators.constraints import get_invalid_rows, satisfies_rules
from pulsemart.operators.ordering import get_max_id, add_row_numbers
from pulsemart.operators.rules import with_not_null_rules
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize

VALID_PROFILE_RULES = with_not_null_rules(PROFILE_RULES)


def build_members(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build ``dim_member`` from the extract's valid profiles, assigning each an id and a gym by quota.

    Records with an invalid profile go to ``rejected_profiles`` with the rules they violate.
    """
    extract = open_tables(spark, source)["raw_sessions"]
    rejected_df = get_invalid_rows(extract, VALID_PROFILE_RULES).distinct()
    release = Release(spark, target)
    run_concurrently(
        spark,
        lambda: release.replace(
            "dim_member", create_members(get_valid_profiles(extract))
        ),
        lambda: release.replace("rejected_profiles", rejected_df),
    )
    return release.publish()["dim_member"]


def merge_new_members(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the extract's new valid profiles to ``dim_member``, preserving existing ids and gyms.

    Only the new members are written. Returns the whole dimension, with ``is_new`` flagging them.
    """
    tables = open_tables(spark, source)
    release = Release(spark, target)
    release.adopt(tables, ["dim_member"])
    max_id = add_new_members(release, tables["raw_sessions"])
    return release.publish()["dim_member"].withColumn(
        "is_new", F.col("member_id") > max_id
    )


def resolve_member_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a dense profile id to every extract record, before any cleaning.

    ``profile_rows`` is the number of records that would be merged into that member.
    """
    extract = open_tables(spark, source)["raw_sessions"]
    records = materialize(extract.select("row_id", *PROFILE_COLUMNS).distinct())
    resolved_df = assign_dense_ids(
        records, PROFILE_COLUMNS, "profile_id", "profile_rows"
    )
    return resolved_df.select("row_id", "profile_id", "profile_rows")


def add_new_members(release: Release, extract: DataFrame) -> int:
    """Append valid profiles not yet in ``dim_member``, and return the previous maximum member id."""
    existing_members = release.tables["dim_member"]
    max_id = get_max_id(existing_members, "member_id")
    existing_profiles = existing_members.select(*PROFILE_COLUMNS).distinct()
    new_profiles = get_valid_profiles(extract).join(
        existing_profiles, list(PROFILE_COLUMNS), "left_anti"
    )
    release.append("dim_member", create_members(new_profiles, max_id))
    return max_id


def get_valid_profiles(extract: DataFrame) -> DataFrame:
    """Return the distinct profiles that satisfy the profile rules, ignoring all other columns."""
    return (
        extract.filter(satisfies_rules(VALID_PROFILE_RULES))
        .select(*PROFILE_COLUMNS)
        .distinct()
    )


def create_members(profiles: DataFrame, id_offset: int = 0) -> DataFrame:
    """Create members from distinct profiles, with ids in profile order starting after ``id_offset``.

    Gyms are assigned in the same order: the first quota of members goes to gym 1, and so on.
    """
    numbered_df, row_count = add_row_numbers(
        materialize(profiles), PROFILE_COLUMNS, "position"
    )
    return numbered_df.withColumns(
        {
            "member_id": F.col("position") + id_offset,
            "gym_id": quota_bucket("position", row_count, GYM_QUOTA_CUTS),
        }
    ).select(*DIM_MEMBER.columns)
