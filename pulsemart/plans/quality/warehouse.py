"""Primary key, referential integrity and business rule checks for a stored warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.calendar import with_calendar
from pulsemart.model.schema import (
    BRIDGE_GYM_WORKOUT,
    DIM_MEMBER,
    FACT_SESSION,
    PROFILE_COLUMNS,
    WAREHOUSE_SPECS,
)
from pulsemart.model.star import join_bmi_bands, join_member
from pulsemart.operators.constraints import (
    audit_table,
    find_key_violations,
    explode_violations,
    violating_value,
)
from pulsemart.operators.joins import skew_aware_join
from pulsemart.operators.rules import TableSpec
from pulsemart.operators.summaries import stack_aggregates
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize

CHECKED_KEYS = {
    "raw_sessions": ("row_id",),
    "session_feed": ("feed_id",),
    **{
        spec.name: spec.primary_key
        for spec in (FACT_SESSION, DIM_MEMBER, BRIDGE_GYM_WORKOUT)
    },
}


def audit_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Count the violations of every declared rule in all eight tables; there should be none."""
    tables = with_calendar(open_tables(spark, source))
    return reduce(
        DataFrame.unionByName, [audit_table(spec, tables) for spec in WAREHOUSE_SPECS]
    )


def check_primary_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Check the primary keys of input and warehouse tables for nulls and duplicates.

    Invalid keys are written to ``<table>_bad_keys`` with their row counts.
    """
    tables = open_tables(spark, source)
    release = Release(spark, target)

    def check_table(name: str, key: tuple[str, ...]) -> DataFrame:
        bad_keys = release.replace(
            f"{name}_bad_keys", find_key_violations(tables[name], key)
        ).read(spark)
        row_count = tables[name].selectExpr("count(*) AS n")
        stats = row_count.unionByName(
            bad_keys.select("has_null", "rows"), allowMissingColumns=True
        )
        return stats.withColumn("table_name", F.lit(name))

    results = run_concurrently(
        spark, *(partial(check_table, *entry) for entry in CHECKED_KEYS.items())
    )
    release.publish()
    return (
        reduce(DataFrame.unionByName, results)
        .groupBy("table_name")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(if(has_null, rows, 0)) AS null_keys"),
            F.expr("count_if(NOT has_null) AS repeated_keys"),
            F.expr("sum(if(NOT has_null, rows - 1, 0)) AS surplus_rows"),
        )
        .withColumn("passed", F.expr("null_keys = 0 AND repeated_keys = 0"))
    )


def check_foreign_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count orphaned rows and distinct missing parent keys for each of the eight foreign keys.

    Orphaned rows are written to ``<table>_orphans`` with the foreign key they violate.
    """
    tables = with_calendar(open_tables(spark, source))
    release = Release(spark, target)

    def check_table(spec: TableSpec) -> DataFrame:
        orphans = explode_violations(tables[spec.name], spec.foreign_keys, tables)
        stored_orphans = release.replace(f"{spec.name}_orphans", orphans).read(spark)
        missing_keys = stored_orphans.groupBy(
            "rule", violating_value(spec.foreign_keys)
        ).count()
        aggs_by_column = {
            key.column: {
                "violations": f"coalesce(sum(if(rule = '{key.name}', count, 0)), 0)",
                "missing_keys": f"count_if(rule = '{key.name}')",
            }
            for key in spec.foreign_keys
        }
        summary = stack_aggregates(missing_keys, "child_column", aggs_by_column)
        return summary.selectExpr(f"'{spec.name}' AS child_table", "*")

    child_specs = [spec for spec in WAREHOUSE_SPECS if spec.foreign_keys]
    results = run_concurrently(
        spark, *(partial(check_table, spec) for spec in child_specs)
    )
    release.publish()
    return reduce(DataFrame.unionByName, results)


def check_unique_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate member profiles, each with its member ids as a comma-separated string.

    Ids are sorted and joined in blocks, so the final aggregation only concatenates the blocks.
    If a profile has too many members to fit in one string, use ``shared_profile_members``.
    """
    group_columns = [*PROFILE_COLUMNS, "members", "first_member_id"]
    sorted_ids = F.sort_array(F.collect_list("member_id")).cast("array<string>")
    return (
        shared_profile_members(spark, source)
        .groupBy(*group_columns, F.shiftright("member_id", 16).alias("block"))
        .agg(F.array_join(sorted_ids, ", ").alias("piece"))
        .groupBy(group_columns)
        .agg(F.expr("listagg(piece, ', ') WITHIN GROUP (ORDER BY block) AS member_ids"))
    )


def shared_profile_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per member with a duplicate profile, with the group's size and lowest id."""
    members = open_tables(spark, source)["dim_member"]
    duplicate_profiles = materialize(
        members.groupBy(*PROFILE_COLUMNS)
        .agg(F.count("*").alias("members"), F.min("member_id").alias("first_member_id"))
        .filter("members > 1")
    )
    return skew_aware_join(members, duplicate_profiles, PROFILE_COLUMNS).select(
        "member_id", "gym_id", *PROFILE_COLUMNS, "members", "first_member_id"
    )


def check_stored_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions whose stored BMI band does not match the member's BMI."""
    tables = open_tables(spark, source)
    sessions = tables["fact_session"].selectExpr(
        "session_id", "member_id", "bmi_category_id AS stored_category_id"
    )
    return (
        join_bmi_bands(
            join_member(sessions, tables, ["bmi"]), tables["dim_bmi_category"], "left"
        )
        .filter("stored_category_id IS DISTINCT FROM bmi_category_id")
        .selectExpr(
            "session_id",
            "member_id",
            "bmi",
            "stored_category_id",
            "bmi_category_id AS expected_category_id",
        )
    )
