"""Full warehouse rebuilds. A failed or interrupted rebuild leaves the previous warehouse intact."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.calendar import build_calendar, with_calendar
from pulsemart.model.schema import (
    DIM_CALENDAR,
    DIM_MEMBER,
    FACT_SESSION,
    WAREHOUSE_SPECS,
)
from pulsemart.model.star import OFFER_KEY, join_member
from pulsemart.operators.constraints import enforce_constraints
from pulsemart.operators.joins import broadcast_if_small
from pulsemart.operators.rules import Check
from pulsemart.plans.load.catalogs import write_catalogs
from pulsemart.plans.load.ingest import stage_extract
from pulsemart.plans.load.sessions import load_extract
from pulsemart.plans.reporting.pack import write_reports
from pulsemart.plans.reporting.stored_views import save_view_definitions
from pulsemart.plans.reporting.views import register_views
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, Tables, open_tables


def warehouse_rebuild(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    merge_repeated_offers: bool = False,
) -> DataFrame:
    """Rebuild the eight tables and three views from the typed extract and the catalogs.

    Returns each published object with its row count and, for the fact table and the views, its
    session count. Those four session counts must match. Duplicate offers fail the load unless
    ``merge_repeated_offers`` is set.
    """
    warehouse = rebuild_warehouse(
        Release(spark, target), open_tables(spark, source), merge_repeated_offers
    )
    warehouse_tables = {spec.name: warehouse[spec.name] for spec in WAREHOUSE_SPECS}
    count_dfs = []
    for name, df in (warehouse_tables | register_views(spark, warehouse)).items():
        sessions_sql = "sessions" if "sessions" in df.columns else "bigint(NULL)"
        sessions_sql = "1L" if name == "fact_session" else sessions_sql
        name_sql = f"'{name}' AS object_name"
        count_dfs.append(
            df.selectExpr(name_sql, "1L AS n", f"{sessions_sql} AS sessions")
        )
        # Add a zero-count row so empty tables and views still appear in the result.
        count_dfs.append(
            spark.sql(
                f"SELECT {name_sql}, 0, 0 * {sessions_sql} FROM VALUES (0) AS t(sessions)"
            )
        )
    sums = [F.sum(column).alias(column) for column in ("n", "sessions")]
    return reduce(DataFrame.union, count_dfs).groupBy("object_name").agg(*sums)


def extract_to_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    merge_repeated_offers: bool = False,
) -> DataFrame:
    """Run end to end: stage the CSV extract, rebuild the warehouse and publish the twelve reports.

    Returns the new warehouse's gym KPIs, as published in the leaderboard report.
    """
    tables = open_tables(spark, source)
    release = Release(spark, target)
    stage_extract(release, tables["extract_lines"])
    staged = Tables(spark, {"raw_sessions": release.tables.locate("raw_sessions")})
    warehouse = rebuild_warehouse(release, tables | staged, merge_repeated_offers)
    reports = write_reports(warehouse, str(release.folder))
    return reports["report_gym_leaderboard"].drop("report_line")


def rebuild_warehouse(
    release: Release, inputs: Tables, merge_repeated_offers: bool = False
) -> Tables:
    """Rewrite the eight tables and publish them only if they satisfy all constraints."""
    spark = release.spark
    run_concurrently(
        spark,
        lambda: write_catalogs(release, inputs, merge_repeated_offers),
        lambda: release.replace("dim_calendar", build_calendar(spark)),
        lambda: load_extract(release, inputs),
    )
    enforce_star_constraints(release.tables)
    save_view_definitions(release)
    return release.publish()


def enforce_star_constraints(warehouse: Tables) -> None:
    """Raise ``ConstraintError`` if the calendar, a member or a session violates a constraint.

    In addition to the declared constraints, a session's gym must offer its workout type. A single
    join to ``dim_member`` covers both that check and the member foreign key.
    """
    offers = warehouse["bridge_gym_workout"].withColumn("offered", F.lit(True))
    sessions = join_member(warehouse["fact_session"], warehouse, how="left")
    sessions = sessions.join(broadcast_if_small(offers), OFFER_KEY, "left")
    joined_spec = replace(
        FACT_SESSION,
        foreign_keys=tuple(
            key for key in FACT_SESSION.foreign_keys if key.column != "member_id"
        ),
        checks=(
            *FACT_SESSION.checks,
            Check("member_id:reference", "member_id IS NULL OR gym_id IS NOT NULL"),
            Check("workout_type_id:offered", "gym_id IS NULL OR offered IS NOT NULL"),
        ),
    )
    specs = [DIM_CALENDAR, DIM_MEMBER, joined_spec]
    enforce_constraints(specs, with_calendar(warehouse), {"fact_session": sessions})
