"""Incremental load of an extract into an existing warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.calendar import with_calendar
from pulsemart.model.schema import (
    DIM_MEMBER,
    FACT_SESSION,
    PROFILE_COLUMNS,
    SESSION_CONTENT_COLUMNS,
)
from pulsemart.operators.constraints import enforce_constraints
from pulsemart.operators.ordering import get_max_id
from pulsemart.plans.load.members import add_new_members
from pulsemart.plans.load.sessions import (
    RECORD_KEY,
    to_loaded_records,
    resolve_dimension_keys,
    record_hash,
    split_valid_and_rejected,
)
from pulsemart.plans.maintain.target import LOADED_TABLE, start_next_release
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize

REJECTED_TABLE = "rejected_increments"


def load_extract_increment(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append an extract's members and sessions to the warehouse without modifying existing rows.

    A known profile keeps its gym and member id, using the lowest id if several members match.
    Records already in ``loaded_records`` are skipped, and those that cannot be loaded go to
    ``rejected_increments``. Returns one row per extract record, with either its rejection
    ``reason`` or its session, its gym and whether the load created its member.
    """
    tables = open_tables(spark, source)
    release = start_next_release(tables, target)
    extract = tables["raw_sessions"]
    max_session_id = get_max_id(release.tables["fact_session"], "session_id")
    max_member_id = add_new_members(release, extract)
    warehouse = release.tables
    first_member_aggs = [
        F.min("member_id").alias("member_id"),
        F.min_by("gym_id", "member_id").alias("gym_id"),
    ]
    members = materialize(
        warehouse["dim_member"].groupBy(*PROFILE_COLUMNS).agg(*first_member_aggs)
    )
    valid_df, rejected_df = split_valid_and_rejected(
        resolve_dimension_keys(extract, warehouse, members)
    )
    # Materialize the rejects: they are reused several times and spread across the whole extract.
    rejected_df = materialize(rejected_df.select("*", record_hash()))
    extract_keys = valid_df.select(RECORD_KEY).union(rejected_df.select(RECORD_KEY))
    if LOADED_TABLE in warehouse:
        valid_df, rejected_df = (
            df.join(warehouse[LOADED_TABLE], RECORD_KEY, "anti")
            for df in (valid_df, rejected_df)
        )
        valid_df = materialize(valid_df)

    appended = release.append(
        LOADED_TABLE, to_loaded_records(valid_df, max_session_id, max_member_id)
    )
    release.append("fact_session", appended)
    release.exclude(REJECTED_TABLE, valid_df.select(RECORD_KEY))
    release.append_unseen(REJECTED_TABLE, rejected_df, RECORD_KEY)
    loaded_df = appended.read(spark)
    new_rows = {
        "dim_member": warehouse["dim_member"].filter(
            F.col("member_id") > max_member_id
        ),
        "fact_session": loaded_df,
    }
    # Skip the profile uniqueness check: existing members may share a profile without failing the load.
    enforce_constraints(
        [replace(DIM_MEMBER, unique=()), FACT_SESSION],
        with_calendar(release.tables),
        new_rows,
    )
    release.publish()

    if LOADED_TABLE in warehouse:
        # Every row this load added is from the extract, so only earlier loads need the semi join.
        loaded_df = loaded_df.unionByName(
            warehouse[LOADED_TABLE].join(extract_keys, RECORD_KEY, "left_semi")
        )
    records = loaded_df.unionByName(
        rejected_df.select("row_id", "reason"), allowMissingColumns=True
    )
    outcome_columns = ["row_id", "reason", "session_id", "gym_id", "new_member"]
    return records.select(*outcome_columns, *SESSION_CONTENT_COLUMNS)
