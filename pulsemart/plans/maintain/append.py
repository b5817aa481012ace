"""Append new sessions from the feed to the fact table.

An append writes only the new rows. They are also tracked with their feed metadata in
``appended_sessions``, which makes redelivery idempotent. Invalid records go to
``rejected_sessions`` and are retried by later appends, since a missing member may arrive late.
A record is removed from that table once it has been appended.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.feed import (
    IS_NEW_SESSION,
    validate_records,
    filter_invalid,
    filter_valid,
)
from pulsemart.model.schema import FACT_SESSION, SESSION_FEED_SCHEMA
from pulsemart.operators.constraints import (
    ConstraintError,
    enforce_primary_key,
    is_valid,
)
from pulsemart.operators.joins import densify, skew_aware_join
from pulsemart.operators.ordering import get_max_id, add_row_numbers
from pulsemart.plans.maintain.target import APPENDED_TABLE, start_next_release
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize

REJECTED_TABLE = "rejected_sessions"


def append_sessions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the feed's valid new sessions, assigning ids after the current maximum.

    Returns the sessions appended by this run, each with its ``feed_id``.
    """
    tables = open_tables(spark, source)
    release = start_next_release(tables, target)
    appended = append_new_sessions(release, tables["session_feed"])
    release.publish()
    return appended.select("feed_id", *FACT_SESSION.columns)


def append_batches_atomic(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append each batch atomically, skipping any batch that contains an invalid new session.

    Returns the outcome of each batch that had pending sessions.
    """
    tables = open_tables(spark, source)
    release = start_next_release(tables, target)
    validated = materialize(validate_pending_sessions(release, tables["session_feed"]))
    batch_stats = materialize(
        validated.groupBy("batch_id").agg(
            F.count("*").alias("records"),
            F.count_if(~is_valid()).alias("invalid_records"),
            F.min(F.when(~is_valid(), F.col("feed_id"))).alias("first_invalid_feed_id"),
        )
    )
    invalid_batches = batch_stats.filter("invalid_records > 0").select("batch_id")
    accepted_df = skew_aware_join(
        filter_valid(validated), invalid_batches, ["batch_id"], "left_anti"
    )
    appended = _append_validated(
        release, materialize(accepted_df), filter_invalid(validated)
    )
    release.publish()
    appended_counts = appended.groupBy("batch_id").agg(F.count("*").alias("appended"))
    return densify(batch_stats, appended_counts, ["batch_id"], ["appended"])


def append_new_sessions(release: Release, feed: DataFrame) -> DataFrame:
    """Append the feed's valid new sessions to a release in ``feed_id`` order and return them."""
    validated = materialize(validate_pending_sessions(release, feed))
    return _append_validated(
        release, filter_valid(validated), filter_invalid(validated)
    )


def validate_pending_sessions(release: Release, feed: DataFrame) -> DataFrame:
    """Deduplicate and validate the new sessions not yet appended, adding ``broken_rules``."""
    warehouse = release.tables
    new_sessions = feed.filter(IS_NEW_SESSION)
    pending = new_sessions.distinct()
    if APPENDED_TABLE in warehouse:
        pending = pending.join(
            warehouse[APPENDED_TABLE].select("feed_id"), "feed_id", "left_anti"
        )
    return validate_records(pending, warehouse, like=new_sessions)


def assign_session_ids(
    release: Release, records: DataFrame, order_by: list[str]
) -> DataFrame:
    """Assign consecutive ``session_id`` values, starting after the highest stored id."""
    all_versions = release.tables.locate("fact_session").all_versions
    max_id = get_max_id(all_versions.read(release.spark), "session_id")
    return add_row_numbers(records, order_by, "session_id", max_id).rows


def add_sessions(release: Release, records: DataFrame) -> DataFrame:
    """Append records with assigned ids to ``appended_sessions`` and the fact table in one write."""
    appended = release.append(
        APPENDED_TABLE, records.select(*SESSION_FEED_SCHEMA.names)
    )
    release.append("fact_session", appended)
    return appended.read(release.spark)


def _append_validated(
    release: Release, accepted_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    had_rejected_table = REJECTED_TABLE in release.tables
    appended, _ = run_concurrently(
        release.spark,
        lambda: add_sessions(
            release, assign_session_ids(release, accepted_df, ["feed_id"])
        ),
        lambda: release.append_unseen(REJECTED_TABLE, rejected_df, ["feed_id"]),
    )
    _enforce_unique_ids(release)
    if had_rejected_table:
        release.exclude(REJECTED_TABLE, appended.select("feed_id"))
    return appended


def _enforce_unique_ids(release: Release) -> None:
    """Enforce the fact table's primary key.

    Ids that are unique within each layer are unique in the table, so checking the layers
    separately avoids joining them.
    """
    try:
        for layer in release.tables.locate("fact_session").layers:
            enforce_primary_key(FACT_SESSION, layer.read(release.spark))
    except ConstraintError:
        # A pending upsert may supersede the duplicates, so check the merged table.
        enforce_primary_key(FACT_SESSION, release.tables["fact_session"])
