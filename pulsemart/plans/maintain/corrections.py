"""Upsert corrections into the fact table.

``applied_corrections`` holds the latest correction applied to each session. Only newer corrections
are applied, so duplicate and out-of-order deliveries do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.model.feed import (
    IS_CORRECTION,
    validate_records,
    filter_invalid,
    get_latest_versions,
    filter_newer_versions,
    filter_valid,
)
from pulsemart.model.schema import FACT_SESSION
from pulsemart.operators.joins import build_id_range_filter, with_join_hint
from pulsemart.plans.maintain.target import (
    APPLIED_TABLE,
    REPAIRED_TABLE,
    start_next_release,
)
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize

REJECTED_TABLE = "rejected_corrections"

_MERGE_KEY = ["session_id"]


def upsert_session_corrections(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each corrected session.

    Invalid corrections go to ``rejected_corrections``. Returns the full fact table with each
    session's cumulative correction ``outcome``: kept, updated or inserted.
    """
    tables = open_tables(spark, source)
    release = start_next_release(tables, target)
    apply_corrections(release, tables["session_feed"])
    warehouse = release.publish()
    applied = warehouse[APPLIED_TABLE].select("session_id", "was_stored")
    outcome_expr = "CASE was_stored WHEN true THEN 'updated' WHEN false THEN 'inserted' ELSE 'kept' END"
    sessions = warehouse["fact_session"].join(
        with_join_hint(applied), "session_id", "left"
    )
    return sessions.selectExpr(*FACT_SESSION.columns, f"{outcome_expr} AS outcome")


def apply_corrections(
    release: Release,
    feed: DataFrame,
    deferred: bool = False,
    rewrite_follows: bool = False,
) -> None:
    """Validate the feed's corrections and apply them to a release.

    ``deferred`` is forwarded to both ``Release.upsert`` calls, ``rewrite_follows`` only to the one
    for the fact table.
    """
    corrections = feed.filter(IS_CORRECTION)
    validated = materialize(
        validate_records(corrections.distinct(), release.tables, like=corrections)
    )
    release.exclude(REJECTED_TABLE, filter_valid(validated).select("feed_id"))
    run_concurrently(
        release.spark,
        lambda: _upsert_latest_corrections(
            release, filter_valid(validated), deferred, rewrite_follows
        ),
        lambda: release.append_unseen(
            REJECTED_TABLE, filter_invalid(validated), ["feed_id"]
        ),
    )


def _upsert_latest_corrections(
    release: Release, corrections: DataFrame, deferred: bool, rewrite_follows: bool
) -> None:
    warehouse = release.tables
    latest = get_latest_versions(corrections, _MERGE_KEY)
    in_id_range = build_id_range_filter(corrections.select(_MERGE_KEY))
    empty_applied = latest.filter("false").selectExpr("*", "false AS was_stored")
    applied = warehouse.get(APPLIED_TABLE, empty_applied).filter(in_id_range)
    to_apply = materialize(filter_newer_versions(latest, applied, _MERGE_KEY))
    release.exclude(REPAIRED_TABLE, to_apply.select(_MERGE_KEY))

    # A small set of corrections is broadcast to avoid shuffling the fact table.
    sessions_in_range = warehouse["fact_session"].filter(in_id_range)
    matched = sessions_in_range.join(
        with_join_hint(to_apply.select(_MERGE_KEY)), _MERGE_KEY, "left_semi"
    )
    preexisting = matched.join(
        applied.filter("NOT was_stored"), _MERGE_KEY, "left_anti"
    )
    stored_flags = preexisting.selectExpr("session_id", "true AS was_stored")
    changes = to_apply.join(stored_flags, _MERGE_KEY, "left").fillna(
        False, "was_stored"
    )
    written = release.upsert(APPLIED_TABLE, changes, _MERGE_KEY, deferred)
    release.upsert("fact_session", written, _MERGE_KEY, deferred, rewrite_follows)
