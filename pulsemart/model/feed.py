"""Validation and version resolution for incoming fact table records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.model.calendar import with_calendar
from pulsemart.model.schema import FACT_SESSION
from pulsemart.model.star import join_member
from pulsemart.operators.constraints import (
    BROKEN_RULES_COL,
    check_rows,
    is_valid,
    get_valid_rows,
)
from pulsemart.operators.rules import with_not_null_rules
from pulsemart.sources.tables import Tables

IS_NEW_SESSION = "session_id IS NULL"
IS_CORRECTION = "session_id IS NOT NULL"

# The fact table's rules, except those on the primary key, which a new session does not have yet.
FEED_RULES = with_not_null_rules([*FACT_SESSION.foreign_keys, *FACT_SESSION.checks])

# Sort key for the versions of a session: a greater value means a newer version.
_VERSION_EXPR = "struct(sent_at, feed_id)"


def validate_records(
    records: DataFrame, tables: Tables, like: DataFrame | None = None
) -> DataFrame:
    """Add ``broken_rules`` to feed records. ``like`` is forwarded to ``skew_aware_join``."""
    return check_rows(records, FEED_RULES, with_calendar(tables), like)


def get_valid_records(records: DataFrame, tables: Tables) -> DataFrame:
    """Return the feed records that pass validation, enriched with the member's ``gym_id``."""
    # The inner join both looks up the gym and enforces the member foreign key.
    remaining_rules = [
        rule for rule in FEED_RULES if rule.name != "member_id:reference"
    ]
    return get_valid_rows(
        join_member(records, tables), remaining_rules, with_calendar(tables)
    )


def filter_valid(checked_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, dropping ``broken_rules``."""
    return checked_df.filter(is_valid()).drop(BROKEN_RULES_COL)


def filter_invalid(checked_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their ``broken_rules``."""
    return checked_df.filter(~is_valid())


def get_latest_versions(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest record per key.

    Uses an aggregate so that sessions with many corrections are reduced map-side.
    """
    latest = F.expr(
        f"max_by(struct({', '.join(records.columns)}), {_VERSION_EXPR}) AS latest"
    )
    return records.groupBy(*key_cols).agg(latest).select("latest.*")


def filter_newer_versions(
    incoming_df: DataFrame, current_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming records that have a new key or are newer than the current version.

    Both inputs must have one row per key.
    """
    current_versions = current_df.selectExpr(*key_cols, f"{_VERSION_EXPR} AS _in_force")
    is_newer = f"_in_force IS NULL OR {_VERSION_EXPR} > _in_force"
    return (
        incoming_df.join(current_versions, list(key_cols), "left")
        .filter(is_newer)
        .select(incoming_df.columns)
    )
