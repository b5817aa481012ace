"""Record-level streaming jobs for ingestion, upserts and alerts."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.model.schema import (
    MEASURE_COLUMNS,
    PROFILE_COLUMNS,
    SESSION_CONTENT_COLUMNS,
)
from pulsemart.model.star import filter_not_offered, join_member
from pulsemart.plans.load.sessions import conform_records, rejected
from pulsemart.plans.maintain.corrections import apply_corrections
from pulsemart.plans.maintain.target import (
    APPLIED_TABLE,
    RELOADS_TABLE,
    import_missing_tables,
)
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, Tables
from pulsemart.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    with_deduplication,
    run_stream,
)

_EXTRACT, _FEED = "raw_sessions", "session_feed"


def stream_extract_ingest(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate and deduplicate incoming extract records, resolving their date and dimension keys.

    Returns ``accepted_records``. Rejected records go to ``refused_records`` with their reason.
    """
    name = "accepted_records"
    key_columns = [
        "row_id",
        "date_key",
        "workout_type_id",
        "experience_id",
        "bmi_category_id",
    ]

    def write_batch(release: Release, conformed_df: DataFrame, _: Tables) -> None:
        accepted_df = conformed_df.filter("reason IS NULL").select(
            *key_columns, *PROFILE_COLUMNS, *MEASURE_COLUMNS
        )
        run_concurrently(
            spark,
            lambda: release.append(name, accepted_df),
            lambda: release.append("refused_records", rejected(conformed_df)),
        )

    step = with_deduplication(name, "row_id", conform_records, write_batch)
    return run_stream(
        spark, source, target, pace, name=name, reads=_EXTRACT, step=step
    )[name]


def stream_session_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert corrections into the fact table, handling out-of-order arrival.

    Returns the current version of each corrected session with the ``feed_id`` of the applied
    correction. Incoming corrections are compared with those already applied, which discards both
    stale and duplicate records. Small batches do not rewrite any fact table files. After a reload,
    all corrections are reapplied.
    """

    def upsert_batch(release: Release, batch_df: DataFrame, tables: Tables) -> None:
        import_missing_tables(release, tables)
        apply_corrections(release, batch_df, deferred=True)

    reload_count = Release(spark, target).progress.get(RELOADS_TABLE, 0)
    warehouse = run_stream(
        spark,
        source,
        target,
        pace,
        name=APPLIED_TABLE,
        reads=_FEED,
        step=upsert_batch,
        generation=reload_count,
    )
    applied_df = warehouse[APPLIED_TABLE].select("session_id", "feed_id", "was_stored")
    corrected_df = warehouse["fact_session"].join(applied_df, "session_id")
    return corrected_df.select(*applied_df.columns, *SESSION_CONTENT_COLUMNS)


def stream_unoffered_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append records to ``unoffered_alerts`` if the member's gym does not offer the workout type."""
    name = "unoffered_alerts"

    def find_unoffered_records(batch_df: DataFrame, tables: Tables) -> DataFrame:
        records_df = join_member(batch_df.filter("workout_type_id IS NOT NULL"), tables)
        return filter_not_offered(records_df, tables).select(
            "feed_id", "batch_id", "sent_at", "member_id", "gym_id", "workout_type_id"
        )

    def write_alerts(release: Release, alerts_df: DataFrame, _: Tables) -> None:
        release.append(name, alerts_df)

    step = with_deduplication(name, "feed_id", find_unoffered_records, write_alerts)
    return run_stream(spark, source, target, pace, name=name, reads=_FEED, step=step)[
        name
    ]
