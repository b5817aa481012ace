"""Backfill a large backlog month by month, so that an interruption loses little work.

Each month's sessions, rejected records and checkpoint are published atomically. Rows written for
an unpublished month are not visible in any table.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.feed import IS_NEW_SESSION, filter_invalid, filter_valid
from pulsemart.plans.maintain.append import (
    REJECTED_TABLE,
    add_sessions,
    validate_pending_sessions,
    assign_session_ids,
)
from pulsemart.plans.maintain.target import (
    APPENDED_TABLE,
    FINISHED_MONTHS_TABLE,
    start_next_release,
)
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, Tables, open_tables
from pulsemart.sources.workspace import materialize

_SENT_MONTH = "trunc(date(sent_at), 'month')"


def append_backlog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the feed's new sessions by ``sent_at`` month, skipping finished months.

    A finished month is reprocessed if it has late-arriving records. Returns the stored outcome
    per month.
    """
    tables = open_tables(spark, source)
    release = start_next_release(tables, target)
    feed = tables["session_feed"]
    for _ in backfill_months(release, feed, find_pending_months(release, feed)):
        release.publish()
    return _count_outcomes_by_month(release.tables, feed)


def resume_interrupted_append(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Simulate a backfill failure between writing and publishing, then resume in a new run.

    The first run publishes ``stop_after`` months (half of them by default), writes the next month's
    rows and aborts before publishing them. The result matches that of an uninterrupted run.
    """
    tables = open_tables(spark, source)
    release = start_next_release(tables, target)
    feed = tables["session_feed"]
    months = find_pending_months(release, feed)
    months_to_publish = months[: len(months) // 2 if stop_after is None else stop_after]
    for month in backfill_months(release, feed, months[: len(months_to_publish) + 1]):
        if month in months_to_publish:
            release.publish()
    return append_backlog(spark, tables, str(release.folder))


def find_pending_months(release: Release, feed: DataFrame) -> list[date]:
    """Return the start dates of feed months that are unfinished or have late-arriving sessions."""
    finished_months = [
        date.fromisoformat(month)
        for month in release.progress.get(FINISHED_MONTHS_TABLE, [])
    ]
    new_sessions = feed.filter(IS_NEW_SESSION).selectExpr(
        "feed_id", f"{_SENT_MONTH} AS month"
    )
    late_arrivals = new_sessions.filter(F.col("month").isin(finished_months)).distinct()
    for table in release.tables.keys() & {APPENDED_TABLE, REJECTED_TABLE}:
        late_arrivals = late_arrivals.join(
            release.tables[table].select("feed_id"), "feed_id", "left_anti"
        )
    pending = new_sessions.filter(~F.col("month").isin(finished_months)).union(
        late_arrivals
    )
    return sorted(month for (month,) in pending.select("month").distinct().collect())


def backfill_months(
    release: Release, feed: DataFrame, months: list[date]
) -> Iterator[date]:
    """Append one month at a time to the release, yielding each so the caller can publish it.

    Validation and id assignment run once, and the results are partitioned by month so that each
    iteration reads only its own partition.
    """
    if not months:
        return
    backlog = feed.withColumn("sent_month", F.expr(_SENT_MONTH))
    backlog = backlog.filter(F.col("sent_month").isin(months))
    validated = materialize(
        validate_pending_sessions(release, backlog), partition_by=["sent_month"]
    )
    with_ids = assign_session_ids(
        release, filter_valid(validated), ["sent_month", "feed_id"]
    )
    sessions = materialize(with_ids, partition_by=["sent_month"])
    rejected_df = filter_invalid(validated)
    recovered_months = set()
    if REJECTED_TABLE in release.tables:
        previously_rejected = release.tables[REJECTED_TABLE].select("feed_id")
        rejected_df = materialize(
            rejected_df.join(previously_rejected, "feed_id", "left_anti"),
            ["sent_month"],
        )
        recovered = sessions.join(previously_rejected, "feed_id", "left_semi").select(
            "sent_month"
        )
        recovered_months = {month for (month,) in recovered.distinct().collect()}

    for month in months:
        in_month = F.col("sent_month") == month
        run_concurrently(
            release.spark,
            partial(add_sessions, release, sessions.filter(in_month)),
            partial(
                release.append,
                REJECTED_TABLE,
                rejected_df.filter(in_month).drop("sent_month"),
            ),
        )
        if month in recovered_months:
            release.exclude(REJECTED_TABLE, sessions.filter(in_month).select("feed_id"))
        finished_months = release.progress.get(FINISHED_MONTHS_TABLE, [])
        release.progress[FINISHED_MONTHS_TABLE] = sorted(
            {*finished_months, month.isoformat()}
        )
        yield month


def _count_outcomes_by_month(warehouse: Tables, feed: DataFrame) -> DataFrame:
    def read_outcomes(table: str) -> DataFrame:
        df = warehouse.get(table, feed.filter("false"))
        source_table_expr = f"'{table}' AS kept_in"
        return df.selectExpr(
            f"{_SENT_MONTH} AS sent_month", "calories", source_table_expr
        )

    return (
        read_outcomes(APPENDED_TABLE)
        .unionByName(read_outcomes(REJECTED_TABLE))
        .groupBy("sent_month")
        .agg(
            F.expr(f"count_if(kept_in = '{APPENDED_TABLE}') AS appended"),
            F.expr(f"count_if(kept_in = '{REJECTED_TABLE}') AS rejected"),
            F.expr(
                f"sum(if(kept_in = '{APPENDED_TABLE}', calories, 0)) AS total_calories"
            ),
        )
    )
