"""Summary tables that are updated incrementally as new sessions arrive.

Each batch is aggregated and merged with only the affected stored rows. A session is counted once
however late it arrives, so the results do not depend on arrival order, batching or restarts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.model.calendar import on_calendar
from pulsemart.model.feed import IS_NEW_SESSION, get_valid_records
from pulsemart.model.kpis import (
    MONTH_TYPE_KEY,
    merge_total_aggs,
    monthly_kpis,
    monthly_totals,
)
from pulsemart.model.schema import SESSION_CONTENT_COLUMNS
from pulsemart.model.star import with_type_name
from pulsemart.operators.joins import with_join_hint
from pulsemart.operators.ranking import top_k
from pulsemart.session import run_concurrently
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, Tables
from pulsemart.sources.workspace import materialize
from pulsemart.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    Step,
    with_deduplication,
    run_stream,
)

_FEED_TABLE = "session_feed"


def stream_monthly_kpis(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_monthly_kpis``: KPIs for new sessions by month and workout type."""
    name = "live_monthly_kpis"
    totals_name = "live_monthly_totals"

    def merge_batch(release: Release, sessions_df: DataFrame, tables: Tables) -> None:
        partials_df = _union_with_stored(
            monthly_totals(sessions_df, on_calendar(tables)), release, totals_name
        )
        totals_table = release.replace(
            totals_name, partials_df.groupBy(*MONTH_TYPE_KEY).agg(*merge_total_aggs())
        )
        release.replace(name, monthly_kpis(totals_table.read(spark), tables))

    input_columns = [
        "date_key",
        "workout_type_id",
        "calories",
        "duration_hours",
        "avg_bpm",
    ]
    step = _wrap_new_sessions_step(name, input_columns, merge_batch)
    return run_stream(
        spark, source, target, pace, name=name, reads=_FEED_TABLE, step=step
    )[name]


def stream_gym_weekly_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``gym_weekly_load``: sessions and hours per gym in seven-day windows sliding daily.

    Sessions are pre-aggregated by day, so only the daily totals are exploded into seven windows.
    """
    name = "gym_weekly_load"
    key_columns = ["gym_id", "window_start", "window_end"]

    def merge_batch(release: Release, sessions_df: DataFrame, _: Tables) -> None:
        partials_df = (
            sessions_df.groupBy("gym_id", "date_key")
            .agg(
                F.count("*").alias("sessions"),
                F.sum("duration_hours").alias("total_hours"),
            )
            .withColumn(
                "window_start", F.expr("explode(sequence(date_key - 6, date_key))")
            )
            .withColumn("window_end", F.date_add("window_start", 6))
            .drop("date_key")
        )
        totals_df = (
            _union_with_stored(partials_df, release, name, key_columns)
            .groupBy(key_columns)
            .agg(
                F.sum("sessions").alias("sessions"),
                F.sum("total_hours").alias("total_hours"),
            )
        )
        release.upsert(name, totals_df, key_columns)

    step = _wrap_new_sessions_step(
        name, ["gym_id", "date_key", "duration_hours"], merge_batch
    )
    return run_stream(
        spark, source, target, pace, name=name, reads=_FEED_TABLE, step=step
    )[name]


def stream_member_kpis(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_member_kpis``: each member's totals, best session and latest experience level.

    The table also stores ``last_feed_id``, the tiebreaker for the level among same-day sessions.
    """
    name = "live_member_kpis"

    def merge_batch(release: Release, sessions_df: DataFrame, _: Tables) -> None:
        partials_df = sessions_df.selectExpr(
            "member_id",
            "1L AS sessions",
            "calories AS total_calories",
            "calories AS best_calories",
            "date_key AS first_date",
            "date_key AS last_date",
            "experience_id",
            "feed_id AS last_feed_id",
        )
        latest = F.max(F.struct("last_date", "last_feed_id", "experience_id"))
        member_kpis_df = (
            _union_with_stored(partials_df, release, name, ["member_id"])
            .groupBy("member_id")
            .agg(
                F.sum("sessions").alias("sessions"),
                F.sum("total_calories").alias("total_calories"),
                F.max("best_calories").alias("best_calories"),
                F.min("first_date").alias("first_date"),
                *(
                    latest[c].alias(c)
                    for c in ("last_date", "experience_id", "last_feed_id")
                ),
            )
        )
        release.upsert(name, member_kpis_df, ["member_id"], deferred=True)

    step = _wrap_new_sessions_step(
        name, ["member_id", "date_key", "calories", "experience_id"], merge_batch
    )
    target_tables = run_stream(
        spark, source, target, pace, name=name, reads=_FEED_TABLE, step=step
    )
    return target_tables[name].drop("last_feed_id")


def stream_top_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    k: int = 5,
) -> DataFrame:
    """Maintain ``top_sessions_board``: the top k new sessions by calories per type, including ties.

    A session that drops out of the top k can never re-enter it, so each batch only needs to be
    ranked against the stored top k.
    """
    name = "top_sessions_board"
    columns = ["feed_id", "workout_type", "member_id", "calories"]

    def merge_batch(release: Release, sessions_df: DataFrame, tables: Tables) -> None:
        enriched_df = with_type_name(materialize(sessions_df), tables)
        candidates_df = _union_with_stored(enriched_df.select(columns), release, name)
        top_df = top_k(
            candidates_df, ["workout_type"], "calories", k, tables["dim_workout_type"]
        )
        release.replace(name, top_df.select(*columns, "rnk").hint("rebalance"))

    step = _wrap_new_sessions_step(
        name, ["workout_type_id", "member_id", "calories"], merge_batch
    )
    return run_stream(
        spark, source, target, pace, name=name, reads=_FEED_TABLE, step=step
    )[name]


def stream_training_spells(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    longest_break_days: int = 14,
) -> DataFrame:
    """Maintain ``training_spells``: each member's sessions grouped into periods of activity.

    A gap of more than ``longest_break_days`` starts a new spell. A late-arriving session may merge
    two stored spells into one.
    """
    name = "training_spells"

    def merge_batch(release: Release, sessions_df: DataFrame, _: Tables) -> None:
        daily_df = (
            sessions_df.groupBy("member_id", F.col("date_key").alias("first_date"))
            .agg(
                F.count("*").alias("sessions"),
                F.sum("calories").alias("total_calories"),
            )
            .withColumn("last_date", F.col("first_date"))
        )
        spells_df = _merge_spells(
            _union_with_stored(daily_df, release, name, ["member_id"]),
            longest_break_days,
        )
        release.upsert(name, spells_df, ["member_id"], deferred=True)

    step = _wrap_new_sessions_step(
        name, ["member_id", "date_key", "calories"], merge_batch
    )
    return run_stream(
        spark, source, target, pace, name=name, reads=_FEED_TABLE, step=step
    )[name]


def stream_daily_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    grace_days: int = 3,
) -> DataFrame:
    """Maintain ``daily_close``: daily totals, split into on-time and late sessions.

    Lateness is based on ``sent_at`` rather than processing time, so a replay gives the same results.
    Late sessions are also appended to ``late_sessions``.
    """
    name = "daily_close"
    is_late = f"delay_days > {grace_days}"
    metric_exprs = {
        "on_time_sessions": f"if({is_late}, 0L, 1L)",
        "on_time_calories": f"if({is_late}, 0, calories)",
        "late_sessions": f"if({is_late}, 1L, 0L)",
        "late_calories": f"if({is_late}, calories, 0)",
    }

    def merge_batch(release: Release, sessions_df: DataFrame, _: Tables) -> None:
        delay_days = F.datediff(F.col("sent_at").cast("date"), "date_key").cast(
            "bigint"
        )
        sessions_df = materialize(sessions_df.withColumn("delay_days", delay_days))
        select_exprs = (f"{expr} AS {column}" for column, expr in metric_exprs.items())
        partials_df = sessions_df.selectExpr(
            "date_key", *select_exprs, "delay_days AS max_delay_days"
        )
        daily_df = (
            _union_with_stored(partials_df, release, name)
            .groupBy("date_key")
            .agg(
                *(F.sum(column).alias(column) for column in metric_exprs),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )
        run_concurrently(
            spark,
            lambda: release.replace(name, daily_df),
            lambda: release.append("late_sessions", sessions_df.filter(is_late)),
        )

    step = _wrap_new_sessions_step(
        name, ["batch_id", "sent_at", *SESSION_CONTENT_COLUMNS], merge_batch
    )
    return run_stream(
        spark, source, target, pace, name=name, reads=_FEED_TABLE, step=step
    )[name]


def _wrap_new_sessions_step(name: str, columns: Sequence[str], step: Step) -> Step:
    """Wrap a step to receive valid, deduplicated new sessions with ``feed_id`` and ``columns``."""

    def select_new_sessions(batch_df: DataFrame, tables: Tables) -> DataFrame:
        return get_valid_records(batch_df.filter(IS_NEW_SESSION), tables).select(
            "feed_id", *columns
        )

    return with_deduplication(name, "feed_id", select_new_sessions, step)


def _union_with_stored(
    df: DataFrame, release: Release, name: str, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Union ``df`` with a table's stored rows, limited to those matching on ``join_keys`` if given."""
    if name not in release.tables:
        return df
    stored_df = release.tables[name].select(df.columns)
    if join_keys:
        df = materialize(df)
        stored_df = stored_df.join(
            with_join_hint(df.select(*join_keys).distinct()),
            list(join_keys),
            "left_semi",
        )
    return df.unionByName(stored_df)


def _merge_spells(spells_df: DataFrame, longest_break_days: int) -> DataFrame:
    """Merge each member's spells that overlap or are at most ``longest_break_days`` apart.

    The number of calendar days bounds the size of each member's window partition.
    """
    member_window = Window.partitionBy("member_id").orderBy("first_date", "last_date")
    previous_end = F.max("last_date").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells_df.withColumn(
            "after_break", F.datediff("first_date", previous_end) > longest_break_days
        )
        .withColumn("spell", F.count_if("after_break").over(member_window))
        .groupBy("member_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("sessions").alias("sessions"),
            F.sum("total_calories").alias("total_calories"),
        )
        .drop("spell")
    )
