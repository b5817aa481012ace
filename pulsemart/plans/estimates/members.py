"""Distinct member estimates from HyperLogLog sketches, which can be merged without member IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.calendar import on_calendar
from pulsemart.model.star import OFFER_KEY, get_offered_pairs, join_member
from pulsemart.operators.joins import densify
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, open_tables

# 2**14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def approx_gym_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return session counts and estimated distinct members per offered (gym, workout type)."""
    tables = open_tables(spark, source)
    activity = (
        join_member(tables["fact_session"], tables)
        .groupBy(OFFER_KEY)
        .agg(*_summary_aggregates())
        .select(*OFFER_KEY, "sessions", _estimate_distinct_members(F.col("members")))
    )
    return densify(
        get_offered_pairs(tables), activity, OFFER_KEY, ["sessions", "members_estimate"]
    )


def approx_member_reach(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one sketch per gym and month to ``monthly_reach`` and roll them up for each period."""
    tables = open_tables(spark, source)
    sessions = join_member(tables["fact_session"].filter(on_calendar(tables)), tables)
    by_gym_month = sessions.groupBy(
        "gym_id", F.trunc("date_key", "month").alias("month_start")
    )
    release = Release(spark, target)
    release.replace("monthly_reach", by_gym_month.agg(*_summary_aggregates()))
    return estimate_reach_by_period(release.publish()["monthly_reach"])


def estimate_reach_by_period(monthly_reach: DataFrame) -> DataFrame:
    """Return session counts and estimated distinct members per gym by month, quarter and year.

    Rows with a null ``gym_id`` are chain-wide totals.
    """
    periods = F.expr(
        """explode(array(format_string('%d-%02d', year(month_start), month(month_start)),
                         format_string('%d-Q%d', year(month_start), quarter(month_start)),
                         string(year(month_start))))"""
    )
    return (
        monthly_reach.withColumn("period", periods)
        .groupingSets([["gym_id", "period"], ["period"]], "gym_id", "period")
        .agg(
            F.sum("sessions").alias("sessions"),
            _estimate_distinct_members(F.hll_union_agg("members")),
        )
    )


def _summary_aggregates() -> list[Column]:
    member_sketch = F.hll_sketch_agg("member_id", SKETCH_BITS)
    return [F.count("*").alias("sessions"), member_sketch.alias("members")]


def _estimate_distinct_members(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. After a self-union, it depends only
    # on the set of members and is unaffected by partitioning or repeat visits.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias("members_estimate")
