"""Gym performance metrics over time.

Each job aggregates sessions to a grid of gyms by day or month, and window functions run only on
the aggregated data. Daily jobs cover the stored calendar; monthly jobs cover a single ``year``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.functions.dates import explode_date_range, month_of, weekday_of
from pulsemart.functions.exact import (
    rounded_integer_ratio,
    rounded_mean,
    rounded_ratio,
    rounded_sum,
    running_sum,
    subtract_sums,
)
from pulsemart.model.calendar import (
    FIRST_DAY,
    YEAR,
    calendar_periods,
    in_date_range,
    explode_calendar_days,
    in_year,
    on_calendar,
    with_calendar,
)
from pulsemart.model.kpis import merge_total_aggs, session_total_aggs, with_kpis
from pulsemart.model.star import (
    OFFER_KEY,
    get_member_gyms,
    filter_not_offered,
    filter_known_types,
    get_offered_pairs,
    join_catalog,
    join_member,
    with_type_name,
)
from pulsemart.operators.joins import densify
from pulsemart.sources.tables import Source, Tables, open_tables


def calendar_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return chain-wide sessions and calories per calendar day, including days with no sessions."""
    tables = open_tables(spark, source)
    calendar = with_calendar(tables)["dim_calendar"]
    sessions = tables["fact_session"].filter(on_calendar(tables))
    daily_kpis = with_kpis(sessions.groupBy("date_key").agg(*session_total_aggs()))
    return densify(
        calendar, daily_kpis, ["date_key"], ["sessions", "total_calories"]
    ).select(*calendar.columns, "sessions", "total_calories", "avg_calories")


def daily_offer_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions, members and calories per offered (gym, workout type) and calendar day."""
    tables = open_tables(spark, source)
    keys = ["date_key", *OFFER_KEY]
    activity = (
        join_member(tables["fact_session"].filter(on_calendar(tables)), tables)
        .groupBy(keys)
        .agg(F.count_distinct("member_id").alias("members"), *session_total_aggs())
    )
    grid = get_offered_pairs(tables).withColumn(
        "date_key", explode_calendar_days(tables)
    )
    metrics = ["sessions", "members", "total_calories"]
    return densify(grid, with_kpis(activity), keys, metrics).select(
        *keys, *metrics, "avg_calories"
    )


def gym_monthly_change(
    spark: SparkSession, source: Source, year: int = YEAR
) -> DataFrame:
    """Return each gym's monthly calories, year-to-date total and month-over-month change."""
    tables = open_tables(spark, source)
    totals = _aggregate_by_gym(
        tables, in_year(year), month_of("date_key").alias("month")
    )
    grid = tables["dim_gym"].selectExpr("gym_id", "explode(sequence(1L, 12L)) AS month")
    gym_window = Window.partitionBy("gym_id").orderBy("month")
    return (
        densify(grid, totals, ["gym_id", "month"], ["sessions"])
        .withColumn("before", F.lag("calories_sum").over(gym_window))
        .withColumn("ytd", running_sum("calories_sum", gym_window))
        .withColumn("change", subtract_sums("calories_sum", "before"))
        .select(
            "gym_id",
            "month",
            "sessions",
            F.zeroifnull(rounded_sum("calories_sum")).alias("total_calories"),
            F.zeroifnull(rounded_sum("ytd")).alias("calories_ytd"),
            rounded_ratio("change", "before", times=100).alias("change_pct"),
        )
    )


def weekday_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each gym's average daily sessions and hours by weekday (0 = Sunday, 6 = Saturday).

    Days with no sessions are included in the averages.
    """
    tables = open_tables(spark, source)
    weekday = weekday_of("date_key").alias("weekday")
    grid = (
        tables["dim_gym"]
        .withColumn("date_key", explode_calendar_days(tables))
        .groupBy("gym_id", weekday)
        .agg(F.count("*").alias("calendar_days"))
    )
    hours_per_day = F.coalesce(rounded_mean("hours_sum", "calendar_days"), F.lit(0.0))
    totals = _aggregate_by_gym(tables, on_calendar(tables), weekday)
    return densify(grid, totals, ["gym_id", "weekday"], ["sessions"]).select(
        *grid.columns,
        "sessions",
        rounded_integer_ratio("sessions", "calendar_days", places=2).alias(
            "sessions_per_day"
        ),
        hours_per_day.alias("hours_per_day"),
    )


def kpi_subtotals(spark: SparkSession, source: Source, year: int = YEAR) -> DataFrame:
    """Return a cube of sessions, distinct members and calories by gym, workout type and month.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for gym, 2 for type, 1 for month.
    Each member belongs to one gym, so distinct counts are additive across gyms and only type and
    month need grouping sets at the member level.
    """
    tables = open_tables(spark, source)
    members = join_catalog(get_member_gyms(tables), tables, "dim_gym", "left_semi")
    member_keys = ["member_id", "gym_id"]
    cube_cols = ["workout_type_id", "month"]
    subsets = [cube_cols, cube_cols[:1], cube_cols[1:], []]
    gym_totals = (
        filter_known_types(tables["fact_session"].filter(in_year(year)), tables)
        .groupBy("member_id", "workout_type_id", month_of("date_key").alias("month"))
        .agg(*session_total_aggs())
        # Co-locate each member's rows so their subtotals are final before the next shuffle.
        .repartition("member_id")
        .join(members, "member_id")
        .groupingSets(
            [[*member_keys, *subset] for subset in subsets], *member_keys, *cube_cols
        )
        .agg(*merge_total_aggs())
        .groupBy("gym_id", *cube_cols)
        .agg(F.count("*").alias("members"), *merge_total_aggs())
    )
    grouped = gym_totals.groupingSets(
        [["gym_id", *cube_cols], cube_cols], "gym_id", *cube_cols
    )
    subtotals = grouped.agg(F.sum("members").alias("members"), *merge_total_aggs())
    level_expr = "nvl2(gym_id, 0L, 4) + nvl2(workout_type_id, 0, 2) + nvl2(month, 0, 1)"
    return with_kpis(with_type_name(subtotals, tables, "left")).selectExpr(
        f"{level_expr} AS rollup_level",
        "gym_id",
        "workout_type",
        "month",
        "sessions",
        "members",
        "total_calories",
        "avg_calories",
    )


def rolling_active_members(
    spark: SparkSession, source: Source, spans: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Return exact distinct member counts per gym and day over trailing windows of ``spans`` days.

    Each visit opens an active interval that closes at the end of the span or at the member's next
    visit, whichever comes first. A running sum of start and end events then gives the distinct
    count without duplicating each visit into every window that contains it.
    """
    tables = open_tables(spark, source)
    periods = calendar_periods(tables) or [(FIRST_DAY, FIRST_DAY)]
    start = periods[0][0] - timedelta(days=max(spans) - 1)
    end = periods[-1][1]
    next_visit = F.lead("date_key").over(
        Window.partitionBy("member_id").orderBy("date_key")
    )
    visits = (
        tables["fact_session"]
        .filter(in_date_range(start, end))
        .select("member_id", "date_key")
        .distinct()
        .withColumn(
            "gap", F.least(F.datediff(next_visit, "date_key"), F.lit(max(spans)))
        )
        .join(get_member_gyms(tables), "member_id")
        .groupBy("gym_id", "date_key", "gap")
        .count()
    )
    events = ", ".join(
        f"{span}, date_key, count, {span}, date_add(date_key, least(gap, {span})), -count"
        for span in spans
    )
    span_cols = {f"active_{span}d": span for span in spans}
    daily_deltas = (
        visits.selectExpr(
            "gym_id", f"stack({2 * len(spans)}, {events}) AS (span, date_key, n)"
        )
        .groupBy("gym_id", "date_key")
        .agg(
            *(
                F.expr(f"sum(if(span = {span}, n, 0)) AS {name}")
                for name, span in span_cols.items()
            )
        )
    )
    grid = tables["dim_gym"].select(
        "gym_id", explode_date_range(start, end).alias("date_key")
    )
    cumulative_window = Window.partitionBy("gym_id").orderBy("date_key")
    return (
        densify(grid, daily_deltas, grid.columns, list(span_cols))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in span_cols})
        .filter(on_calendar(tables))
    )


def cohort_retention(
    spark: SparkSession, source: Source, year: int = YEAR
) -> DataFrame:
    """Return monthly retention per gym, with cohorts based on the first active month in ``year``.

    Each member's active months are encoded as a bitmask in a single aggregation.
    """
    tables = open_tables(spark, source)
    monthly_count_exprs = ", ".join(
        f"sum(getbit(months, {month}))" for month in range(1, 13)
    )
    cohort_keys = ["gym_id", "cohort_month"]
    return (
        tables["fact_session"]
        .filter(in_year(year))
        .groupBy("member_id")
        .agg(
            F.min(month_of("date_key")).alias("cohort_month"),
            F.expr("bit_or(shiftleft(1, month(date_key))) AS months"),
        )
        .join(get_member_gyms(tables), "member_id")
        .groupBy(cohort_keys)
        .agg(
            F.count("*").alias("cohort_members"),
            F.expr(f"array({monthly_count_exprs}) AS active"),
        )
        .withColumn("months_since", F.expr("explode(sequence(0L, 12 - cohort_month))"))
        .withColumn(
            "active_members", F.expr("active[int(cohort_month + months_since) - 1]")
        )
        .selectExpr(
            *cohort_keys,
            "months_since",
            "cohort_members",
            "active_members",
            "active_members / cohort_members AS retention",
        )
    )


def top_members_per_gym(
    spark: SparkSession, source: Source, k: int = 5, year: int = YEAR
) -> DataFrame:
    """Return the top ``k`` members by calories burned per gym and month, including ties.

    Spark pushes the rank limit down before the shuffle, so even for a large gym only each task's
    top members are shuffled.
    """
    tables = open_tables(spark, source)
    totals = (
        tables["fact_session"]
        .filter(in_year(year))
        .groupBy("member_id", month_of("date_key").alias("month"))
        .agg(*session_total_aggs())
    )
    rank_window = Window.partitionBy("gym_id", "month").orderBy(
        F.desc("total_calories")
    )
    return (
        with_kpis(totals)
        .join(get_member_gyms(tables), "member_id")
        .select("gym_id", "month", "member_id", "sessions", "total_calories")
        .withColumn("rnk", F.rank().over(rank_window))
        .filter(F.col("rnk") <= k)
        .withColumn("rnk", F.col("rnk").cast("bigint"))
    )


def unoffered_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return each gym's member demand for workout types it does not offer and could add.

    ``session_pct`` is the type's percentage of all sessions of known types by the gym's members.
    """
    tables = open_tables(spark, source)
    demand = (
        filter_known_types(tables["fact_session"], tables)
        .groupBy("member_id", "workout_type_id")
        .count()
        .join(get_member_gyms(tables), "member_id")
        .groupBy(OFFER_KEY)
        .agg(F.sum("count").alias("sessions"), F.count("*").alias("members"))
        .withColumn(
            "gym_sessions", F.sum("sessions").over(Window.partitionBy("gym_id"))
        )
        .withColumn("hundredfold", 100 * F.col("sessions"))
        .withColumn(
            "session_pct",
            rounded_integer_ratio("hundredfold", "gym_sessions", places=2),
        )
    )
    unmet = with_type_name(
        join_catalog(filter_not_offered(demand, tables), tables, "dim_gym"), tables
    )
    return unmet.select(
        "gym_id", "gym_name", "workout_type", "sessions", "members", "session_pct"
    )


def _aggregate_by_gym(tables: Tables, condition: Column, period: Column) -> DataFrame:
    """Aggregate the sessions matching ``condition`` by the member's gym and ``period``."""
    sessions = join_member(tables["fact_session"].filter(condition), tables)
    return sessions.groupBy("gym_id", period).agg(*session_total_aggs())
