"""Member churn prediction and gym demand forecasting.

Both jobs are backtests: they predict from a past cutoff date and return the actuals alongside the
predictions. No data from the cutoff date onward leaks into a model.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.functions.dates import count_days, explode_date_range, weekday_of
from pulsemart.model.calendar import FIRST_DAY, LAST_DAY, YEAR, in_date_range
from pulsemart.model.star import join_member
from pulsemart.operators.joins import densify
from pulsemart.plans.learning.features import MAX_ITERATIONS, require_convergence
from pulsemart.sources.tables import Source, open_tables
from pulsemart.sources.workspace import materialize

# A gym's level is its mean over this trailing window. Whole weeks avoid weekday bias.
_LEVEL_WINDOW_DAYS = 28

# Prior weight of the chain-wide weekly seasonality, in sessions per gym and weekday.
_CHAIN_SEASONALITY_WEIGHT = 100


def predict_member_lapse(
    spark: SparkSession,
    source: Source,
    start: date = date(YEAR, 10, 1),
    end: date = LAST_DAY,
    max_rounds: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each previously active member's risk of having no sessions in a period.

    ``lapsed`` holds the actual outcome. A logistic regression on recency and frequency is trained
    on the preceding period of equal length. If the training set is empty, every risk is 0.5. The
    job fails if the fit does not converge within ``max_rounds``.
    """
    tables = open_tables(spark, source)
    train_period = (
        start - timedelta(days=count_days(start, end)),
        start - timedelta(days=1),
    )
    members = materialize(
        tables["fact_session"]
        .filter(in_date_range(FIRST_DAY, end))
        .groupBy("member_id")
        .agg(
            _aggregate_member_history(*train_period).alias("past"),
            _aggregate_member_history(start, end).alias("now"),
        )
        .join(tables["dim_member"], "member_id", "left_semi")
    )

    def build_dataset(history_column: str) -> DataFrame:
        features = F.expr(
            """array(log1p(sessions), log1p(last_month), log1p(last_quarter),
                     log1p(days_away), days_away / 100, days_away / days_known)"""
        )
        active_members = members.select("member_id", f"{history_column}.*").filter(
            "sessions > 0"
        )
        return active_members.withColumn("features", array_to_vector(features))

    train_df = build_dataset("past").withColumn("label", F.col("lapsed").cast("double"))
    if train_df.isEmpty():
        scored_df = build_dataset("now").withColumn("risk", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=max_rounds, tol=1e-4).fit(
            train_df
        )
        require_convergence(model.summary.totalIterations, max_rounds)
        risk = vector_to_array(F.col("probability"))[1]
        scored_df = model.transform(build_dataset("now")).withColumn("risk", risk)
    # Round off floating-point noise, which depends on the order in which partitions were summed.
    return scored_df.selectExpr(
        "member_id",
        "sessions AS earlier_sessions",
        "lapsed",
        "round(risk, 6) AS lapse_risk",
    )


def forecast_gym_sessions(
    spark: SparkSession,
    source: Source,
    start: date = date(YEAR, 12, 1),
    end: date = LAST_DAY,
) -> DataFrame:
    """Forecast each gym's daily session count for a period and return it with the actuals.

    The forecast is the gym's recent level times its weekly seasonality. A low-volume gym's own
    seasonality is mostly noise, so it is shrunk towards the chain-wide seasonality.
    """
    tables = open_tables(spark, source)
    gym_day_key = ["gym_id", "date_key"]
    sessions = join_member(
        tables["fact_session"].filter(in_date_range(FIRST_DAY, end)), tables
    )
    daily_counts = sessions.groupBy(gym_day_key).agg(
        F.count("*").alias("actual_sessions")
    )
    date_spine = tables["dim_gym"].select(
        "gym_id", explode_date_range(FIRST_DAY, end).alias("date_key")
    )

    past_count = F.when(F.col("date_key") < start, F.col("actual_sessions"))
    recent_count = F.when(
        F.col("date_key") >= start - timedelta(days=_LEVEL_WINDOW_DAYS), past_count
    )
    by_gym = Window.partitionBy("gym_id")
    by_weekday = Window.partitionBy("weekday")
    by_gym_weekday = Window.partitionBy("gym_id", "weekday")
    daily_mean = F.when(past_count.isNotNull(), F.avg(past_count).over(by_gym))
    chain_seasonality = F.try_divide(
        F.sum(past_count).over(by_weekday), F.sum("if_even").over(by_weekday)
    )
    seasonality = (
        F.sum(past_count).over(by_gym_weekday)
        + _CHAIN_SEASONALITY_WEIGHT * chain_seasonality
    ) / (F.sum("if_even").over(by_gym_weekday) + _CHAIN_SEASONALITY_WEIGHT)
    forecast = F.coalesce(F.col("level") * seasonality, F.lit(0.0))
    return (
        densify(date_spine, daily_counts, gym_day_key, ["actual_sessions"])
        .withColumn("weekday", weekday_of("date_key"))
        .withColumns({"level": F.avg(recent_count).over(by_gym), "if_even": daily_mean})
        .select(*gym_day_key, "actual_sessions", forecast.alias("forecast_sessions"))
        .filter(in_date_range(start, end))
    )


def _aggregate_member_history(start: date, end: date) -> Column:
    """Aggregate a member's activity before a period, and whether they lapsed in it, into a struct."""
    days_ago = f"datediff(DATE '{start}', date_key)"
    return F.expr(f"""struct(
            count_if({days_ago} > 0) AS sessions,
            count_if({days_ago} > 0 AND {days_ago} <= 30) AS last_month,
            count_if({days_ago} > 0 AND {days_ago} <= 90) AS last_quarter,
            min(if({days_ago} > 0, {days_ago}, NULL)) AS days_away,
            max({days_ago}) AS days_known,
            count_if({days_ago} <= 0 AND date_key <= DATE '{end}') = 0 AS lapsed)""")
