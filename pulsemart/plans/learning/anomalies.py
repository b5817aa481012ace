"""Anomaly scoring of sessions against per-member and per-workout-type baselines.

Each measure follows a random-effects model: each type has a mean, member means vary around it
with variance ``between``, and sessions vary around the member mean with variance ``within``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.star import with_type_name
from pulsemart.operators.joins import broadcast_if_small, skew_aware_join
from pulsemart.sources.tables import Source, Tables, open_tables
from pulsemart.sources.workspace import materialize

# Transform each measure so its distribution is roughly symmetric and independent of duration.
_SIGNALS = {
    "max_bpm": "double(max_bpm - avg_bpm)",
    "avg_bpm": "double(avg_bpm)",
    "resting_bpm": "double(resting_bpm)",
    "duration_hours": "ln(duration_hours)",
    "calories": "log1p(calories / duration_hours)",
    "water_liters": "log1p(water_liters / duration_hours)",
    "days_per_week": "double(days_per_week)",
}
_RATE_SIGNALS = ("calories", "water_liters")

# For measures that also feed other signals: the change in those per unit change in their own.
_CROSS_SIGNAL_EFFECTS = {
    "avg_bpm": {"max_bpm": "-1"},
    "duration_hours": {
        name: f"expm1(-({name} + {name}_mean) / 2)" for name in _RATE_SIGNALS
    },
}
_MEMBER_TYPE_KEY = ["member_id", "workout_type_id"]


def score_session_anomalies(
    spark: SparkSession, source: Source, review_above: float = 5.0
) -> DataFrame:
    """Score how unusual each session is for its member and workout type, across all measures.

    A measure's expected value is the member's leave-one-out mean for that type, shrunk towards the
    type mean; fewer sessions mean more shrinkage. Members missing from ``dim_member`` are compared
    with the type baseline only, and types missing from the catalog are pooled into one group.

    ``anomaly_score`` is the root mean square of the seven z-scores, so about 1 is normal.
    ``main_measure`` is the measure whose correction would lower the score most: a wrong duration,
    for example, also distorts calories and water per hour. ``main_deviation`` is its standardized
    deviation, and ``needs_review`` flags sessions where its magnitude exceeds ``review_above``.
    """
    tables = open_tables(spark, source)
    sessions = tables["fact_session"].selectExpr(
        "session_id",
        *_MEMBER_TYPE_KEY,
        *(f"{signal} AS {name}" for name, signal in _SIGNALS.items()),
    )
    member_stats = materialize(_compute_member_type_stats(sessions, tables))
    baselines = broadcast_if_small(
        _compute_type_baselines(member_stats, tables), tables["dim_workout_type"]
    )
    abs_scores = F.array(*map(F.abs, _SIGNALS))
    mean_square = sum(F.col(f"{name}_off") ** 2 for name in _SIGNALS) / len(_SIGNALS)
    return (
        with_type_name(
            skew_aware_join(sessions, member_stats, _MEMBER_TYPE_KEY), tables, "left"
        )
        .join(baselines, F.expr("workout_type <=> norm_of"))
        .withColumns({f"{name}_unit": _predictive_stddev(name) for name in _SIGNALS})
        .withColumns({f"{name}_off": _deviation(name) for name in _SIGNALS})
        .withColumns({name: _attribution_score(name) for name in _SIGNALS})
        .withColumn(
            "main", F.array_position(abs_scores, F.array_max(abs_scores)).cast("int")
        )
        .select(
            "session_id",
            "member_id",
            "workout_type",
            F.sqrt(mean_square).alias("anomaly_score"),
            F.element_at(F.lit(list(_SIGNALS)), F.col("main")).alias("main_measure"),
            F.element_at(F.array(*_SIGNALS), F.col("main")).alias("main_deviation"),
        )
        .withColumn("needs_review", F.abs("main_deviation") > review_above)
    )


def _compute_member_type_stats(sessions: DataFrame, tables: Tables) -> DataFrame:
    """Compute the count ``n`` and each signal's sum and sum of squares per member and type.

    ``listed`` is true for members in ``dim_member`` and null otherwise.
    """
    known_members = tables["dim_member"].selectExpr("member_id", "true AS listed")
    return (
        sessions.groupBy(_MEMBER_TYPE_KEY)
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({name}) AS {name}_sum") for name in _SIGNALS),
            *(F.expr(f"sum({name} * {name}) AS {name}_squares") for name in _SIGNALS),
        )
        .join(known_members, "member_id", "left")
    )


def _compute_type_baselines(member_stats: DataFrame, tables: Tables) -> DataFrame:
    """Compute each signal's mean and within- and between-member variance per type (``norm_of``)."""
    agg_exprs = []
    for name in _SIGNALS:
        mean = f"sum({name}_sum) / sum(n)"
        total_var = f"sum({name}_squares) / sum(n) - pow({mean}, 2)"
        within_sum_squares = f"sum({name}_squares - {name}_sum * {name}_sum / n)"
        within_var = f"greatest(coalesce(try_divide({within_sum_squares}, sum(n - 1)), {total_var}), 1e-6)"
        agg_exprs += [
            f"{mean} AS {name}_mean",
            f"{within_var} AS {name}_within",
            f"greatest({total_var} - {within_var}, 0) AS {name}_between",
        ]
    by_type = with_type_name(member_stats, tables, "left").groupBy(
        F.col("workout_type").alias("norm_of")
    )
    return by_type.agg(*map(F.expr, agg_exprs))


def _shrinkage_weight_sql(name: str) -> str:
    """Return SQL for the weight of each of a member's other sessions in the expected value."""
    return f"({name}_between / ({name}_within + if(listed, n - 1, 0) * {name}_between))"


def _predictive_stddev(name: str) -> Column:
    return F.expr(f"sqrt({name}_within * (1 + {_shrinkage_weight_sql(name)}))")


def _deviation(name: str) -> Column:
    """Return a signal's z-score against the prediction from its type and the member's other sessions."""
    other_residuals_sum = f"if(listed, {name}_sum - {name} - (n - 1) * {name}_mean, 0)"
    expected = f"({name}_mean + {_shrinkage_weight_sql(name)} * {other_residuals_sum})"
    return F.expr(f"({name} - {expected}) / {name}_unit")


def _attribution_score(measure: str) -> Column:
    """Return a measure's standardized deviation across all the signals that depend on it.

    Its square is the largest reduction in the sum of squared deviations that correcting it can give.
    """
    effects = {measure: "1"} | _CROSS_SIGNAL_EFFECTS.get(measure, {})
    slopes = {name: f"({effect} / {name}_unit)" for name, effect in effects.items()}
    dot_product = " + ".join(f"{slope} * {name}_off" for name, slope in slopes.items())
    return F.expr(
        f"({dot_product}) / sqrt({' + '.join(f'{x} * {x}' for x in slopes.values())})"
    )
