"""Member segmentation and recommendations based on each member's mix of workout types."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.calendar import FIRST_DAY, YEAR, in_date_range
from pulsemart.model.star import get_member_gyms, filter_known_types
from pulsemart.operators.joins import broadcast_if_small
from pulsemart.plans.learning.features import MAX_ITERATIONS, require_convergence
from pulsemart.sources.tables import Source, Tables, open_tables
from pulsemart.sources.workspace import materialize

# Prior weight of a type's overall popularity, as a pseudo-count of members.
_POPULARITY_WEIGHT = 5.0


def segment_members(
    spark: SparkSession,
    source: Source,
    segments: int = 5,
    seed: int = 0,
    max_rounds: int = MAX_ITERATIONS,
) -> DataFrame:
    """Group members into marketing segments by k-means over their shares of sessions per type.

    The job fails if the fit does not converge within ``max_rounds``.
    """
    tables = open_tables(spark, source)
    type_shares = materialize(
        _compute_type_shares(tables["fact_session"], tables, _collect_type_ids(tables))
    )
    if type_shares.isEmpty():
        return type_shares.selectExpr(
            "member_id", "sessions", "bigint(NULL) AS segment"
        )

    # Many members have the same mix (e.g. a single type), so fit on distinct mixes weighted by count.
    features = array_to_vector(F.col("mix")).alias("features")
    weighted_mixes = type_shares.groupBy("mix").count().select(features, "count")
    # The default block solver fails when there are fewer distinct mixes than segments.
    k_means = KMeans(k=segments, weightCol="count", solver="row", tol=2e-3, seed=seed)
    model = k_means.setMaxIter(max_rounds).fit(weighted_mixes)
    require_convergence(model.summary.numIter, max_rounds)
    return model.transform(type_shares.select("*", features)).selectExpr(
        "member_id", "sessions", "prediction + 1L AS segment"
    )


def recommend_workout_types(
    spark: SparkSession, source: Source, until: date = date(YEAR, 6, 30), slots: int = 3
) -> DataFrame:
    """Recommend to each member the top-scoring untried workout types that their gym offers.

    A type's score is its uptake rate among members with a similar mix whose gym offers it. Only
    sessions from the start of the calendar through ``until`` are used.
    """
    tables = open_tables(spark, source)
    type_ids = _collect_type_ids(tables)
    offers = tables["bridge_gym_workout"]
    types_by_gym = offers.groupBy("gym_id").agg(
        F.collect_set("workout_type_id").alias("offered")
    )
    history = tables["fact_session"].filter(in_date_range(FIRST_DAY, until))
    members = materialize(_compute_type_shares(history, tables, type_ids))
    members = members.join(broadcast_if_small(types_by_gym, offers), "gym_id")

    candidate_exprs = []
    for i, rates in enumerate(_compute_uptake_matrix(members, type_ids).T.tolist()):
        score = " + ".join(f"{rate!r}D * mix[{j}]" for j, rate in enumerate(rates))
        is_candidate = f"mix[{i}] = 0 AND array_contains(offered, {type_ids[i]}L)"
        candidate_exprs.append(
            f"if({is_candidate}, struct(-({score}) AS cost, {type_ids[i]}L AS id), NULL)"
        )
    candidates_sql = f"cast(array({', '.join(candidate_exprs)}) AS array<struct<cost double, id long>>)"
    return (
        members.selectExpr(
            "member_id", f"sort_array(array_compact({candidates_sql})).id AS best"
        )
        .selectExpr(
            "*", f"posexplode(slice(best, 1, {slots})) AS (place, workout_type_id)"
        )
        .selectExpr(
            "member_id",
            "place + 1L AS slot",
            "bigint(size(best)) AS candidates",
            "workout_type_id",
        )
    )


def _collect_type_ids(tables: Tables) -> list[int]:
    return sorted(row.workout_type_id for row in tables["dim_workout_type"].collect())


def _compute_type_shares(
    sessions: DataFrame, tables: Tables, type_ids: list[int]
) -> DataFrame:
    """Return each known member's gym, session count and share of sessions per type (``mix``)."""
    shares_sql = ", ".join(
        f"count_if(workout_type_id = {type_id}) / count(*)" for type_id in type_ids
    )
    mix = F.expr(f"cast(array({shares_sql}) AS array<double>)")
    return (
        filter_known_types(sessions, tables)
        .groupBy("member_id")
        .agg(F.count("*").alias("sessions"), mix.alias("mix"))
        .join(get_member_gyms(tables), "member_id")
    )


def _compute_uptake_matrix(members: DataFrame, type_ids: list[int]) -> np.ndarray:
    """Compute type-to-type uptake rates, smoothed towards each type's overall popularity.

    Entry [s, t] is the fraction of members offered type t who take it, with each member weighted
    by their share of sessions in type s.
    """
    offered_conditions = [
        f"array_contains(offered, {type_id}L)" for type_id in type_ids
    ]
    taken_conditions = [
        f"{is_offered} AND mix[{t}] > 0"
        for t, is_offered in enumerate(offered_conditions)
    ]
    sums_sql = ", ".join(
        f"sum(if({condition}, share, 0))"
        for condition in (*offered_conditions, *taken_conditions)
    )
    weights_by_type = (
        members.selectExpr("mix", "offered", "posexplode(mix) AS (liked, share)")
        .filter("share > 0")
        .groupBy("liked")
        .agg(F.expr(f"array({sums_sql})"))
    )
    weights = np.zeros((len(type_ids), 2 * len(type_ids)))
    for type_index, row in weights_by_type.collect():
        weights[type_index] = row
    offered_weights, taken_weights = np.hsplit(weights, 2)
    popularity = taken_weights.sum(axis=0) / np.maximum(offered_weights.sum(axis=0), 1)
    return (taken_weights + _POPULARITY_WEIGHT * popularity) / (
        offered_weights + _POPULARITY_WEIGHT
    )
