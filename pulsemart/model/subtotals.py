"""Pre-aggregated subtotals that let multiple reports share scans of the fact table.

Totals are additive, so a finer grain can be rolled up exactly to a coarser one.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.model.kpis import session_total_aggs, total_aggs_for
from pulsemart.operators.joins import (
    SMALL_TABLE_BYTES,
    broadcast_if_small,
    estimate_size_bytes,
)
from pulsemart.session import run_concurrently
from pulsemart.sources.tables import Tables
from pulsemart.sources.workspace import materialize

_BMI_BPM_GRAIN = ("workout_type_id", "bmi_category_id", "avg_bpm")
_DAY_GRAIN = ("date_key", "workout_type_id")
_MEMBER_GRAIN = ("member_id", "workout_type_id")

# Subtotal DataFrames keyed by their grouping columns, ordered with the cheapest to read first.
type _Subtotals = Mapping[tuple[str, ...], DataFrame]


class _TablesWithSubtotals(Tables):
    """Warehouse tables with pre-aggregated session subtotals attached."""

    def __init__(self, warehouse: Tables, subtotals: _Subtotals) -> None:
        super().__init__(warehouse.spark, warehouse.stored)
        self.subtotals = subtotals


def with_subtotals(warehouse: Tables) -> Tables:
    """Attach subtotals per workout type by BMI band and heart rate, by day, and by member.

    They are intermediate results of this run and are never published, so they cannot go stale.
    """
    columns = sorted({*_BMI_BPM_GRAIN, *_DAY_GRAIN})
    grouped = warehouse["fact_session"].groupingSets(
        [_BMI_BPM_GRAIN, _DAY_GRAIN], *columns
    )
    is_daily = (F.grouping("date_key") == 0).alias("is_daily")
    peak_calories = F.max("calories").alias("peak_calories")
    # Aggregate the high-cardinality member grain separately. As a third grouping set, each of its
    # rows would carry the other sets' columns in its grouping key.
    grouping_set_totals, by_member = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            grouped.agg(is_daily, peak_calories, *session_total_aggs())
        ),
        lambda: materialize(aggregate_totals_by(warehouse, *_MEMBER_GRAIN)),
    )
    if estimate_size_bytes(grouping_set_totals) <= SMALL_TABLE_BYTES:
        # A single partition can be grouped and sorted without a shuffle.
        grouping_set_totals = grouping_set_totals.coalesce(1)
    by_bmi_bpm = grouping_set_totals.filter("NOT is_daily")
    by_day = grouping_set_totals.filter("is_daily")
    return _TablesWithSubtotals(
        warehouse,
        {_BMI_BPM_GRAIN: by_bmi_bpm, _DAY_GRAIN: by_day, _MEMBER_GRAIN: by_member},
    )


def get_subtotals_or_sessions(tables: Tables, *columns: str) -> DataFrame:
    """Return the cheapest subtotals whose grain includes ``columns``, or else the fact table.

    Either way, every session is counted exactly once.
    """
    candidates = (
        df for grain, df in _get_subtotals(tables).items() if set(columns) <= set(grain)
    )
    return next(candidates, tables["fact_session"])


def aggregate_totals_by(tables: Tables, *columns: str) -> DataFrame:
    """Return the totals of all sessions, grouped by the given fact table columns."""
    if columns in _get_subtotals(tables):
        return _get_subtotals(tables)[columns]
    source_df = get_subtotals_or_sessions(tables, *columns)
    return source_df.groupBy(*columns).agg(*total_aggs_for(source_df))


def get_top_calorie_candidates(tables: Tables, k: int, *columns: str) -> DataFrame:
    """Select ``columns`` from the sessions that could be in their workout type's top k by calories.

    At least k sessions reach a type's k-th highest daily peak, so sessions below that threshold
    can be pruned. Without subtotals, every session is a candidate.
    """
    sessions = tables["fact_session"]
    by_day = _get_subtotals(tables).get(_DAY_GRAIN)
    if by_day is None:
        return sessions.select(*columns)
    rank_window = Window.partitionBy("workout_type_id").orderBy(F.desc("peak_calories"))
    ranked_peaks = by_day.withColumn("place", F.row_number().over(rank_window))
    thresholds = ranked_peaks.filter(F.col("place") == k).select(
        "workout_type_id", "peak_calories"
    )
    with_threshold = sessions.join(
        broadcast_if_small(thresholds, by_day), "workout_type_id", "left"
    )
    candidates = with_threshold.filter(
        "peak_calories IS NULL OR calories >= peak_calories"
    )
    return materialize(candidates.select(*columns))


def _get_subtotals(tables: Tables) -> _Subtotals:
    return tables.subtotals if isinstance(tables, _TablesWithSubtotals) else {}
