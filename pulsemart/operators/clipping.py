"""Sigma clipping: iterative outlier removal until convergence."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemart.functions.values import constant_array
from pulsemart.sources.workspace import materialize

# Prevents floating-point error from clipping a value that lies exactly on the limit.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-11

# Recentre when the mean is more than this many standard deviations from the centre, since the
# variance would otherwise lose too much precision to cancellation.
_RECENTRE_THRESHOLD = 30

_STATE_SCHEMA = "key bigint, low double, high double, centre double, rounds bigint"
_RESULT_SCHEMA = (
    "key bigint, n bigint, kept bigint, rounds bigint,"
    " mean double, stddev double, min double, max double"
)


@dataclass(frozen=True)
class _ClipState:
    """Per-group clipping state. The retained values always form one interval, ``[low, high]``."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    rounds: int = 0


def sigma_clip(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: float
) -> DataFrame:
    """Iteratively remove values over ``num_stddevs`` standard deviations from their group's mean.

    The mean and standard deviation are recomputed from the retained values each round. Returns the
    group, its original size ``n``, the number of ``rounds`` that removed values, and the count
    (``kept``), ``mean``, ``stddev``, ``min`` and ``max`` of the retained values.

    The input is scanned once to build counts per value. Each round aggregates those counts within
    one interval per group, so no data is rewritten and the query plan does not grow. One summary
    row per group is collected to the driver, so ``group_col`` must be a catalog table's bigint id.
    """
    if num_stddevs < 1:
        raise ValueError("fewer than one deviation could remove every value")
    value_counts = materialize(
        df.groupBy(F.col(group_col).alias("key"), F.col(value_col).alias("x")).count()
    )
    group_sizes = dict(value_counts.groupBy("key").sum("count").collect())
    active_states = dict.fromkeys(group_sizes, _ClipState())
    results = []
    while active_states:
        for stats in _summarize(value_counts, active_states):
            state = active_states.pop(stats.key)
            mean = state.centre + stats.shift
            stddev = math.sqrt(max(stats.square - stats.shift**2, 0.0))
            max_distance = num_stddevs * stddev * _LIMIT_TOLERANCE_FACTOR
            if stats.min == stats.max:
                mean, stddev = stats.min, 0.0
            elif (
                abs(stats.shift) > _RECENTRE_THRESHOLD * stddev and mean != state.centre
            ):
                active_states[stats.key] = replace(state, centre=mean)
                continue
            elif stats.min < mean - max_distance or stats.max > mean + max_distance:
                low = max(stats.min, mean - max_distance)
                high = min(stats.max, mean + max_distance)
                active_states[stats.key] = _ClipState(low, high, mean, state.rounds + 1)
                continue
            final_stats = {
                "n": group_sizes[stats.key],
                "rounds": state.rounds,
                "mean": mean,
                "stddev": stddev,
            }
            results.append(stats.asDict() | final_stats)
    inline_results = F.inline(
        constant_array(results, StructType.fromDDL(_RESULT_SCHEMA))
    )
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(inline_results)
        .withColumnRenamed("key", group_col)
    )


def _summarize(
    value_counts: DataFrame, active_states: Mapping[int, _ClipState]
) -> list[Row]:
    """Collect count, min, max and the first two moments about ``centre`` per group interval."""
    state_rows = [{"key": key, **asdict(state)} for key, state in active_states.items()]
    state_array = constant_array(state_rows, StructType.fromDDL(_STATE_SCHEMA))
    return (
        value_counts.withColumn(
            "state", F.map_from_arrays(state_array["key"], state_array)[F.col("key")]
        )
        .filter("x >= state.low AND x <= state.high")
        .groupBy("key")
        .agg(
            F.expr("sum(count) AS kept"),
            F.expr("min(x) AS min"),
            F.expr("max(x) AS max"),
            F.expr("sum(count * (x - state.centre)) / sum(count) AS shift"),
            F.expr("sum(count * pow(x - state.centre, 2)) / sum(count) AS square"),
        )
        .collect()
    )
