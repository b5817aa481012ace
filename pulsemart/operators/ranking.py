"""Top-k rankings and exact quantiles. Both pre-aggregate by value, so ties do not cause skew."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.operators.joins import broadcast_if_small, skew_aware_join
from pulsemart.operators.ordering import add_running_totals
from pulsemart.sources.workspace import materialize


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_col: str,
    k: int,
    catalog: DataFrame,
) -> DataFrame:
    """Return the rows with ``rnk <= k`` per group, by descending measure; ties share a rank.

    Each task emits only its k highest values per group. The top values are joined back to the
    input, using a broadcast join if the ``catalog`` that lists the groups is small, so the input
    is neither sorted nor shuffled. Rows with a null group or measure are not ranked.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(measure_col))
    top_values_df = (
        df.groupBy(*group_cols, measure_col)
        .agg(F.count("*").alias("_tied"))
        .withColumn("_place", F.row_number().over(rank_window))
        .filter(F.col("_place") <= k)
        .withColumn("rnk", F.sum("_tied").over(rank_window) - F.col("_tied") + 1)
        .filter(F.col("rnk") <= k)
        .drop("_tied", "_place")
    )
    return df.join(
        broadcast_if_small(top_values_df, catalog), [*group_cols, measure_col]
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at position ``ceiling(n * q)`` per group for each named quantile q.

    Uses the nearest-rank method, without interpolation. Rows with a null group or value are ignored.
    """
    non_null_df = df.select(*group_cols, value_col).dropna()
    counts_df = materialize(
        non_null_df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_n"))
    )
    totals_df = materialize(
        counts_df.groupBy(*group_cols).agg(F.sum("_n").alias("_total"))
    )
    cumulative_df = add_running_totals(
        counts_df, group_cols, [value_col], sums={"_up_to": "_n"}
    )
    quantile_aggs = [
        F.expr(
            f"min(if(_up_to * {q.denominator} >= _total * {q.numerator}, {value_col}, NULL))"
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        skew_aware_join(cumulative_df, totals_df, group_cols, like=counts_df)
        .groupBy(*group_cols)
        .agg(*quantile_aggs)
    )
