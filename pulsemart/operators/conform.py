"""Conform records to a dimensional model: surrogate keys, quotas and allowed categories."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.operators.joins import broadcast_if_small, skew_aware_join
from pulsemart.operators.ordering import (
    SLICE_COLUMN,
    add_row_numbers,
    lookup_by_slice,
    split_into_range_slices,
)
from pulsemart.sources.workspace import materialize

_ENTITY_COL = "_entity"


def assign_dense_ids(
    df: DataFrame, key_cols: Sequence[str], out: str, count_col: str
) -> DataFrame:
    """Assign each distinct key a consecutive id in ``out``, starting at 1 in ascending key order.

    ``count_col`` holds the number of rows that share the id. Nulls compare equal and sort first.
    Only the distinct keys are sorted.
    """
    entities = materialize(df.groupBy(*key_cols).agg(F.count("*").alias(count_col)))
    ids = materialize(add_row_numbers(entities, key_cols, out).rows)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(*key_cols).alias(_ENTITY_COL)
    joined = skew_aware_join(
        df.select("*", join_key), ids.select(join_key, out, count_col), [_ENTITY_COL]
    )
    return joined.drop(_ENTITY_COL)


def approximate_quota_buckets(
    df: DataFrame,
    order_by: Sequence[str],
    cumulative_shares: Sequence[float],
    out: str,
    num_slices: int = 2048,
) -> DataFrame:
    """Assign rows to buckets 1, 2, ... by cumulative share in ``order_by`` order, without sorting.

    Rows are split into narrow range slices, which are counted exactly. Each whole slice is assigned
    to the bucket containing its midpoint, so a bucket boundary is off by at most half a slice.
    """
    sliced = split_into_range_slices(df, order_by, num_slices)
    (slice_sizes,) = sliced.count_rows(F.lit(True))
    boundaries = [share * sliced.total for share in cumulative_shares]
    midpoints = [
        end - size / 2
        for end, size in zip(accumulate(slice_sizes), slice_sizes, strict=True)
    ]
    buckets = [1 + bisect_left(boundaries, midpoint) for midpoint in midpoints]
    return sliced.rows.withColumn(out, lookup_by_slice(buckets)).drop(SLICE_COLUMN)


def remap_to_allowed(
    df: DataFrame,
    allowed_df: DataFrame,
    group_col: str,
    value_col: str,
    ordinal: str,
    out: str,
) -> DataFrame:
    """Copy ``value_col`` to ``out``, replacing values that the row's group does not allow.

    Replacements are chosen round-robin by ``ordinal`` from the group's allowed values in ascending
    order, so they do not all go to one value. An ordinal below 1 selects the smallest value. A
    group with no allowed values yields null.
    """
    options = allowed_df.groupBy(group_col).agg(
        F.sort_array(F.collect_set(value_col)).alias("_options")
    )
    index_sql = f"int((greatest({ordinal}, 1) - 1) % size(_options))"
    remapped = F.expr(
        f"if(array_contains(_options, {value_col}), {value_col}, get(_options, {index_sql}))"
    )
    with_options = df.join(broadcast_if_small(options, allowed_df), group_col, "left")
    return with_options.withColumn(out, remapped).drop("_options")
