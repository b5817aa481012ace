"""Tests for lookup joins: parity with plain joins, size-based strategy and hot key salting."""

import math
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsemart.operators.conform import remap_to_allowed
from pulsemart.operators.joins import (
    MAX_BROADCAST_ROWS,
    range_join,
    broadcast_if_small,
    with_join_hint,
    densify,
    skew_aware_join,
)
from pulsemart.sources.workspace import materialize
from tests.support import create_df, get_physical_plan, collect_sorted_rows, settings


@pytest.fixture
def skewed(spark):
    """Skewed rows: a third have key 7, a sixth a null key, and a tenth an unmatched key."""
    key_expr = "if(id % 3 = 0, 7, if(id % 6 = 1, NULL, if(id % 5 = 0, -1, id)))"
    return spark.range(0, 30_000, numPartitions=16).withColumn("key", F.expr(key_expr))


@pytest.fixture
def table(spark):
    """Lookup table with two rows per join key and a narrower key type than ``skewed``."""
    return spark.range(40_000).selectExpr("int(id div 2) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(without_broadcasts, skewed, table, how):
    joined_df = skew_aware_join(skewed, table, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(table, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark, without_broadcasts, skewed, table):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_aware_join(skewed, table, ["key"], "left")
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_small_table_is_broadcast_without_salting(skewed, table):
    plan = get_physical_plan(skew_aware_join(skewed, table, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_skew_aware_join_rejects_full_outer_join(skewed, table):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(skewed, table, ["key"], "full")


@pytest.mark.parametrize(
    ("size", "join"),
    [
        (1_300_000, "BroadcastHashJoin"),
        (1_400_000, "ShuffledHashJoin"),
        (4_000_000, "ShuffledHashJoin"),
        (5_000_000, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_table_size(spark, size, join):
    assert join in get_physical_plan(
        spark.range(10**12).join(with_join_hint(spark.range(size)), "id")
    )


def test_small_file_with_many_rows_is_not_broadcast(spark):
    lookup_df = materialize(
        spark.range(MAX_BROADCAST_ROWS + 1).selectExpr("id div 50 AS id")
    )
    assert "Broadcast" in get_physical_plan(spark.range(10**12).join(lookup_df, "id"))
    assert "Broadcast" not in get_physical_plan(
        spark.range(10**12).join(with_join_hint(lookup_df), "id")
    )


def test_large_catalog_is_not_broadcast(spark):
    joined_df = spark.range(10**12).join(broadcast_if_small(spark.range(10**9)), "id")
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_range_join_handles_gaps_overlaps_and_null_upper_bounds(spark):
    boundaries = [None, -math.inf, -3.0, 0.0, 2.5, 2.51, 10.0, 99.0, math.inf, math.nan]
    ranges = [
        (range_id, *bounds)
        for range_id, bounds in enumerate(product(boundaries, repeat=2))
    ]
    values = list(enumerate([*boundaries, 2.49, 9.99, 50.0]))
    joined_df = range_join(
        create_df(spark, values, "id long, x double"),
        create_df(spark, ranges, "band long, low double, high double"),
        "x",
        ("low", "high"),
        usual_range=(0, 10),
    )
    assert "NestedLoop" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df, "id", "band") == [
        (i, range_id)
        for i, x in values
        for range_id, low, high in ranges
        if x is not None and low is not None and low <= x and (high is None or x < high)
    ]


def test_densify_zero_fills_counts_and_leaves_means_null(spark):
    activity_df = create_df(
        spark, [(1, 2, 0.5), (9, 1, 1.0)], "id long, n long, mean double"
    )
    assert collect_sorted_rows(densify(spark.range(2), activity_df, ["id"], ["n"])) == [
        (0, 0, None),
        (1, 2, 0.5),
    ]


@given(st.sets(st.integers(1, 5)))
def test_remap_assigns_allowed_values_round_robin(spark, allowed_values):
    allowed_df = create_df(
        spark, [(1, value) for value in allowed_values], "g long, x long"
    )
    cases = [(n, 1, x) for n in (-(2**63), -1, 0, 1, 2, 3, 7) for x in range(1, 7)]
    df = create_df(spark, cases, "n long, g long, x long")
    remapped_df = remap_to_allowed(df, allowed_df, "g", "x", ordinal="n", out="y")

    def expected_value(n: int, x: int) -> int | None:
        if x in allowed_values:
            return x
        return (
            sorted(allowed_values)[max(n - 1, 0) % len(allowed_values)]
            if allowed_values
            else None
        )

    assert collect_sorted_rows(remapped_df, "n", "x", "y") == [
        (n, x, expected_value(n, x)) for n, _, x in cases
    ]
